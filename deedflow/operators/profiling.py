"""Generic profiling steps: table profile, distinct values, filter attrition and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Java regular expressions define it (\s): space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\x0b\f\r"


def table_profile(df: DataFrame) -> DataFrame:
    """Every column with its position, type, row count, NULL count and (for text) blank count.

    One aggregate pass computes all counts; the per-column rows are unpacked from it.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (c, t) in enumerate(df.dtypes):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if t == "string":
            aggs.append(F.count_if(F.btrim(F.col(c), F.lit(WHITESPACE)) == "").alias(f"_b{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
            F.col("_rows").alias("row_count"), F.col(f"_n{i}").alias("null_count"),
            (F.col(f"_b{i}") if t == "string" else F.lit(None).cast("bigint")).alias("blank_count"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ]
    return one.select(F.inline(F.array(*entries)))


def distinct_values(df: DataFrame, col: str, counts: bool = True) -> DataFrame:
    """Distinct values of a column, NULL included, optionally with row counts."""
    if counts:
        return df.groupBy(col).agg(F.count(F.lit(1)).alias("transactions"))
    return df.select(col).distinct()


def filter_attrition(df: DataFrame, steps: Sequence[tuple[str, Column]],
                     rows_in: int | Column | None = None) -> DataFrame:
    """Rows before, after and removed at each successive filter, in one aggregate pass.

    ``steps`` are (name, predicate) pairs applied cumulatively; a NULL predicate counts
    as failing. ``rows_in`` is the row count before the first step when ``df`` is
    already past it (for example a count read from file metadata).
    """
    conds, cum = [], F.lit(True)
    for _, pred in steps:
        cum = cum & F.coalesce(pred, F.lit(False))
        conds.append(cum)
    counts = df.agg(F.count(F.lit(1)).alias("c0"), *[F.count_if(c).alias(f"c{i + 1}") for i, c in enumerate(conds)])
    first = F.col("c0") if rows_in is None else (rows_in if isinstance(rows_in, Column) else F.lit(rows_in))
    befores = [first.cast("bigint")] + [F.col(f"c{i}") for i in range(1, len(steps))]
    entries = [
        F.struct(
            F.lit(i + 1).alias("step"), F.lit(name).alias("filter_name"),
            befores[i].alias("rows_before"), F.col(f"c{i + 1}").alias("rows_after"),
            (befores[i] - F.col(f"c{i + 1}")).alias("rows_removed"),
            (F.lit(100.0) * (befores[i] - F.col(f"c{i + 1}")) / F.greatest(befores[i], F.lit(1))).alias("pct_removed"),
        )
        for i, (name, _) in enumerate(steps)
    ]
    return counts.select(F.inline(F.array(*entries)))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows; with ``order_by`` a distributed top-k with a stable answer."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
