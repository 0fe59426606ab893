"""Cleaning steps for the raw export: projections, casts, text rules and transforms.

Each step is a ``DataFrame -> DataFrame`` function that tolerates absent columns where
that makes sense, and builds a single projection so Catalyst can fuse the chain into
one generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions import dates, text


def drop_by_suffix(df: DataFrame, suffix: str = "_ar") -> DataFrame:
    """Drop every column whose name ends with ``suffix``."""
    return df.drop(*[c for c in df.columns if c.endswith(suffix)])


def stripped_names(columns: Iterable[str], suffix: str = "_en") -> list[tuple[str, str]]:
    """(source, new) name pairs with a trailing ``suffix`` removed; raises on collisions."""
    pairs = [(c, c[: -len(suffix)] if c.endswith(suffix) else c) for c in columns]
    seen: dict[str, str] = {}
    for src, new in pairs:
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {src!r} would both be named {new!r}")
        seen[new] = src
    return pairs


def strip_suffix(df: DataFrame, suffix: str = "_en") -> DataFrame:
    """Remove a trailing language marker from column names; an inner match stays."""
    pairs = stripped_names(df.columns, suffix)
    return df.withColumnsRenamed({s: n for s, n in pairs if s != n})


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the listed columns; absent names are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast present columns; values that do not fit become NULL instead of failing."""
    present = {c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns}
    return df.withColumns(present) if present else df


def keyword_group(df: DataFrame, col: str = "procedure_name", out: str = "procedure_group",
                  rules=text.PROCEDURE_RULES, default: str = text.PROCEDURE_DEFAULT) -> DataFrame:
    """Replace a name column with its keyword group (first matching rule wins)."""
    if col not in df.columns:
        return df
    return df.withColumn(out, text.keyword_group(F.col(col), rules, default)).drop(col)


def parse_dates(df: DataFrame, col: str = "instance_date", layouts=dates.DATE_LAYOUTS) -> DataFrame:
    """Parse a date text column in place and drop rows whose text matches no layout."""
    if col not in df.columns:
        return df
    parsed = df.withColumn(col, dates.parse_deal_date(F.col(col), layouts))
    return parsed.where(F.col(col).isNotNull())


def fill_defaults(df: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Replace NULL in descriptive text columns with their default labels."""
    defaults = text.DEFAULT_FILLS if defaults is None else defaults
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.fillna(present) if present else df


def usage_flags(df: DataFrame, col: str = "property_usage", keywords=text.USAGE_FLAGS,
                core=text.CORE_USAGE_FLAGS) -> DataFrame:
    """Replace usage text with independent 0/1 flags, one per (flag, keyword), plus
    ``is_other_usage`` (text contains "other", or none of the ``core`` flags is set)."""
    if col not in df.columns:
        return df
    return df.withColumns(text.usage_flag_columns(F.col(col), keywords, core)).drop(col)


def parse_rooms(df: DataFrame, col: str = "rooms") -> DataFrame:
    """Replace a room description with ``bedrooms`` and ``is_penthouse``."""
    if col not in df.columns:
        return df
    return (
        df.drop("bedroom_count")
        .withColumns({"bedrooms": text.bedrooms(F.col(col)), "is_penthouse": text.is_penthouse(F.col(col))})
        .drop(col)
    )


def date_parts(df: DataFrame, col: str = "instance_date", prefix: str = "sale") -> DataFrame:
    """Replace a date with its calendar year and quarter."""
    if col not in df.columns:
        return df
    return df.withColumns(
        {f"{prefix}_year": F.year(col), f"{prefix}_quarter": F.quarter(col)}
    ).drop(col)


def log1p_column(col: str):
    """ln(1 + x), NULL for x at or below -1."""
    return F.when(F.col(col) > -1, F.log1p(F.col(col).cast("double")))


def column_max(df: DataFrame, col: str):
    """Largest non-NULL value of a column, or None."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def log_if_large(df: DataFrame, col: str = "actual_worth", threshold: float = 50.0,
                 max_value=None) -> tuple[DataFrame, bool]:
    """Log-transform a whole column when its maximum is non-NULL and above ``threshold``.

    The decision is global: one aggregate pass finds the maximum (unless the caller
    already has it), then the transform is a literal-driven projection. Returns the frame
    and whether the log was applied.
    """
    if max_value is None:
        max_value = column_max(df, col)
    apply = max_value is not None and max_value > threshold
    return (df.withColumn(col, log1p_column(col)) if apply else df), apply


def unit_price(df: DataFrame, value: str = "actual_worth", size: str = "procedure_area",
               inverse: str = "exp", price_col: str = "actual_price",
               unit_col: str = "price_per_sqm") -> DataFrame:
    """Undo the log on the value, keep rows with size above 0 and divide.

    ``inverse="exp"`` matches the project's convention, which returns prices 1 higher
    than the original worth when the log was applied; ``"expm1"`` inverts ln(1 + x)
    exactly and ``"none"`` takes the value as it is.
    """
    v = F.col(value)
    price = {"exp": F.exp(v), "expm1": F.expm1(v), "none": v.cast("double")}[inverse]
    return (
        df.where(F.col(size) > 0)
        .withColumn(price_col, price)
        .withColumn(unit_col, F.try_divide(F.col(price_col), F.col(size)))
    )


def fill_numeric(df: DataFrame, value: float = 0, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL and NaN by a constant in the listed numeric columns (or all of them)."""
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    targets = [c for c, t in df.dtypes if t in numeric] if cols is None else list(cols)
    exprs = {}
    for c in targets:
        col = F.col(c)
        is_bad = col.isNull() | (F.isnan(col) if dict(df.dtypes)[c] in ("float", "double") else F.lit(False))
        exprs[c] = F.when(is_bad, F.lit(value).cast(dict(df.dtypes)[c])).otherwise(col)
    return df.withColumns(exprs) if exprs else df


USAGE_FLAG_COLUMNS = ["is_residential", "is_commercial", "is_industrial", "is_hospitality", "is_storage",
                      "is_agricultural", "is_other_usage"]


def select_segment(df: DataFrame, flag: str = "is_residential") -> DataFrame:
    """Rows whose usage flag is 1, without the other usage flags (NULL flags drop out)."""
    return df.where(F.col(flag) == 1).drop(*[c for c in USAGE_FLAG_COLUMNS if c != flag and c in df.columns])
