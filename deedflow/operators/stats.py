"""Quantiles, summaries and metrics over large tables.

Exact percentiles here follow the discrete definition: the p-percentile of n values
is the smallest value with at least a share p of the values at or below it, i.e. the
value of rank ceil(p * n) (rank 1 is the smallest).

``exact_percentiles`` avoids a global sort and never buffers a whole group in one
task. A mergeable quantile sketch (``percentile_approx``, partially aggregated on the
map side) first brackets the target rank of every group within a rank error of
n / accuracy. One more pass counts the values below the bracket, and only the values
inside it are pre-aggregated by value and ranked with a window. When brackets are
small enough both happen in that one pass; when they are not, further sketch passes
over the bracketed values narrow them first. The result is exact; the sketch only
decides how little data the exact step must look at, so a group that holds a third of
all rows costs a narrow band, not a third of the table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.sources.workspace import checkpoint_root

DEFAULT_ACCURACY = 10000
_MARGIN = 3.0


def _clean_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    v = F.col(value).cast("double")
    return df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                      accuracy: int = DEFAULT_ACCURACY, max_band_rows: int = 2_000_000,
                      grid: int = 1000) -> DataFrame:
    """Exact discrete percentiles of ``value`` per group of ``by``.

    Returns one row per group holding at least one non-NULL, non-NaN value, with the
    group columns, ``n`` (values counted) and one column ``q<i>`` per probability.
    NULL group keys form their own groups.

    The first pass brackets each target rank with a sketch over the whole group. While
    some bracket still holds more than ``max_band_rows`` values, a further pass sketches
    only the bracketed values on a grid of ``grid`` ranks and narrows each bracket by
    roughly that factor. A bracket that misses its rank keeps the previous one, so the
    answer stays exact whatever the sketch returns.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    k = len(probs)
    vals = _clean_values(df, value, by)
    eps = _MARGIN / accuracy
    pcts = []
    for p in probs:
        pcts += [max(p - eps, 0.0), min(p + eps, 1.0)]
    aggs = [F.count("_v").alias("n"), F.percentile_approx("_v", pcts, accuracy).alias("_b")]
    sketch = vals.groupBy(*by).agg(*aggs) if by else vals.agg(*aggs)
    # Decimal arithmetic keeps ceil(p * n) exact (0.01 * 4700 is 47, not 47.000...01).
    targets = [F.greatest(F.ceil(F.lit(Decimal(repr(p))) * F.col("n")), F.lit(1)).cast("bigint") for p in probs]
    state = sketch.select(
        *by, "n", F.array(*targets).alias("_r"),
        F.array(*[F.lit(float("-inf"))] * k).alias("_lo"), F.array(*[F.lit(float("inf"))] * k).alias("_hi"),
        F.array(*[F.lit(0).cast("bigint")] * k).alias("_below"), F.array(*[F.col("n")] * k).alias("_band"),
        F.array(*[F.col("_b")[2 * i] for i in range(k)]).alias("_nlo"),
        F.array(*[F.col("_b")[2 * i + 1] for i in range(k)]).alias("_nhi"),
    )
    state = _materialize(state, by)
    largest = state.agg(F.max("n")).first()[0] or 0
    # A sketch bracket spans at most about 8 n / accuracy distinct values. When that
    # fits in a band, one pass both counts the values below the bracket and ranks the
    # ones inside it; a bracket that turns out to miss its rank sends the whole
    # computation down the counting path below.
    if 8 * largest / accuracy <= max_band_rows:
        direct = _direct(vals, state, by, k)
        if direct is not None:
            return direct
    state = _narrow(vals, state, by, k)
    before = None
    while True:
        spans = state.agg(F.max(F.array_max("_band")), F.sum(F.aggregate(
            "_band", F.lit(0).cast("bigint"), lambda so_far, b: so_far + b))).first()
        # Brackets that no longer shrink hold few distinct values, each counted before it is ranked.
        if spans[0] is None or spans[0] <= max_band_rows or spans == before:
            break
        before = spans
        state = _narrow(vals, _grid_candidates(vals, state, by, k, accuracy, grid), by, k)
    return _finish(vals, state, by, k)


def _materialize(state: DataFrame, by: Sequence[str]) -> DataFrame:
    """Small per-group state, computed once: a local relation, or a checkpoint when grouped."""
    if not by:
        return _small(state, by)
    checkpoint_root(state.sparkSession)
    return state.checkpoint()


def _direct(vals: DataFrame, state: DataFrame, by: Sequence[str], k: int) -> DataFrame | None:
    """One-pass exact answer from the sketch brackets, or None when a bracket misses its rank."""
    joined = join_groups(vals, state, by)
    tag = F.explode(F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.struct(
            i.alias("i"), F.try_element_at("_r", i + 1).alias("r"),
            (F.col("_v") < F.try_element_at("_nlo", i + 1)).alias("below"),
            F.try_element_at("_nhi", i + 1).alias("hi"))),
        lambda t: F.col("_v") <= t["hi"],
    )).alias("_t")
    rows = joined.select(*by, "_v", tag).select(
        *by, F.col("_t.i").alias("_i"), F.col("_t.r").alias("_r"),
        F.when(~F.col("_t.below"), F.col("_v")).alias("_bv"))
    # Values below the bracket collapse into one NULL row per (group, index), ranked first.
    per_value = rows.groupBy(*by, "_i", "_r", "_bv").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by, "_i").orderBy(F.col("_bv").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    ranked = per_value.withColumn("_cum", F.sum("_c").over(w))
    picked = ranked.groupBy(*by, "_i").agg(
        F.first("_r").alias("_r"),
        F.coalesce(F.sum(F.when(F.col("_bv").isNull(), F.col("_c"))), F.lit(0)).alias("_below"),
        F.max("_cum").alias("_total"),
        F.min(F.when(F.col("_bv").isNotNull() & (F.col("_cum") >= F.col("_r")), F.col("_bv"))).alias("_q"),
    ).withColumn("_ok", (F.col("_below") < F.col("_r")) & (F.col("_total") >= F.col("_r")))
    picked = _materialize(picked, by) if by else picked.sparkSession.createDataFrame(picked.collect(), picked.schema)
    groups = state.count() if by else 1
    good = picked.where(F.col("_ok")).count()
    if good != groups * k:
        return None
    pivots = [F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}") for i in range(k)]
    wide = picked.groupBy(*by).agg(*pivots) if by else picked.agg(*pivots)
    if by:
        out = join_groups(state.select(*by, "n"), wide, by)
    else:
        row = wide.first()
        out = state.select("n", *[F.lit(row[f"q{i}"] if row else None).cast("double").alias(f"q{i}")
                                  for i in range(k)])
    return out.select(*by, "n", *[f"q{i}" for i in range(k)])


def _band_rows(vals: DataFrame, state: DataFrame, by: Sequence[str], k: int, extra=()) -> DataFrame:
    """Values inside their group's current bracket, one row per (value, probability index)."""
    joined = join_groups(vals, state, by)
    fields = ["_r", "_below", "_band", *extra]
    tag = F.explode(F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.struct(
            i.alias("i"), F.try_element_at("_lo", i + 1).alias("lo"), F.try_element_at("_hi", i + 1).alias("hi"),
            *[F.try_element_at(f, i + 1).alias(f) for f in fields])),
        lambda t: F.col("_v").between(t["lo"], t["hi"]),
    )).alias("_t")
    return joined.select(*by, "_v", tag).select(
        *by, "_v", F.col("_t.i").alias("_i"), *[F.col(f"_t.{f}").alias(f) for f in fields])


def _regroup(long_df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Long (group, index) rows back to one row per group with index-ordered arrays."""
    gathered = F.array_sort(F.collect_list(F.struct(F.col("_i").alias("i"), *[F.col(c) for c in cols])))
    agg = long_df.groupBy(*by).agg(gathered.alias("_g")) if by else long_df.agg(gathered.alias("_g"))
    return agg.select(*by, *[F.col("_g")[c].alias(c) for c in cols])


def _narrow(vals: DataFrame, state: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Count below and inside the candidate brackets; keep a candidate only if it holds its rank."""
    rows = _band_rows(vals, state, by, k, extra=("_nlo", "_nhi"))
    counts = rows.groupBy(*by, "_i").agg(
        F.count_if(F.col("_v") < F.col("_nlo")).alias("_add"),
        F.count_if(F.col("_v").between(F.col("_nlo"), F.col("_nhi"))).alias("_nband"))
    wide = _regroup(counts, by, ["_add", "_nband"])
    merged = join_groups(state, wide, by)

    def pick(i, new, old):
        below = F.try_element_at("_below", i + 1) + F.try_element_at("_add", i + 1)
        r = F.try_element_at("_r", i + 1)
        ok = (below < r) & (r <= below + F.try_element_at("_nband", i + 1))
        return F.when(ok, new).otherwise(old)

    seq = F.sequence(F.lit(0), F.lit(k - 1))
    out = merged.select(
        *by, "n", "_r",
        F.transform(seq, lambda i: pick(i, F.try_element_at("_nlo", i + 1), F.try_element_at("_lo", i + 1))).alias("_lo"),
        F.transform(seq, lambda i: pick(i, F.try_element_at("_nhi", i + 1), F.try_element_at("_hi", i + 1))).alias("_hi"),
        F.transform(seq, lambda i: pick(i, F.try_element_at("_below", i + 1) + F.try_element_at("_add", i + 1),
                                        F.try_element_at("_below", i + 1))).alias("_below"),
        F.transform(seq, lambda i: pick(i, F.try_element_at("_nband", i + 1), F.try_element_at("_band", i + 1))).alias("_band"),
    )
    if not by:
        return _small(out, by)
    checkpoint_root(out.sparkSession)
    return out.checkpoint()


def _grid_candidates(vals: DataFrame, state: DataFrame, by: Sequence[str], k: int, accuracy: int,
                     grid: int) -> DataFrame:
    """New candidate brackets from a rank-grid sketch over each bracket's values."""
    rows = _band_rows(vals, state, by, k)
    pcts = [j / grid for j in range(grid + 1)]
    sk = rows.groupBy(*by, "_i").agg(
        F.percentile_approx("_v", pcts, accuracy).alias("_q"), F.first("_r").alias("_r"),
        F.first("_below").alias("_below"), F.first("_band").alias("_m"))
    local = F.col("_r") - F.col("_below")
    slack = _MARGIN * F.col("_m") / F.lit(accuracy)
    j_lo = F.greatest(F.floor((local - slack) * F.lit(grid) / F.col("_m")), F.lit(0)).cast("int")
    j_hi = F.least(F.ceil((local + slack) * F.lit(grid) / F.col("_m")), F.lit(grid)).cast("int")
    cand = sk.select(*by, "_i", F.try_element_at("_q", j_lo + 1).alias("_nlo"), F.try_element_at("_q", j_hi + 1).alias("_nhi"))
    wide = _regroup(cand, by, ["_nlo", "_nhi"])
    return join_groups(state, wide, by)


def _finish(vals: DataFrame, state: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Rank the bracketed values exactly and pick each target."""
    rows = _band_rows(vals, state, by, k)
    # Ties collapse before the window, which then ranks distinct values of the band only.
    per_value = rows.groupBy(*by, "_i", (F.col("_r") - F.col("_below")).alias("_k"), "_v").agg(
        F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*by, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_value.withColumn("_cum", F.sum("_c").over(w))
    picked = ranked.where(F.col("_cum") >= F.col("_k")).groupBy(*by, "_i").agg(F.min("_v").alias("_q"))
    pivots = [F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}") for i in range(k)]
    wide = picked.groupBy(*by).agg(*pivots) if by else picked.agg(*pivots)
    if by:
        out = join_groups(state.select(*by, "n"), wide, by)
    else:
        row = wide.first()
        out = state.select("n", *[F.lit(row[f"q{i}"] if row else None).cast("double").alias(f"q{i}")
                                  for i in range(k)])
    return out.select(*by, "n", *[f"q{i}" for i in range(k)])


def _small(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """An ungrouped one-row aggregate fetched once and kept as a local relation."""
    if by:
        return df
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join on group keys, NULL keys matching each other.

    Ungrouped, ``right`` is a one-row aggregate; its values are fetched and added to
    ``left`` as literals, which keeps filters on them pushable.
    """
    by = list(by)
    if not by:
        row = right.first()
        return left.withColumns({c: F.lit(row[c] if row is not None else None).cast(t)
                                 for c, t in right.dtypes})
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in by], *[c for c in right.columns if c not in by])
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{k}")) for k in by]
    return left.join(r, cond, "inner").drop(*[f"_rk_{k}" for k in by])


def global_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                       accuracy: int = DEFAULT_ACCURACY) -> tuple[int, list[float | None]]:
    """Exact discrete percentiles over the whole table: (count, values); values None when empty."""
    row = exact_percentiles(df, value, probs, (), accuracy).first()
    if row is None or row["n"] == 0:
        return 0, [None] * len(probs)
    return row["n"], [row[f"q{i}"] for i in range(len(probs))]


def approx_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                       rel_error: float = 0.001, by: Sequence[str] = ()) -> DataFrame:
    """Sketch-based percentiles with rank error at most ``rel_error * n``; observed values only.

    The sketch runs at half the requested error, which keeps the answer inside the
    bound with room to spare after partial sketches from many partitions are merged.
    """
    accuracy = max(1, int(round(2.0 / rel_error)))
    vals = _clean_values(df, value, list(by))
    aggs = [F.count("_v").alias("n"), F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_q")]
    out = vals.groupBy(*by).agg(*aggs) if by else vals.agg(*aggs)
    return out.select(*by, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])


def trim_bounds(df: DataFrame, value: str, lo: float = 0.01, hi: float = 0.99,
                rel_error: float = 0.0) -> tuple[int, float | None, float | None]:
    """(rows with a value, lower bound, upper bound) for an outlier trim.

    ``rel_error=0`` gives exact discrete percentiles; a positive value gives sketch bounds
    with that relative rank error.
    """
    if rel_error and rel_error > 0:
        row = approx_percentiles(df, value, [lo, hi], rel_error).first()
        n = row["n"] if row else 0
        return n, (row["q0"] if n else None), (row["q1"] if n else None)
    n, (a, b) = global_percentiles(df, value, [lo, hi])
    return n, a, b


def trim_outliers(df: DataFrame, value: str, lo: float = 0.01, hi: float = 0.99,
                  rel_error: float = 0.0) -> DataFrame:
    """Keep rows whose value lies between the two percentiles, both ends included.

    NULL values go, as does everything when the input has no values.
    """
    _, a, b = trim_bounds(df, value, lo, hi, rel_error)
    if a is None:
        return df.where(F.lit(False))
    return df.where(F.col(value).between(F.lit(a), F.lit(b)))


def summary_stats(df: DataFrame, value: str, median_accuracy: int = 2 * DEFAULT_ACCURACY) -> DataFrame:
    """One row: rows, min, max, mean, sketch median and sample standard deviation.

    The median's rank error is at most n / ``median_accuracy`` (n / 20000 by default).
    """
    v = F.col(value)
    return df.where(v.isNotNull()).agg(
        F.count(v).alias("rows"),
        F.min(v).alias("min_price"),
        F.max(v).alias("max_price"),
        F.avg(v).alias("mean_price"),
        F.percentile_approx(v, 0.5, median_accuracy).alias("median_price"),
        F.stddev_samp(v).alias("std_price"),
    )


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: Sequence[str] = (), weight: str | None = None, rollup: bool = False) -> DataFrame:
    """RMSE, MAE and R^2 = 1 - SSE/SST per group; R^2 is 0 when SST is 0.

    Rows with a NULL label or prediction are skipped. With ``weight`` every row counts
    that many times; ``rollup`` adds an overall row with NULL group keys. SST uses the moment form sum(w*y^2) - (sum(w*y))^2 / W so the
    whole computation is one partially aggregated pass.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    y, p = F.col(label), F.col(prediction)
    base = df.where(y.isNotNull() & p.isNotNull())
    aggs = [
        F.sum(w).alias("_w"),
        F.sum(w * (p - y) * (p - y)).alias("_sse"),
        F.sum(w * F.abs(p - y)).alias("_sae"),
        F.sum(w * y).alias("_sy"),
        F.sum(w * y * y).alias("_syy"),
    ]
    if by:
        agg = (base.rollup(*by) if rollup else base.groupBy(*by)).agg(*aggs)
    else:
        agg = base.agg(*aggs)
    ybar = F.try_divide(F.col("_sy"), F.col("_w"))
    # Moment form of SST: one pass, no join back to a group mean. An SST within
    # rounding of zero counts as a constant label.
    sst = F.col("_syy") - F.col("_w") * ybar * ybar
    return agg.select(
        *by,
        F.col("_w").alias("rows"),
        F.sqrt(F.try_divide(F.col("_sse"), F.col("_w"))).alias("rmse"),
        F.try_divide(F.col("_sae"), F.col("_w")).alias("mae"),
        F.when(sst > F.lit(1e-12) * F.col("_syy"), F.lit(1.0) - F.try_divide(F.col("_sse"), sst))
        .otherwise(F.lit(0.0)).alias("r2"),
        F.col("_sse").alias("sse"),
        sst.alias("sst"),
    )


def quantiles(df: DataFrame, col: str, probs: Sequence[float], rel_error: float = 0.001,
              by: Sequence[str] = ()) -> DataFrame:
    """Quantiles that are observed values: sketch-based with rank error ``rel_error * n``,
    or exact discrete percentiles when ``rel_error`` is 0. NULL and NaN are ignored."""
    if rel_error and rel_error > 0:
        return approx_percentiles(df, col, probs, rel_error, by)
    return exact_percentiles(df, col, probs, by)
