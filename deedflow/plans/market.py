"""Priced residential rows, the outlier trim and area-by-quarter market statistics.

The model population ("kept rows") is every cleaned residential transaction with a
positive area and a price per square metre, trimmed to the exact 1st..99th percentile
band of that price. Repeated export rows count separately everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import stats
from deedflow.plans.cleaning import CLEANED_TRANSACTIONS_CTE, cleaned_path, cleaned_table

MARKET_KEYS = ["area_name", "sale_year", "sale_quarter"]
TRIM_LOW, TRIM_HIGH = 0.01, 0.99


def price_expr() -> F.Column:
    """Price per square metre from the logged worth: exp(worth) / area."""
    return F.try_divide(F.exp(F.col("actual_worth")), F.col("procedure_area"))


def priced_residential(clean: DataFrame, label: str = "label") -> DataFrame:
    """Residential rows with positive area and a non-NULL price in column ``label``."""
    return (
        clean.where((F.col("is_residential") == 1) & (F.col("procedure_area") > 0))
        .withColumn(label, price_expr())
        .where(F.col(label).isNotNull())
    )


@dataclass(frozen=True)
class TrimBounds:
    """Exact trim bounds and the population they were taken over."""

    rows_before: int
    lower: float | None
    upper: float | None


_BOUNDS_MEMO: dict[str, TrimBounds] = {}


def exact_trim_bounds(priced: DataFrame, label: str = "label") -> TrimBounds:
    """Exact 1st and 99th percentiles of the priced rows."""
    n, lo, hi = stats.trim_bounds(priced, label, TRIM_LOW, TRIM_HIGH)
    return TrimBounds(n, lo, hi)


def apply_trim(priced: DataFrame, bounds: TrimBounds, label: str = "label") -> DataFrame:
    """Rows whose label lies inside the bounds, both ends included."""
    if bounds.lower is None:
        return priced.where(F.lit(False))
    return priced.where(F.col(label).between(F.lit(bounds.lower), F.lit(bounds.upper)))


def dataset_bounds(spark: SparkSession, data_dir: str) -> TrimBounds:
    """Trim bounds of a dataset's cleaned table, computed once per cleaned table."""
    key = cleaned_path(spark, data_dir)
    if key not in _BOUNDS_MEMO:
        _BOUNDS_MEMO[key] = exact_trim_bounds(priced_residential(cleaned_table(spark, data_dir)))
    return _BOUNDS_MEMO[key]


def kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trimmed residential model population of a dataset, with ``label``."""
    priced = priced_residential(cleaned_table(spark, data_dir))
    return apply_trim(priced, dataset_bounds(spark, data_dir))


def market_mean(kept: DataFrame, keys=MARKET_KEYS, value: str = "label") -> DataFrame:
    """Mean value and row count per key group; NULL keys form their own group."""
    return kept.groupBy(*keys).agg(
        F.avg(value).alias("area_mean_price"), F.count(F.lit(1)).alias("transactions")
    )


def market_stats(kept: DataFrame, keys=MARKET_KEYS, value: str = "label") -> DataFrame:
    """Mean, exact median and count per key group."""
    means = kept.groupBy(*keys).agg(F.avg(value).alias("area_mean_price"))
    medians = stats.exact_percentiles(kept, value, [0.5], keys).select(
        *keys, F.col("q0").alias("area_median_price"), F.col("n").alias("area_transaction_count"))
    return stats.join_groups(means, medians, keys).select(
        *keys, "area_mean_price", "area_median_price", "area_transaction_count")


def market_median_volume(kept: DataFrame, keys=MARKET_KEYS, value: str = "label") -> DataFrame:
    """Exact median and row count per key group (the median and volume history columns)."""
    return market_stats(kept, keys, value).select(*keys, "area_median_price", "area_transaction_count")


def market_momentum(stats_df: DataFrame, entity: str = "area_name", value: str = "area_mean_price") -> DataFrame:
    """Change of ``value`` against the same entity's immediately preceding calendar quarter.

    A self-join on the previous quarter's index (not a lag) makes a missing quarter
    give NULL instead of a comparison with an older one.
    """
    idx = F.col("sale_year") * 4 + F.col("sale_quarter") - 1
    cur = stats_df.withColumn("_q", idx)
    prev = stats_df.select(
        F.col(entity).alias("_pe"), (idx + 1).alias("_pq"), F.col(value).alias("prev_mean_price"))
    joined = cur.join(prev, F.col(entity).eqNullSafe(F.col("_pe")) & (F.col("_q") == F.col("_pq")), "left")
    return joined.select(
        entity, "sale_year", "sale_quarter", value, "prev_mean_price",
        F.try_divide(F.col(value) - F.col("prev_mean_price"), F.col("prev_mean_price")).alias("area_momentum"),
    )


def area_quarter_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trimmed residential price per square metre per area and quarter."""
    return market_mean(kept_rows(spark, data_dir)).select(*MARKET_KEYS, "area_mean_price", "transactions")


def area_quarter_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-by-quarter mean and exact median price per square metre with volume."""
    return market_stats(kept_rows(spark, data_dir))


def area_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-to-quarter change of each area's mean price per square metre."""
    return market_momentum(area_quarter_mean_price(spark, data_dir))


def price_index(stats_df: DataFrame, entity: str = "area_name", value: str = "area_mean_price") -> DataFrame:
    """``value`` as an index per entity: 100 at the entity's first quarter, scaled from there.

    The base is found with a partially aggregated ``min_by`` over the statistics table,
    so no window has to hold an entity's history; the NULL entity is its own series.
    """
    qi = F.col("sale_year") * 4 + F.col("sale_quarter")
    base = stats_df.groupBy(F.col(entity).alias("_e")).agg(
        F.min_by(F.struct(F.col("sale_year").alias("base_year"), F.col("sale_quarter").alias("base_quarter"),
                          F.col(value).alias("_base")), qi).alias("_b"))
    joined = stats_df.join(base, F.col(entity).eqNullSafe(F.col("_e")), "inner")
    return joined.select(
        entity, "sale_year", "sale_quarter", value, F.col("_b.base_year").alias("base_year"),
        F.col("_b.base_quarter").alias("base_quarter"),
        (F.lit(100.0) * F.try_divide(F.col(value), F.col("_b._base"))).alias("price_index"))


def area_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's trimmed mean residential price per square metre, indexed to 100 at its first quarter."""
    return price_index(area_quarter_mean_price(spark, data_dir))


def unit_price_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trim bounds with the priced rows before and after the trim."""
    priced = priced_residential(cleaned_table(spark, data_dir))
    b = dataset_bounds(spark, data_dir)
    if b.lower is None:
        return spark.createDataFrame([(0, None, None, 0)], _BOUNDS_SCHEMA)
    return priced.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.lit(b.lower).alias("lower_bound"),
        F.lit(b.upper).alias("upper_bound"),
        F.count_if(F.col("label").between(F.lit(b.lower), F.lit(b.upper))).alias("rows_after"),
    )


_BOUNDS_SCHEMA = "rows_before bigint, lower_bound double, upper_bound double, rows_after bigint"


def trim_outliers_approx(spark: SparkSession, data_dir: str, rel_error: float = 0.001) -> DataFrame:
    """Sketch-based trim bounds (rank error ``rel_error * n``) and the rows they keep."""
    priced = priced_residential(cleaned_table(spark, data_dir))
    n, lo, hi = stats.trim_bounds(priced, "label", TRIM_LOW, TRIM_HIGH, rel_error)
    if lo is None:
        return spark.createDataFrame([(0, None, None, 0)], _BOUNDS_SCHEMA)
    return priced.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.lit(lo).alias("lower_bound"),
        F.lit(hi).alias("upper_bound"),
        F.count_if(F.col("label").between(F.lit(lo), F.lit(hi))).alias("rows_after"),
    )


QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def unit_price_quantiles_approx(spark: SparkSession, data_dir: str, rel_error: float = 0.001) -> DataFrame:
    """Sketch quantiles of the untrimmed priced residential rows."""
    priced = priced_residential(cleaned_table(spark, data_dir))
    q = stats.approx_percentiles(priced, "label", QUANTILE_PROBS, rel_error)
    return q.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("p"), F.col(f"q{i}").alias("value")) for i, p in enumerate(QUANTILE_PROBS)
    ])))


def unit_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean, sketch median and sample deviation of the kept prices."""
    return stats.summary_stats(kept_rows(spark, data_dir), "label")


def quarterly_city_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide quarterly volume, mean and exact median price and active areas."""
    kept = kept_rows(spark, data_dir)
    keys = ["sale_year", "sale_quarter"]
    agg = kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("label").alias("mean_price"),
        F.count_distinct("area_name").alias("areas"),
    )
    med = stats.exact_percentiles(kept, "label", [0.5], keys).select(*keys, F.col("q0").alias("median_price"))
    return stats.join_groups(agg, med, keys).select(
        *keys, "transactions", "mean_price", "median_price", "areas")


def bedroom_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept volume, mean and exact median price and mean size per bedroom count."""
    kept = kept_rows(spark, data_dir)
    agg = kept.groupBy("bedrooms").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("label").alias("mean_price"),
        F.avg("procedure_area").alias("mean_area"),
    )
    med = stats.exact_percentiles(kept, "label", [0.5], ["bedrooms"]).select(
        "bedrooms", F.col("q0").alias("median_price"))
    return stats.join_groups(agg, med, ["bedrooms"]).select(
        "bedrooms", "transactions", "mean_price", "median_price", "mean_area")


def procedure_group_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly volume and untrimmed mean price per procedure group, all usages."""
    clean = cleaned_table(spark, data_dir)
    priced = (F.col("procedure_area") > 0) & F.col("actual_worth").isNotNull()
    return clean.groupBy("sale_year", "procedure_group").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(priced).alias("priced"),
        F.avg(F.when(priced, price_expr())).alias("mean_price"),
    )


def area_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly transactions per area and registration type with the residential count."""
    clean = cleaned_table(spark, data_dir)
    return clean.groupBy("area_name", "sale_year", "reg_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_residential") == 1).alias("residential"),
    )


# Reference SQL (DuckDB): the cleaned table, then ``priced`` (residential, positive area,
# price per square metre as ``label``), exact rank-based trim bounds and ``kept``.
KEPT_ROWS_CTE = CLEANED_TRANSACTIONS_CTE + r""",
priced AS (
  SELECT *, exp(actual_worth) / procedure_area AS label
  FROM clean
  WHERE is_residential = 1 AND procedure_area > 0 AND actual_worth IS NOT NULL
),
ranked AS (
  SELECT label, row_number() OVER (ORDER BY label) AS rn, count(*) OVER () AS n FROM priced
),
bounds AS (
  SELECT min(label) FILTER (WHERE rn >= ceil(0.01 * n)) AS lo,
         min(label) FILTER (WHERE rn >= ceil(0.99 * n)) AS hi,
         count(*) AS n
  FROM ranked
),
kept AS (
  SELECT priced.* FROM priced, bounds WHERE label BETWEEN bounds.lo AND bounds.hi
)
"""

AREA_QUARTER_MEAN_PRICE_SQL = KEPT_ROWS_CTE + """
SELECT area_name, sale_year, sale_quarter, avg(label) AS area_mean_price, count(*) AS transactions
FROM kept GROUP BY area_name, sale_year, sale_quarter
"""

# Group median: smallest value whose rank reaches half the group.
_GROUP_MEDIAN = """
  SELECT {keys}, min(label) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_price
  FROM (SELECT {keys}, label,
               row_number() OVER (PARTITION BY {keys} ORDER BY label) AS rn,
               count(*) OVER (PARTITION BY {keys}) AS n
        FROM kept)
  GROUP BY {keys}
"""

AREA_QUARTER_MARKET_STATS_SQL = KEPT_ROWS_CTE + """,
med AS (""" + _GROUP_MEDIAN.format(keys="area_name, sale_year, sale_quarter") + """)
SELECT k.area_name, k.sale_year, k.sale_quarter, avg(k.label) AS area_mean_price,
       any_value(m.median_price) AS area_median_price, count(*) AS area_transaction_count
FROM kept k JOIN med m
  ON k.area_name IS NOT DISTINCT FROM m.area_name AND k.sale_year = m.sale_year
 AND k.sale_quarter = m.sale_quarter
GROUP BY k.area_name, k.sale_year, k.sale_quarter
"""

AREA_MOMENTUM_SQL = KEPT_ROWS_CTE + """,
s AS (SELECT area_name, sale_year, sale_quarter, avg(label) AS area_mean_price,
             sale_year * 4 + sale_quarter - 1 AS qi
      FROM kept GROUP BY area_name, sale_year, sale_quarter)
SELECT c.area_name, c.sale_year, c.sale_quarter, c.area_mean_price,
       p.area_mean_price AS prev_mean_price,
       (c.area_mean_price - p.area_mean_price) / p.area_mean_price AS area_momentum
FROM s c LEFT JOIN s p ON c.area_name IS NOT DISTINCT FROM p.area_name AND p.qi = c.qi - 1
"""

AREA_PRICE_INDEX_SQL = KEPT_ROWS_CTE + """,
s AS (SELECT area_name, sale_year, sale_quarter, avg(label) AS area_mean_price
      FROM kept GROUP BY area_name, sale_year, sale_quarter),
b AS (SELECT area_name, arg_min(sale_year, sale_year * 4 + sale_quarter) AS base_year,
             arg_min(sale_quarter, sale_year * 4 + sale_quarter) AS base_quarter,
             arg_min(area_mean_price, sale_year * 4 + sale_quarter) AS base_price
      FROM s GROUP BY area_name)
SELECT s.area_name, s.sale_year, s.sale_quarter, s.area_mean_price, b.base_year, b.base_quarter,
       100.0 * s.area_mean_price / b.base_price AS price_index
FROM s JOIN b ON s.area_name IS NOT DISTINCT FROM b.area_name
"""

UNIT_PRICE_TRIM_BOUNDS_SQL = KEPT_ROWS_CTE + """
SELECT (SELECT count(*) FROM priced) AS rows_before, lo AS lower_bound, hi AS upper_bound,
       (SELECT count(*) FROM kept) AS rows_after
FROM bounds
"""

QUARTERLY_CITY_MARKET_SQL = KEPT_ROWS_CTE + """,
med AS (""" + _GROUP_MEDIAN.format(keys="sale_year, sale_quarter") + """)
SELECT k.sale_year, k.sale_quarter, count(*) AS transactions, avg(k.label) AS mean_price,
       any_value(m.median_price) AS median_price, count(DISTINCT k.area_name) AS areas
FROM kept k JOIN med m ON k.sale_year = m.sale_year AND k.sale_quarter = m.sale_quarter
GROUP BY k.sale_year, k.sale_quarter
"""

BEDROOM_PRICE_PROFILE_SQL = KEPT_ROWS_CTE + """,
med AS (""" + _GROUP_MEDIAN.format(keys="bedrooms") + """)
SELECT k.bedrooms, count(*) AS transactions, avg(k.label) AS mean_price,
       any_value(m.median_price) AS median_price, avg(k.procedure_area) AS mean_area
FROM kept k JOIN med m ON k.bedrooms IS NOT DISTINCT FROM m.bedrooms
GROUP BY k.bedrooms
"""

PROCEDURE_GROUP_VOLUME_SQL = CLEANED_TRANSACTIONS_CTE + """
SELECT sale_year, procedure_group, count(*) AS transactions,
       count(*) FILTER (WHERE procedure_area > 0 AND actual_worth IS NOT NULL) AS priced,
       avg(exp(actual_worth) / procedure_area)
         FILTER (WHERE procedure_area > 0 AND actual_worth IS NOT NULL) AS mean_price
FROM clean GROUP BY sale_year, procedure_group
"""

AREA_YEAR_VOLUME_SQL = CLEANED_TRANSACTIONS_CTE + """
SELECT area_name, sale_year, reg_type, count(*) AS transactions,
       count(*) FILTER (WHERE is_residential = 1) AS residential
FROM clean GROUP BY area_name, sale_year, reg_type
"""
