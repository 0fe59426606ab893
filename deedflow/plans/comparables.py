"""Comparable sales: the latest deals for the same kind of home in the same area, nearest in size.

A popular area has far too many pairs of requests and sales to compare, or to sort in one
task. Most of the work is therefore done on what decides a result: requests that agree in
area, kind, quarter and size get the same sales, and of the sales of one size in a quarter only
those with the smallest ids can be chosen. The sizes of a market and quarter are numbered
from small to large, square metre by square metre, so that the neighbours of a requested size
are found by their numbers with a plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.plans import market, requests
from deedflow.sources.workspace import store

#: What a sale has in common with a request; NULL bedrooms match NULL bedrooms.
MARKET = ["area_name", "property_sub_type", "_rooms"]
RESULT = ["request_id", "sale_rank", "transaction_id", "sale_year", "sale_quarter", "procedure_area", "price_per_sqm"]


def _markets(rows: DataFrame, *others: str) -> DataFrame:
    """The market, quarter (counted from year 0) and size of each row, and ``others``."""
    return rows.where(F.col("area_name").isNotNull()).select(
        "area_name", "property_sub_type", F.coalesce("bedrooms", F.lit(-1)).alias("_rooms"),
        (F.col("sale_year") * 4 + F.col("sale_quarter") - 1).alias("_quarter"), "procedure_area", *others)


def find_comparables(wanted: DataFrame, sales: DataFrame, n: int = 5, label: str = "label") -> DataFrame:
    """Up to ``n`` sales per ``request_id`` of an earlier quarter, ranked from 1.

    Both tables have the columns of cleaned transactions; ``wanted`` has one row per request,
    ``sales`` may repeat rows. Later quarters come first, then sizes nearest to the requested one,
    then smaller transaction ids. A NULL area matches nothing. Requests without comparable sales
    have no rows.
    """
    asked = _markets(wanted, "request_id")
    shapes = asked.select(*MARKET, "_quarter", "procedure_area").distinct()

    # Of each size the n smallest ids; Spark cuts every partition down before it shuffles.
    same_size = [*MARKET, "_quarter", "procedure_area"]
    sold = _markets(sales, "transaction_id", F.col(label).alias("price_per_sqm"))
    place = F.dense_rank().over(Window.partitionBy(*same_size).orderBy("transaction_id"))
    first = sold.withColumn("_place", place).where(F.col("_place") <= n)
    sizes = store(first.groupBy(*same_size).agg(
        F.array_sort(F.collect_set(F.struct("transaction_id", "price_per_sqm"))).alias("_deals")), "sold-sizes")

    # The latest quarters before the request that hold n sales together: n quarters at most.
    history = sizes.groupBy(*MARKET, "_quarter").agg(F.sum(F.size("_deals")).alias("deals")).groupBy(*MARKET).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_quarter").alias("quarter"), "deals")), asc=False).alias("_history"))
    before = F.slice(F.filter("_history", lambda h: h["quarter"] < F.col("_quarter")), 1, n)
    deals_after = lambda i: F.aggregate(F.slice("_before", F.lit(1), i), F.lit(0).cast("long"), lambda total, h: total + h["deals"])
    searched = shapes.join(history, MARKET).withColumn("_before", before).select(
        *MARKET, F.col("_quarter").alias("_asked"), "procedure_area",
        F.explode(F.filter("_before", lambda h, i: deals_after(i) < n)["quarter"]).alias("_quarter"))

    # Sizes are numbered per market and quarter: within a square metre, then by what lies below it.
    numbers = sizes.select(*same_size, F.lit(1).alias("_sold")).unionByName(
        searched.select(*same_size).distinct().withColumn("_sold", F.lit(0))).withColumn("_metre", F.floor("procedure_area"))
    metre = [*MARKET, "_quarter", "_metre"]
    below = Window.partitionBy(*MARKET, "_quarter").orderBy("_metre").rowsBetween(Window.unboundedPreceding, -1)
    offsets = numbers.groupBy(*metre).agg(F.sum("_sold").alias("_in")).select(
        *metre, F.coalesce(F.sum("_in").over(below), F.lit(0)).alias("_below"))
    within = Window.partitionBy(*metre).orderBy("procedure_area").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    numbers = store(numbers.withColumn("_number", F.sum("_sold").over(within)).join(offsets, metre).select(
        *same_size, "_sold", (F.col("_number") + F.col("_below")).alias("_number")), "numbered-sizes")

    # n sizes on either side hold the nearest n sales.
    near = searched.join(numbers.where("_sold = 0").drop("_sold"), same_size).withColumnRenamed("procedure_area", "_size").withColumn(
        "_number", F.explode(F.sequence(F.col("_number") - (n - 1), F.col("_number") + n)))
    offered = sizes.join(numbers.where("_sold = 1").drop("_sold"), same_size)
    found = near.join(offered, [*MARKET, "_quarter", "_number"]).select(
        *MARKET, "_asked", "_size", "_quarter", "procedure_area", F.inline("_deals"))
    order = Window.partitionBy(*MARKET, "_asked", "_size").orderBy(
        F.desc("_quarter"), F.abs(F.col("procedure_area") - F.col("_size")), "transaction_id")
    best = found.withColumn("sale_rank", F.row_number().over(order)).where(F.col("sale_rank") <= n)
    return asked.withColumnsRenamed({"_quarter": "_asked", "procedure_area": "_size"}).join(best, [*MARKET, "_asked", "_size"]).select(
        "request_id", "sale_rank", "transaction_id", F.expr("_quarter div 4").cast("int").alias("sale_year"),
        (F.col("_quarter") % 4 + 1).cast("int").alias("sale_quarter"), "procedure_area", "price_per_sqm")


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest comparable sales for every residential valuation request."""
    wanted = requests.clean_valuation_requests(spark, data_dir).where("is_residential = 1 AND procedure_area > 0")
    return find_comparables(wanted, market.kept_rows(spark, data_dir).where("procedure_group = 'Sales'"))


COMPARABLE_SALES_SQL = market.KEPT_ROWS_CTE + """,
req AS (""" + requests.CLEAN_VALUATION_REQUESTS_SQL + """),
sales AS (SELECT DISTINCT ON (transaction_id) * FROM kept WHERE procedure_group = 'Sales')
SELECT r.request_id,
       CAST(row_number() OVER (PARTITION BY r.request_id
            ORDER BY s.sale_year DESC, s.sale_quarter DESC, abs(s.procedure_area - r.procedure_area), s.transaction_id)
            AS INTEGER) AS sale_rank,
       s.transaction_id, s.sale_year, s.sale_quarter, s.procedure_area, s.label AS price_per_sqm
FROM req r JOIN sales s
  ON s.area_name = r.area_name AND s.property_sub_type = r.property_sub_type AND s.bedrooms IS NOT DISTINCT FROM r.bedrooms
 AND s.sale_year * 4 + s.sale_quarter < r.sale_year * 4 + r.sale_quarter
WHERE r.is_residential = 1 AND r.procedure_area > 0
QUALIFY sale_rank <= 5
"""
