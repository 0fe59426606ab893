"""Backtest of quarterly retraining: each quarter is priced by a model that knows only earlier ones.

Training windows grow by a quarter at a time, and the trees of all windows are grown together. An area's
market price comes from the latest quarter before the deal in which the area had deals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.operators.features import ENCODED_COLUMNS, MARKET_KEYS, NUMERIC_FEATURES, ONE_HOT_COLUMNS
from deedflow.operators.growing import GrowingTrees
from deedflow.plans import market
from deedflow.sources.workspace import store

_RESULT = ("sale_year int, sale_quarter int, train_rows long, test_rows long, rmse double, mae double, bias double, "
           "naive_rmse double")


def earlier_area_means(rows: DataFrame, label: str = "label") -> DataFrame:
    """For each area and quarter with deals the mean label of the area's previous quarter with deals."""
    means = rows.where(F.col("area_name").isNotNull()).groupBy(*MARKET_KEYS).agg(F.avg(label).alias("mean"))
    before = F.lag("mean").over(Window.partitionBy("area_name").orderBy("sale_year", "sale_quarter"))
    return means.select(*[F.col(k).alias(f"_m_{k}") for k in MARKET_KEYS], before.alias("_area_mean_price"))


def backtest(rows: DataFrame) -> DataFrame:
    """Accuracy of five bagged trees for every quarter but the first, each trained on the quarters before it.

    ``rows`` are priced transactions with ``label``. ``bias`` is the mean of prediction minus label;
    ``naive_rmse`` is the error of taking the area's last known mean price instead. Fewer than two
    quarters give no rows.
    """
    known = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    rows = store(rows.select("transaction_id", "label", *MARKET_KEYS, "master_project", *ONE_HOT_COLUMNS, *known), "backtest-rows")
    means = store(earlier_area_means(rows), "earlier-area-means")
    quarters = [tuple(r) for r in rows.select("sale_year", "sale_quarter").distinct().orderBy("sale_year", "sale_quarter").collect()]
    number = F.array_position(F.lit([year * 4 + quarter for year, quarter in quarters] or [0]), F.col("sale_year") * 4 + F.col("sale_quarter"))
    numbered = rows.join(means, [rows[k].eqNullSafe(means[f"_m_{k}"]) for k in MARKET_KEYS], "left").withColumn(
        "quarter", (number - 1).cast("int"))
    grown = GrowingTrees(numbered, NUMERIC_FEATURES, "_area_mean_price", ENCODED_COLUMNS, ONE_HOT_COLUMNS)
    try:
        found = []
        if grown.trees:
            error, naive = F.col("prediction") - F.col("label"), F.col("market") - F.col("label")
            found = grown.priced().groupBy("quarter").agg(
                F.count(F.lit(1)), F.sqrt(F.avg(error * error)), F.avg(F.abs(error)), F.avg(error), F.sqrt(F.avg(naive * naive))).collect()
        return rows.sparkSession.createDataFrame([(*quarters[q], int(grown.before[q]), *rest) for q, *rest in found], _RESULT)
    finally:
        grown.release()


def backtest_quarterly_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the bagged model would have priced every quarter had it been retrained each time."""
    return backtest(market.kept_rows(spark, data_dir))
