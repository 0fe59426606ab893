"""Trees of growing windows: Spark's own trees, in a number of jobs that does not grow with the quarters."""

import pytest
from pyspark.sql import functions as F
from deedflow.operators.growing import GrowingTrees


def grown(rows):
    return GrowingTrees(rows, ["size"], "market", ["area"], ["kind"], members=2, depth=3)


def invented(spark, quarters):
    i = F.col("id")
    return spark.range(400 * quarters).select(
        i.cast("string").alias("transaction_id"), (i % quarters).cast("int").alias("quarter"),
        (i * 37 % 101).cast("double").alias("size"), F.when(i % 7 > 0, (i * 13 % 29).cast("double")).alias("market"),
        F.concat(F.lit("a"), i * 11 % 5).alias("area"), F.when(i % 3 > 0, F.concat(F.lit("k"), i % 3)).alias("kind"),
        (i * 37 % 101 * (1 + i % 3) + i * 11 % 5 * 40 + i * 7 % 13 + F.sqrt(i + 0.5)).alias("label")).persist()


def test_more_quarters_take_no_more_jobs(spark):
    jobs = []
    for quarters in (3, 9):
        rows, group = invented(spark, quarters), f"growing-{quarters}"
        rows.count()
        spark.sparkContext.setJobGroup(group, group)
        grown(rows).release()
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0
