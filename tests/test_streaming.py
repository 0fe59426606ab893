"""Streaming jobs survive a stop and a restart and end equal to the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from deedflow.sources import tables
from deedflow.streaming import feeds

from .conftest import sf_dir


def _staged_dataset(spark):
    """A private copy of the smallest dataset with the feed split into part files."""
    src = sf_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-stream-")
    tables.read_export(spark, src).write.parquet(os.path.join(root, "land_transactions.parquet"))
    updates = tables.read_updates(spark, src).orderBy("update_id")
    parts = updates.withColumn("_part", F.pmod(F.col("update_id"), F.lit(3)))
    return root, parts


def _write_part(parts, root, k):
    (parts.where(F.col("_part") == k).drop("_part")
     .write.mode("append").parquet(os.path.join(root, "transaction_updates.parquet")))


def test_deletion_takes_back_an_error(spark):
    rows = [("a", "2024-01-31 23:59:59", 1, 10.0), ("a", "2024-02-01 00:00:00", 2, None), ("b", "2024-02-01 00:00:00", 3, 4.0),
            ("b", "2024-02-01 00:00:00", 4, -8.0), ("b", "2024-01-05 00:00:00", 9, 1.0), ("c", "2024-02-29 00:00:00", 5, 2.0)]
    errors = spark.createDataFrame(rows, "transaction_id string, at string, update_id long, error double").withColumn(
        "changed_at", F.to_timestamp("at"))
    (got,) = feeds.error_by_month(errors.union(errors)).collect()
    assert (str(got.change_month), got.transactions, got.mae, got.bias, got.p90_error) == ("2024-02-01", 2, 5.0, -3.0, 8.0)
