"""Change-feed semantics on hand-built messages (made up for the tests)."""

import datetime as dt
from deedflow.sources.schemas import SCHEMAS

T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def _export(spark):
    return spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "transaction_id string, v double")


def _updates(spark, rows):
    return spark.createDataFrame(rows, "update_id long, changed_at timestamp, op string, transaction_id string, v double")


def _snapshot(df):
    return sorted((r["transaction_id"], r["v"]) for r in df.collect())


MSGS = [
    (1, T0, "upsert", "a", 10.0),
    (2, T0 - dt.timedelta(days=3), "upsert", "a", 99.0),
    (3, T0, "upsert", "b", 20.0),
    (4, T0, "upsert", "b", 21.0),
    (5, T0, "delete", "c", None),
    (6, T0, "upsert", "d", 40.0),
    (6, T0, "upsert", "d", 40.0),
    (7, T0, "delete", "e", None),
]


def _empty_tables(spark, folder):
    for name in ("land_transactions", "transaction_updates"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _moved(df):
    """The lines of the plan that gather or move rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line or "Join" in line)


def test_copies_are_counted_without_moving_whole_rows(spark, tmp_path):
    from deedflow.plans import profiling

    assert "building_name_en" not in _moved(profiling.duplicate_transactions(spark, _empty_tables(spark, tmp_path)))
