"""Shared fixtures: a local Spark session and DuckDB comparison helpers."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["land_transactions", "transaction_updates", "valuation_requests", "area_codes", "procedure_codes"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="deedflow-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("deedflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str):
    """A DuckDB connection with each registry table as a view of the same Parquet file."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Compare two row lists as multisets; doubles within a relative tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)


def compare_with_sql(df, sql: str, data_dir: str, rel: float = 1e-9):
    """Run ``sql`` on DuckDB over ``data_dir`` and compare with the Spark DataFrame."""
    con = duck(data_dir)
    rel_cols = [c[0] for c in con.execute(sql).description]
    assert rel_cols == df.columns, (rel_cols, df.columns)
    expected = con.execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, rel=rel)
