"""Like-for-like price index against a least-squares fit on the full design matrix."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedflow.plans import hedonic, market

from .conftest import sf_dir

DEAL = ("sale_year int, sale_quarter int, procedure_area double, label double, area_name string, master_project string, property_type string, "
        "property_sub_type string, reg_type string, procedure_group string, bedrooms int, has_parking tinyint, is_penthouse tinyint")


def deal(quarter, label, area="Marina", size=100.0, bedrooms=1, project="P"):
    return 2020 + quarter // 4, quarter % 4 + 1, size, label, area, project, "Unit", "Flat", "Ready", "Sales", bedrooms, 1, 0


def fitted(rows):
    """Index by quarter from the design matrix with a column per value."""
    terms = sorted({(i, r[i]) for r in rows for i in range(4, 13)} | {("q", r[:2]) for r in rows}, key=str)
    x = np.array([[1.0, np.log(r[2]), *(float(r[:2] == v if c == "q" else r[c] == v) for c, v in terms)] for r in rows])
    effects = np.linalg.lstsq(x, np.log([r[3] for r in rows]), rcond=None)[0][2:]
    quarters = {v: effects[i] for i, (c, v) in enumerate(terms) if c == "q"}
    return {q: 100 * np.exp(e - quarters[min(quarters)]) for q, e in quarters.items()}


def index(df):
    return {(r.sale_year, r.sale_quarter): r.price_index for r in hedonic.like_for_like_index(df).collect()}


def test_equals_the_fit_on_the_design_matrix(spark):
    rng = random.Random(8)
    rows = [deal(q := rng.randrange(6), rng.uniform(5e3, 2e4) * (1 + q / 5), rng.choice(["Marina", "marina", None, "None"]), rng.uniform(30, 300),
                 rng.choice([None, 0, 1, 2]), rng.choice("PQR")) for _ in range(400)]
    assert index(spark.createDataFrame(rows + rows[:50], DEAL)) == pytest.approx(fitted(rows + rows[:50]), rel=1e-7)


def test_a_quarter_with_nothing_in_common_has_no_index(spark):
    rows = [deal(0, 100.0), deal(0, 110.0, size=50.0), deal(1, 200.0), deal(2, 300.0, area="Creek"), deal(2, 330.0, area="Creek", size=70.0)]
    got = {(r.sale_year, r.sale_quarter): r for r in hedonic.like_for_like_index(spark.createDataFrame(rows, DEAL)).collect()}
    assert got[2020, 1].price_index == got[2020, 1].mean_price_index == 100.0
    assert got[2020, 2].price_index == pytest.approx(fitted(rows)[2020, 2]) and got[2020, 3].price_index is None
    assert got[2020, 3].mean_price_index == pytest.approx(300.0) and got[2020, 3].transactions == 2


def test_dearer_quarter_changes_only_itself(spark):
    kept = market.kept_rows(spark, sf_dir("sf0.001"))
    before = index(kept)
    later = sorted(before)[len(before) // 2]
    now = index(kept.withColumn("label", F.when((F.col("sale_year") == later[0]) & (F.col("sale_quarter") == later[1]), F.col("label") * 3).otherwise(F.col("label"))))
    for quarter, value in before.items():
        assert now[quarter] == (None if value is None else pytest.approx(value * (3 if quarter == later else 1), rel=1e-6))


def test_no_deals(spark):
    assert hedonic.like_for_like_index(spark.createDataFrame([], DEAL)).count() == 0
