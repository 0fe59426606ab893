"""Reports on ensemble members and on what drives the valuation model; cleaning from CSV to CSV."""

import math

import pytest
from deedflow.plans import cleaning, evaluation
from deedflow.sources import tables

from .conftest import sf_dir


def test_members_are_never_better_together_than_their_mean_square(spark):
    data = sf_dir("sf0.001")
    rows = evaluation.cv_bagging_members(spark, data).collect()
    assert sorted((r["fold"], r["member"]) for r in rows) == [(f, m) for f in range(10) for m in range(5)]
    for fold in range(10):
        mine = [r for r in rows if r["fold"] == fold]
        assert len({(r["ensemble_rmse"], r["test_rows"]) for r in mine}) == 1
        assert mine[0]["ensemble_rmse"] ** 2 <= sum(r["rmse"] ** 2 for r in mine) / 5 * (1 + 1e-9)
        for r in mine:
            assert r["rmse"] >= r["mae"] >= 0 and r["r2"] <= 1
            assert math.isclose(r["rmse_gain_pct"], 100 * (r["rmse"] - r["ensemble_rmse"]) / r["rmse"], abs_tol=1e-9)


def test_member_metrics_of_known_predictions(spark):
    preds = spark.createDataFrame([(0, 10.0, 11.0, [8.0, 14.0]), (0, 20.0, 19.0, [20.0, 18.0])],
                                  "fold int, label double, prediction double, members array<double>")
    first, second = evaluation.member_metrics(preds).orderBy("member").collect()
    assert first["rmse"] == pytest.approx(math.sqrt(2)) and second["rmse"] == pytest.approx(math.sqrt(10))
    assert first["ensemble_rmse"] == second["ensemble_rmse"] == 1.0 and first["test_rows"] == 2


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_cleaning_a_csv_copy_gives_the_rows_of_the_table(spark, size, tmp_path):
    data = sf_dir(size)
    raw = tables.read_export(spark, data)
    tables.write_csv(raw.select(*reversed(raw.columns)), str(tmp_path / "export"))
    found = cleaning.clean_csv(spark, str(tmp_path / "export"), str(tmp_path / "cleaned"), null=tables.CSV_NULL)
    expected = cleaning.clean_export(raw)[0]
    assert found.dtypes == expected.dtypes and found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()
