"""Laws of the reports that have no exact SQL form, checked on the smallest dataset."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedflow.plans import evaluation, market, modelframe

from .conftest import sf_dir


@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.001")


def _prices(spark, data):
    return sorted(r[0] for r in market.priced_residential(
        market.cleaned_table(spark, data)).select("label").collect())


def _rank_ok(prices, value, p, slack):
    n = len(prices)
    target = math.ceil(round(p * n, 9))
    ranks = [i + 1 for i, v in enumerate(prices) if v == value]
    return ranks and min(abs(r - target) for r in ranks) <= slack


def test_sketch_bounds_and_quantiles_respect_rank_error(spark, data):
    prices = _prices(spark, data)
    n = len(prices)
    t = market.trim_outliers_approx(spark, data).first()
    assert t["rows_before"] == n
    assert _rank_ok(prices, t["lower_bound"], 0.01, 0.001 * n + 1)
    assert _rank_ok(prices, t["upper_bound"], 0.99, 0.001 * n + 1)
    assert t["rows_after"] == sum(1 for v in prices if t["lower_bound"] <= v <= t["upper_bound"])
    q = market.unit_price_quantiles_approx(spark, data).collect()
    assert [r["p"] for r in q] == market.QUANTILE_PROBS
    for r in q:
        assert _rank_ok(prices, r["value"], r["p"], 0.001 * n + 1)


def test_summary_matches_kept_rows(spark, data):
    kept = sorted(r[0] for r in market.kept_rows(spark, data).select("label").collect())
    s = market.unit_price_summary(spark, data).first()
    assert s["rows"] == len(kept) and s["min_price"] == kept[0] and s["max_price"] == kept[-1]
    assert math.isclose(s["mean_price"], float(np.mean(kept)), rel_tol=1e-9)
    assert math.isclose(s["std_price"], float(np.std(kept, ddof=1)), rel_tol=1e-9)
    assert _rank_ok(kept, s["median_price"], 0.5, math.ceil(len(kept) / 10000))


def test_model_frame_rows_and_features(spark, data):
    mf = modelframe.model_frame(spark, data)
    frame = modelframe.build_model_frame(spark, data).collect()
    assert len(frame) == market.kept_rows(spark, data).count()
    assert len({r["row_id"] for r in frame}) == len(frame)
    assert {len(r["features"]) for r in frame} == {len(mf.features.slot_names)}
    ext = modelframe.build_extended_model_frame(spark, data).collect()
    assert len(ext) == len(frame) and len(ext[0]["features"]) > len(frame[0]["features"])


def test_scaling_stats_are_population_moments(spark, data):
    mf = modelframe.model_frame(spark, data)
    rows = mf.frame.where("split = 'train'").select("features", "label").collect()
    x = np.array([r["features"] for r in rows])
    got = {r["feature"]: r for r in modelframe.feature_scaling_stats(spark, data).collect()}
    for i, name in enumerate(mf.features.slot_names):
        sd = x[:, i].std()
        assert math.isclose(got[name]["mean"], x[:, i].mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[name]["scale"], sd if sd > 0 else 1.0, rel_tol=1e-6, abs_tol=1e-9)
    assert got["label"]["slot"] is None


def test_cross_validation_laws(spark, data):
    per_fold = evaluation.cv_fold_metrics(spark, data).collect()
    assert len(per_fold) == 30
    for r in per_fold:
        assert r["rmse"] >= r["mae"] >= 0 and r["r2"] <= 1
    for name, fn in [("decision_tree", evaluation.cv_single_tree), ("bagging", evaluation.cv_bagging),
                     ("gradient_boosting", evaluation.cv_boosting)]:
        s = fn(spark, data).first()
        vals = [r["rmse"] for r in per_fold if r["model_name"] == name]
        assert math.isclose(s["avg_rmse"], float(np.mean(vals)), rel_tol=1e-9)
        assert math.isclose(s["std_rmse"], float(np.std(vals)), rel_tol=1e-9, abs_tol=1e-9)
    oof = evaluation.out_of_fold_predictions(spark, data)
    assert oof.count() == oof.select("transaction_id").distinct().count()
    folds = modelframe.assign_folds(spark, data)
    assert oof.count() == folds.count()
    preds = evaluation.oof_predictions(spark, data, "bagging")
    bounds = {f: (lo, hi) for f, lo, hi in [
        (f, *modelframe.model_frame(spark, data).frame.where(F.col("fold") != f)
         .agg(F.min("label"), F.max("label")).first()) for f in range(10)]}
    for r in preds.select("fold", "prediction").collect():
        lo, hi = bounds[r["fold"]]
        assert lo - 1e-6 <= r["prediction"] <= hi + 1e-6


def test_boosting_curve_laws(spark, data):
    rows = evaluation.boosting_training_curve(spark, data).collect()
    mean_label = modelframe.model_frame(spark, data).frame.agg(F.avg("label")).first()[0]
    prev = float("inf")
    for r in rows:
        assert math.isclose(r["mean_prediction"], (1 - 0.9 ** r["round"]) * mean_label, rel_tol=1e-9)
        assert r["train_rmse"] <= prev + 1e-9
        prev = r["train_rmse"]


def test_model_comparison(spark, data):
    rows = {r["model_name"]: r for r in evaluation.evaluate_models(spark, data).collect()}
    assert set(rows) == {"decision_tree", "bagging", "gradient_boosting", "mlp"}
    base = rows["decision_tree"]["avg_rmse"]
    for r in rows.values():
        assert math.isclose(r["rmse_gain_pct"], 100 * (base - r["avg_rmse"]) / base, abs_tol=1e-9)
    assert rows["mlp"]["std_rmse"] is None and rows["decision_tree"]["rmse_gain_pct"] == 0
