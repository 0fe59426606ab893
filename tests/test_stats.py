"""Exact percentiles against a brute-force definition, trims and regression metrics."""

import math
import random

import pytest

from deedflow.operators import stats


def brute_percentile(values, p):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vals:
        return None
    rank = max(1, math.ceil(round(p * len(vals), 9)))
    return vals[rank - 1]


@pytest.mark.parametrize("seed,accuracy,max_band", [(1, 10000, 2_000_000), (2, 50, 2_000_000), (3, 5, 2_000_000),
                                                     (4, 100, 10), (5, 20, 3)])
def test_grouped_exact_percentiles_match_brute_force(spark, seed, accuracy, max_band):
    rnd = random.Random(seed)
    rows = []
    for i in range(3000):
        # One hot group holds about a third of the rows; values have ties, NULLs and NaN.
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{i % 11}")
        v = rnd.choice([None, float("nan"), float(rnd.randint(0, 50)), rnd.random() * 100])
        rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    probs = [0.01, 0.5, 0.99]
    got = {r["g"]: [r["q0"], r["q1"], r["q2"]] for r in
           stats.exact_percentiles(df, "v", probs, ["g"], accuracy, max_band_rows=max_band, grid=20).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        expected = [brute_percentile(vals, p) for p in probs]
        if expected[0] is None:
            assert g not in got
        else:
            assert got[g] == expected, g


@pytest.mark.parametrize("max_band", [2_000_000, 5])
def test_global_percentiles_with_narrowing_passes(spark, max_band):
    rnd = random.Random(9)
    vals = [float(rnd.randint(0, 400)) for _ in range(5000)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    probs = [0.01, 0.37, 0.99]
    row = stats.exact_percentiles(df, "v", probs, (), 200, max_band_rows=max_band, grid=10).first()
    assert row["n"] == 5000
    assert [row[f"q{i}"] for i in range(3)] == [brute_percentile(vals, p) for p in probs]


def test_global_trim_on_one_to_hundred(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "v double")
    n, lo, hi = stats.trim_bounds(df, "v", 0.01, 0.99)
    assert (n, lo, hi) == (100, 1.0, 99.0)
    assert stats.trim_outliers(df, "v").count() == 99


def test_empty_input_gives_empty_trim(spark):
    df = spark.createDataFrame([], "v double")
    assert stats.trim_bounds(df, "v") == (0, None, None)
    assert stats.trim_outliers(df, "v").count() == 0


def test_approx_percentiles_within_rank_error(spark):
    vals = [float(i) for i in range(1, 20001)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    row = stats.approx_percentiles(df, "v", [0.01, 0.5, 0.99], 0.001).first()
    for i, p in enumerate([0.01, 0.5, 0.99]):
        assert abs(row[f"q{i}"] - math.ceil(p * 20000)) <= 0.001 * 20000


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    r = stats.regression_metrics(df).first()
    assert math.isclose(r["rmse"], math.sqrt(4 / 3)) and math.isclose(r["mae"], 2 / 3)
    assert math.isclose(r["r2"], -1.0)
    const = spark.createDataFrame([(7.0, 1.0), (7.0, 9.0)], "label double, prediction double")
    assert stats.regression_metrics(const).first()["r2"] == 0.0


def test_weighted_metrics_equal_repeated_rows(spark):
    rows = [(1.0, 2.0, 3), (4.0, 3.0, 1), (2.0, 2.5, 2)]
    w = spark.createDataFrame(rows, "label double, prediction double, w int")
    rep = spark.createDataFrame([(a, b) for a, b, k in rows for _ in range(k)], "label double, prediction double")
    a = stats.regression_metrics(w, weight="w").first()
    b = stats.regression_metrics(rep).first()
    for c in ("rmse", "mae", "r2"):
        assert math.isclose(a[c], b[c], rel_tol=1e-12)


def test_fold_summary(spark):
    from deedflow.plans.evaluation import summarize_folds

    df = spark.createDataFrame([("m", 1.0, 1.0, 0.5), ("m", 3.0, 2.0, 0.7)], "model_name string, rmse double, mae double, r2 double")
    r = summarize_folds(df).first()
    assert r["avg_rmse"] == 2.0 and r["std_rmse"] == 1.0


def test_compare_models_and_fold_summary_by_column(spark):
    from deedflow.plans.evaluation import compare_models, fold_summary

    per_fold = spark.createDataFrame(
        [("tree", 4.0, 2.0, 0.5), ("tree", 6.0, 3.0, 0.7), ("bag", 3.0, 2.0, 0.8), ("bag", 5.0, 2.0, 0.6)],
        "learner string, rmse double, mae double, r2 double")
    summary = fold_summary(per_fold, by="learner")
    assert {r["learner"]: r["avg_rmse"] for r in summary.collect()} == {"tree": 5.0, "bag": 4.0}
    gains = {r["model_name"]: r["rmse_gain_pct"]
             for r in compare_models(summary.withColumnRenamed("learner", "model_name"), "tree").collect()}
    assert gains == {"tree": 0.0, "bag": 20.0}
