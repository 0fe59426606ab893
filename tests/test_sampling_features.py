"""Keyed draws, partition invariance, encodings, category indexes and out-of-fold laws."""

import hashlib
import math

from pyspark.sql import functions as F

from deedflow.functions.hashing import keyed_hash, keyed_uniform, poisson_draws
from deedflow.operators import sampling
from deedflow.operators.features import MarketFeatures, category_index_table
from deedflow.plans.modelframe import oof_encoding


def test_keyed_hash_is_md5_prefix(spark):
    keys = ["1-1-2019-1", "x", "ü-ключ"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["h"] for r in df.select("k", keyed_hash("fold", 42, F.col("k")).alias("h")).collect()}
    for k in keys:
        assert got[k] == int(hashlib.md5(f"fold:42:{k}".encode()).hexdigest()[:8], 16)


def test_draws_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("transaction_id"))

    def run(parts):
        d = sampling.holdout_split(sampling.assign_folds(df.repartition(parts)))
        d = sampling.sample_rows(d, fraction=0.3)
        return sorted((r[0], r[1], r[2]) for r in d.collect())

    assert run(1) == run(7)


def test_poisson_draws_have_mean_one(spark):
    df = spark.range(20000).select(poisson_draws(keyed_uniform("bootstrap", 42, F.col("id"))).alias("k"))
    mean = df.agg(F.avg("k")).first()[0]
    assert abs(mean - 1.0) < 0.03
    assert df.where(F.col("k") == 0).count() / 20000 == __import__("pytest").approx(math.exp(-1), abs=0.01)


def _rows(spark, data):
    # Made-up labelled rows for the feature tests.
    return spark.createDataFrame(data, "area_name string, sale_year int, sale_quarter int, master_project string, "
                                       "property_type string, property_sub_type string, reg_type string, "
                                       "procedure_group string, procedure_area double, bedrooms int, "
                                       "has_parking tinyint, is_penthouse tinyint, label double")


def test_target_encoding_uses_global_mean_for_null(spark):
    rows = _rows(spark, [
        ("a", 2020, 1, "m", "U", "F", "E", "Sales", 50.0, 1, 1, 0, 10.0),
        ("a", 2020, 1, "m", "U", "F", "E", "Sales", 50.0, 1, 1, 0, 20.0),
        ("b", 2020, 2, "m", "U", "F", "E", "Sales", 50.0, 1, 1, 0, 60.0),
        (None, 2020, 2, "m", "U", "F", "E", "Sales", 50.0, None, None, None, 110.0),
    ])
    fm = MarketFeatures().fit(rows)
    out = {(r["area_name"], r["label"]): r["features"] for r in fm.transform(rows).collect()}
    assert out[("a", 10.0)][5] == 15.0 and out[("b", 60.0)][5] == 60.0
    assert out[(None, 110.0)][5] == 50.0 and out[(None, 110.0)][4] == 50.0
    assert out[(None, 110.0)][1:4] == [0.0, 0.0, 0.0]


def test_category_indexes_frequency_then_text(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "property_type string")
    idx = {r["value"]: (r["category_index"], r["transactions"])
           for r in category_index_table(df, ["property_type"]).collect()}
    assert idx == {"b": (0, 2), "a": (1, 1), "c": (2, 1), None: (3, 1)}


def test_one_hot_null_and_unseen_set_no_slot(spark):
    rows = _rows(spark, [
        ("a", 2020, 1, "m", "U", "F", "E", "Sales", 50.0, 1, 1, 0, 10.0),
        ("a", 2020, 1, "m", "V", "F", "E", "Sales", 50.0, 1, 1, 0, 20.0),
        ("a", 2020, 1, "m", "V", "F", "E", "Sales", 50.0, 1, 1, 0, 20.0),
    ])
    fm = MarketFeatures().fit(rows)
    assert fm.categories["property_type"] == ["V", "U"]
    other = _rows(spark, [("a", 2020, 1, "m", "W", None, "E", "Sales", 50.0, 1, 1, 0, 0.0)])
    f = fm.transform(other).first()["features"]
    assert f[7:9] == [0.0, 0.0] and f[9] == 0.0


def test_oof_encoding_ignores_own_fold_labels(spark):
    base = [("a", f, float(10 * f + i)) for f in range(3) for i in range(4)] + [("b", 0, 5.0)]
    df = spark.createDataFrame(base, "area_name string, fold int, label double")
    changed = spark.createDataFrame(
        [(a, f, (y + 1000.0 if f == 1 else y)) for a, f, y in base], "area_name string, fold int, label double")

    def encodings(d):
        val, glob = oof_encoding(d, "area_name")
        return {(r["area_name"], r["fold"]): r["_o"] for r in val.collect()}, \
            {r["fold"]: r["_g"] for r in glob.collect()}

    v1, g1 = encodings(df)
    v2, g2 = encodings(changed)
    assert v1[("a", 1)] == v2[("a", 1)] and g1[1] == g2[1]
    assert v1[("b", 0)] is None


def test_filter_attrition_operator(spark):
    from deedflow.operators.profiling import filter_attrition

    df = spark.createDataFrame([(i,) for i in range(10)], "x int")
    rows = filter_attrition(df, [("small", F.col("x") < 6), ("even", F.col("x") % 2 == 0)]).collect()
    assert [(r["rows_before"], r["rows_after"], r["rows_removed"]) for r in rows] == [(10, 6, 4), (6, 3, 3)]
    assert rows[0]["pct_removed"] == 40.0


def test_one_hot_and_assembly(spark):
    from deedflow.operators import features as FE

    df = spark.createDataFrame([("b", 1.0), ("b", None), ("a", 2.0), (None, 3.0)], "reg_type string, x double")
    out = FE.assemble_features(FE.one_hot(df, ["reg_type"]), ["x"], ["reg_type_onehot"]).collect()
    assert [r["features"] for r in out] == [[1.0, 1.0, 0.0], [0.0, 1.0, 0.0], [2.0, 0.0, 1.0], [3.0, 0.0, 0.0]]


def test_quantiles_dispatch(spark):
    from deedflow.operators.stats import quantiles

    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "v double")
    assert quantiles(df, "v", [0.5], rel_error=0).first()["q0"] == 50.0
    assert abs(quantiles(df, "v", [0.5], rel_error=0.01).first()["q0"] - 50.0) <= 1.0
