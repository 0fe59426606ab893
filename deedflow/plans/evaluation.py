"""Cross-validated comparison of the tree models on the model frame.

All three tree models share the ten keyed folds of the model frame. Out-of-fold
predictions are computed once per model and dataset in this process; fold metrics,
summaries and error reports are aggregates over them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.hashing import keyed_uniform, poisson_draws
from deedflow.operators import forest, sampling, stats, trees
from deedflow.operators.features import MARKET_KEYS, NUMERIC_FEATURES, ONE_HOT_COLUMNS, MarketFeatures
from deedflow.plans import market
from deedflow.plans.cleaning import cleaned_path, cleaned_table
from deedflow.plans.modelframe import model_frame
from deedflow.sources.workspace import store

K_FOLDS = 10
# Windows of ``cv_tree_without_leakage`` fitted at once. It has no effect on the results.
CV_PARALLELISM = 5
SEED = 42


def single_trees(rows: DataFrame, number: int) -> tuple[dict, list[float]]:
    """For each fold a depth-6 tree fitted on the other folds."""
    grown = forest.fit_trees(rows, [forest.Learner(f) for f in range(K_FOLDS)], 6, number)
    return {f: [tree] for f, tree in enumerate(grown)}, [1.0]


def bagged_trees(rows: DataFrame, number: int, members: int = 5) -> tuple[dict, list[float]]:
    """For each fold five depth-6 trees fitted on bootstrap resamples of the other folds."""
    # One small function for all members: five copies of it outgrow what Spark compiles.
    chances = F.array(*[keyed_uniform("bootstrap", SEED + i, F.col("transaction_id")) for i in range(members)])
    drawn = rows.withColumn("weights", F.transform(chances, lambda u: poisson_draws(u)))
    grown = forest.fit_trees(drawn, [forest.Learner(f, i) for f in range(K_FOLDS) for i in range(members)], 6, number)
    return {f: grown[f * members:(f + 1) * members] for f in range(K_FOLDS)}, [1.0 / members] * members


def boosted_trees(rows: DataFrame, number: int, rounds: int = 10, depth: int = 5, subsample: float = 1.0) -> tuple[dict, list[float]]:
    """For each fold zero-start boosting on the other folds at rate 0.1; each round may see a part of the keys."""
    if subsample < 1.0:
        draws = [keyed_uniform("boost", SEED + i, F.col("transaction_id")) < F.lit(subsample) for i in range(rounds)]
        rows = rows.withColumn("weights", F.array(*[d.cast("tinyint") for d in draws]))
    grown = forest.fit_boosted(rows, list(range(K_FOLDS)), rounds, 0.1, depth, number, weighted=subsample < 1.0)
    return dict(enumerate(grown)), [0.1] * rounds


# Model presets: name -> trees per left-out fold, and the weights of an ensemble's trees.
MODELS: dict[str, Callable] = {
    "decision_tree": single_trees,
    "bagging": bagged_trees,
    "gradient_boosting": boosted_trees,
    "gradient_boosting_light": partial(boosted_trees, rounds=5, depth=4, subsample=0.4),
}

# What the learners and the reports on their predictions read, besides the vector.
FOLD_COLUMNS = ["row_id", "transaction_id", "fold", "label", "sale_year", "sale_quarter"]

_OOF_MEMO: dict[tuple[str, str], DataFrame] = {}
_FRAME_VEC_MEMO: dict[str, DataFrame] = {}


def dealt_rows(rows: DataFrame, number: int) -> DataFrame:
    """``number`` training rows, dealt so that the trees do not depend on the size of the cluster.

    The learners choose their splits from a sample of rows per partition. Rows are therefore dealt
    by transaction and sorted, over as many partitions as their number asks for.
    """
    return rows.repartition(8 + number // 50_000, "transaction_id").sortWithinPartitions("transaction_id")


def vector_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model frame with an ML vector column, persisted for repeated fitting."""
    key = cleaned_path(spark, data_dir)
    if key not in _FRAME_VEC_MEMO:
        built = model_frame(spark, data_dir)
        narrow = trees.with_vector(built.frame).select(*FOLD_COLUMNS, "fv")
        _FRAME_VEC_MEMO[key] = dealt_rows(narrow, built.kept_rows).persist()
    return _FRAME_VEC_MEMO[key]


def oof_predictions(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    """Row-level out-of-fold predictions of one model, stored once per dataset."""
    key = (cleaned_path(spark, data_dir), model_name)
    if key not in _OOF_MEMO:
        built = model_frame(spark, data_dir)
        ensembles, weights = MODELS[model_name](built.frame, built.kept_rows)
        _OOF_MEMO[key] = store(forest.predict(built.frame, ensembles, weights, FOLD_COLUMNS), f"out-of-fold-{model_name}")
    return _OOF_MEMO[key]


def fold_metrics(preds: DataFrame, model_name: str) -> DataFrame:
    """Test rows, RMSE, MAE and R^2 of each fold."""
    m = stats.regression_metrics(preds, "label", "prediction", by=["fold"])
    return m.select(F.lit(model_name).alias("model_name"), F.col("fold").cast("int").alias("fold"),
                    F.col("rows").cast("bigint").alias("test_rows"), "rmse", "mae", "r2")


def summarize_folds(per_fold: DataFrame) -> DataFrame:
    """Unweighted mean and population deviation of each metric across folds, per model."""
    return per_fold.groupBy("model_name").agg(
        F.avg("rmse").alias("avg_rmse"), F.stddev_pop("rmse").alias("std_rmse"),
        F.avg("mae").alias("avg_mae"), F.stddev_pop("mae").alias("std_mae"),
        F.avg("r2").alias("avg_r2"), F.stddev_pop("r2").alias("std_r2"),
    )


def fold_summary(per_fold: DataFrame, by: str = "model_name") -> DataFrame:
    """Mean and population deviation of fold metrics per ``by`` (see ``summarize_folds``)."""
    if by != "model_name":
        per_fold = per_fold.withColumnRenamed(by, "model_name")
    out = summarize_folds(per_fold)
    return out.withColumnRenamed("model_name", by) if by != "model_name" else out


def _cv_summary(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    return summarize_folds(fold_metrics(oof_predictions(spark, data_dir, model_name), model_name))


def cv_single_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold accuracy of one depth-6 regression tree."""
    return _cv_summary(spark, data_dir, "decision_tree")


def cv_bagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold accuracy of five bagged depth-6 trees."""
    return _cv_summary(spark, data_dir, "bagging")


def member_metrics(preds: DataFrame) -> DataFrame:
    """Each ensemble member's own accuracy per fold, beside that of the whole ensemble."""
    own = preds.select("fold", "label", F.posexplode("members").alias("member", "own"))
    each = stats.regression_metrics(own, "label", "own", by=["fold", "member"])
    whole = stats.regression_metrics(preds, "label", "prediction", by=["fold"]).select(
        "fold", F.col("rmse").alias("ensemble_rmse"))
    gain = F.lit(100.0) * F.try_divide(F.col("rmse") - F.col("ensemble_rmse"), F.col("rmse"))
    return each.join(whole, "fold").select(
        F.col("fold").cast("int").alias("fold"), "member", F.col("rows").cast("bigint").alias("test_rows"),
        "rmse", "mae", "r2", "ensemble_rmse", gain.alias("rmse_gain_pct"))


def cv_bagging_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """What averaging gains over each single bootstrap tree, per fold."""
    return member_metrics(oof_predictions(spark, data_dir, "bagging"))


def cv_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold accuracy of ten zero-start boosting rounds of depth-5 trees at rate 0.1."""
    return _cv_summary(spark, data_dir, "gradient_boosting")


def cv_boosting_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold accuracy of the light boosting preset (five depth-4 trees on 40% subsamples)."""
    return _cv_summary(spark, data_dir, "gradient_boosting_light")


def cv_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold metrics of the single tree, bagging and boosting."""
    parts = [fold_metrics(oof_predictions(spark, data_dir, m), m)
             for m in ("decision_tree", "bagging", "gradient_boosting")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept transaction's single-tree prediction from the model fitted without its fold."""
    preds = oof_predictions(spark, data_dir, "decision_tree")
    return preds.dropDuplicates(["transaction_id"]).select("transaction_id", "fold", "label", "prediction")


def oof_error_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold single-tree error per sale quarter, over every kept row."""
    preds = oof_predictions(spark, data_dir, "decision_tree")
    err = F.col("prediction") - F.col("label")
    return preds.groupBy("sale_year", "sale_quarter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )


def boosting_training_curve(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """In-sample RMSE and mean prediction after each boosting round on all kept rows."""
    frame = vector_frame(spark, data_dir)
    boosted = trees.fit_boosting(frame, rounds=rounds, rate=0.1, max_depth=5, seed=42)
    scored = boosted(frame.select("label", "fv"), members="_trees")
    cols, so_far = [f"_r{i}" for i in range(rounds)], F.lit(0.0)
    for i, (c, rate) in enumerate(zip(cols, boosted.weights)):
        scored = scored.withColumn(c, so_far + F.lit(rate) * F.col("_trees")[i])
        so_far = F.col(c)
    aggs = []
    for i, c in enumerate(cols):
        e = F.col(c) - F.col("label")
        aggs += [F.sqrt(F.avg(e * e)).alias(f"rmse{i}"), F.avg(c).alias(f"mean{i}")]
    one = scored.agg(*aggs)
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("round"), F.col(f"rmse{i}").alias("train_rmse"),
                 F.col(f"mean{i}").alias("mean_prediction")) for i in range(len(cols))])))


def unleaked_predictions(priced: DataFrame, fold: int) -> DataFrame:
    """The rows of ``fold`` priced by a tree that took its trim bounds, features and splits from the other folds."""
    others, test = sampling.fold_split(priced, fold)
    kept = market.apply_trim(others, market.exact_trim_bounds(others))
    # Stored lookups are small enough to be sent to the rows; else each join would move all rows of every fold.
    known = MarketFeatures().fit(kept).stored()
    train = trees.with_vector(known.transform(kept)).select("label", trees.VECTOR_COL).persist()
    try:
        model = trees.fit_tree(train, max_depth=6, seed=42)
    finally:
        train.unpersist()
    return model(trees.with_vector(known.transform(test)), "prediction").select("fold", "label", "prediction")


def cv_tree_without_leakage(spark: SparkSession, data_dir: str, parallelism: int = CV_PARALLELISM) -> DataFrame:
    """Ten-fold single tree with trim bounds and all feature statistics refitted per training side.

    Test rows are never trimmed; their features come from training statistics only,
    unseen values behaving like NULL.
    """
    priced = sampling.assign_folds(market.priced_residential(cleaned_table(spark, data_dir))).select(
        "fold", "label", *MARKET_KEYS, "master_project", *ONE_HOT_COLUMNS, *NUMERIC_FEATURES).persist()
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            parts = list(pool.map(lambda f: fold_metrics(unleaked_predictions(priced, f), "decision_tree_no_leakage"), range(K_FOLDS)))
        per_fold = parts[0]
        for p in parts[1:]:
            per_fold = per_fold.unionByName(p)
        per_fold = per_fold.checkpoint()
    finally:
        priced.unpersist()
    return summarize_folds(per_fold)


def compare_models(summary: DataFrame, baseline: str = "decision_tree") -> DataFrame:
    """Add the RMSE gain of every model over the baseline model, in percent."""
    base = F.lit(summary.where(F.col("model_name") == baseline).first()["avg_rmse"])
    return summary.withColumn("rmse_gain_pct", F.lit(100.0) * F.try_divide(base - F.col("avg_rmse"), base))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree models on shared folds and the network on the holdout, with RMSE gain over the tree."""
    from deedflow.plans import network

    trees_summary = summarize_folds(
        fold_metrics(oof_predictions(spark, data_dir, "decision_tree"), "decision_tree")
        .unionByName(fold_metrics(oof_predictions(spark, data_dir, "bagging"), "bagging"))
        .unionByName(fold_metrics(oof_predictions(spark, data_dir, "gradient_boosting"), "gradient_boosting")))
    net = network.mlp_holdout_metrics(spark, data_dir).select(
        "model_name", F.col("rmse").alias("avg_rmse"), F.lit(None).cast("double").alias("std_rmse"),
        F.col("mae").alias("avg_mae"), F.lit(None).cast("double").alias("std_mae"),
        F.col("r2").alias("avg_r2"), F.lit(None).cast("double").alias("std_r2"))
    allm = trees_summary.unionByName(net).checkpoint()
    return compare_models(allm).select(
        "model_name", "avg_rmse", "std_rmse", "avg_mae", "std_mae", "avg_r2", "std_r2", "rmse_gain_pct")
