"""The residential price model frame and the feature, fold and split reports around it.

``model_frame`` reads the cleaned table, keeps the trimmed residential rows, fits the
market features on them and gives every row a unique id. The frame is checkpointed to
the shared working folder so the ids are fixed and model fitting starts from short
lineage.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions.hashing import keyed_uniform, poisson_draws
from deedflow.operators import sampling, stats
from deedflow.operators.features import (
    ENCODED_COLUMNS, ONE_HOT_COLUMNS, MarketFeatures, MarketFeaturesModel, category_index_table, collect_categories,
    one_hot_block)
from deedflow.operators.trees import with_vector
from deedflow.plans import market
from deedflow.plans.cleaning import CLEANED_TRANSACTIONS_CTE, cleaned_path, cleaned_table

log = logging.getLogger(__name__)

FRAME_EXTRA = ["sale_year", "sale_quarter", "area_name", "master_project", "bedrooms", "procedure_area",
               "nearest_landmark", "nearest_metro", "nearest_mall"]
EXTENDED_ONE_HOT = ["nearest_landmark", "nearest_metro", "nearest_mall"]
EXTENDED_NUMERIC = ["sale_year", "sale_quarter", "area_median_price", "area_transaction_count", "area_momentum"]


@dataclass
class ModelFrame:
    """A checkpointed model frame with its fitted feature model and filter report."""

    frame: DataFrame
    features: MarketFeaturesModel
    priced_rows: int
    residential_rows: int
    kept_rows: int


_FRAME_MEMO: dict[str, ModelFrame] = {}


def build_frame(kept: DataFrame, features: MarketFeatures | None = None) -> tuple[DataFrame, MarketFeaturesModel]:
    """Fit features on kept rows and add features, folds, split and a unique row id."""
    fm = (features or MarketFeatures()).fit(kept).stored()
    framed = fm.transform(kept, keep_parts=True)
    framed = sampling.assign_folds(framed)
    framed = sampling.holdout_split(framed)
    cols = ["transaction_id", "features", "label", "fold", "split", "area_mean_price",
            "area_name_encoded", "master_project_encoded", *FRAME_EXTRA]
    return sampling.add_row_id(framed.select(*cols)), fm


def build_features(clean: DataFrame) -> tuple[DataFrame, MarketFeaturesModel]:
    """Cleaned rows -> trimmed residential model frame and its fitted feature model."""
    priced = market.priced_residential(clean)
    kept = market.apply_trim(priced, market.exact_trim_bounds(priced))
    return build_frame(kept)


def model_frame(spark: SparkSession, data_dir: str) -> ModelFrame:
    """The model frame of a dataset, built once per cleaned table in this process."""
    key = cleaned_path(spark, data_dir)
    if key not in _FRAME_MEMO:
        clean = cleaned_table(spark, data_dir)
        cleaned, residential = clean.agg(F.count(F.lit(1)), F.count_if(F.col("is_residential") == 1)).first()
        priced = market.priced_residential(clean)
        bounds = market.dataset_bounds(spark, data_dir)
        kept = market.apply_trim(priced, bounds)
        frame, fm = build_frame(kept)
        n = frame.count()
        log.info("model frame: the residential filter removed %d of %d rows, missing prices %d, the trim %d; %d kept",
                 cleaned - residential, cleaned, residential - bounds.rows_before, bounds.rows_before - n, n)
        _FRAME_MEMO[key] = ModelFrame(frame, fm, bounds.rows_before, residential, n)
    return _FRAME_MEMO[key]


def build_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, transaction_id, features, label) for every kept row."""
    return model_frame(spark, data_dir).frame.select("row_id", "transaction_id", "features", "label")


def build_extended_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wider documented frame: base features, then calendar, market history and location blocks.

    Appended slots, in order: sale_year, sale_quarter, the area-quarter median price and
    transaction count, the area's quarter-on-quarter momentum (0 when the previous
    quarter has no kept rows), then frequency-ordered one-hot blocks for the nearest
    landmark, metro and mall. Market history comes from the kept rows, with a NULL area
    forming its own group as in the market statistics.
    """
    frame = model_frame(spark, data_dir).frame
    kept = market.kept_rows(spark, data_dir)
    hist = market.market_stats(kept)
    mom = market.market_momentum(hist.select(*market.MARKET_KEYS, "area_mean_price")).select(
        *market.MARKET_KEYS, "area_momentum")
    hist = stats.join_groups(hist, mom, market.MARKET_KEYS)
    joined = stats.join_groups(frame, hist.select(
        *market.MARKET_KEYS, "area_median_price", "area_transaction_count", "area_momentum"), market.MARKET_KEYS)
    blocks = collect_categories(category_index_table(kept, EXTENDED_ONE_HOT), EXTENDED_ONE_HOT)
    extra = [
        F.col("sale_year").cast("double"), F.col("sale_quarter").cast("double"),
        F.col("area_median_price"), F.col("area_transaction_count").cast("double"),
        F.coalesce(F.col("area_momentum"), F.lit(0.0)),
    ]
    places = [one_hot_block(c, blocks[c]) for c in EXTENDED_ONE_HOT]
    return joined.select("row_id", "transaction_id",
                         F.concat(F.col("features"), F.array(*extra), *places).alias("features"), "label")


def target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-label tables for area and master project, plus the global row used for misses."""
    kept = market.kept_rows(spark, data_dir)
    parts = [
        kept.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
            F.avg("label").alias("encoded"), F.count(F.lit(1)).alias("transactions"))
        .select(F.lit(c).alias("column_name"), "value", "encoded", "transactions")
        for c in ENCODED_COLUMNS
    ]
    glob = kept.agg(F.avg("label").alias("encoded"), F.count(F.lit(1)).alias("transactions")).select(
        F.lit("global").alias("column_name"), F.lit(None).cast("string").alias("value"), "encoded", "transactions")
    out = parts[0]
    for p in parts[1:] + [glob]:
        out = out.unionByName(p)
    return out


def oof_encoding(rows: DataFrame, col: str, fold_col: str = "fold", label: str = "label") -> DataFrame:
    """Out-of-fold mean label per (value, fold), falling back to the out-of-fold global mean.

    The other folds' sums are added up. Taking the own fold off a total would let its labels
    leak in by rounding.
    """
    def other_folds(table: DataFrame, keys: list[str], out: str) -> DataFrame:
        sums = table.groupBy(*keys, fold_col).agg(
            F.sum(F.col(label).cast("double")).alias("s"), F.count(F.lit(1)).alias("n"))
        folds = sums.groupBy(*keys).agg(
            F.array_sort(F.collect_list(F.struct(F.col(fold_col).alias("f"), "s", "n"))).alias("_folds"))
        each = folds.select(*keys, "_folds", F.explode("_folds.f").alias(fold_col))
        others = F.filter("_folds", lambda x: x["f"] != F.col(fold_col))
        total = F.aggregate(others, F.lit(0.0), lambda so_far, x: so_far + x["s"])
        count = F.aggregate(others, F.lit(0).cast("bigint"), lambda so_far, x: so_far + x["n"])
        return each.select(*keys, fold_col, F.try_divide(total, count).alias(out))

    return other_folds(rows.where(F.col(col).isNotNull()), [col], "_o"), other_folds(rows, [], "_g")


def oof_target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept transaction's area and master-project encodings from other folds only."""
    kept = sampling.assign_folds(market.kept_rows(spark, data_dir))
    out = kept.dropDuplicates(["transaction_id"]).select("transaction_id", "fold", *ENCODED_COLUMNS)
    for c in ENCODED_COLUMNS:
        val_oof, fold_oof = oof_encoding(kept, c)
        out = (
            out.join(val_oof, [c, "fold"], "left").join(fold_oof, "fold", "left")
            .withColumn(f"{c}_oof", F.coalesce(F.col("_o"), F.col("_g"))).drop("_o", "_g")
        )
    return out.select("transaction_id", "fold", "area_name_oof", "master_project_oof")


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered indexes of the four one-hot columns with the NULL/unseen bucket."""
    return category_index_table(market.kept_rows(spark, data_dir), ONE_HOT_COLUMNS)


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation (1 when 0) of every feature slot and the label, train side."""
    mf = model_frame(spark, data_dir)
    return scaling_stats(mf.frame.where(F.col("split") == "train"), mf.features.slot_names)


def scaling_stats(rows: DataFrame, slot_names: list[str], features: str = "features",
                  label: str = "label") -> DataFrame:
    """Mean and population deviation (1 where it is 0) per array slot and for the label, in one pass.

    The slots are summed up as one vector, so the plan stays as it is however many there are.
    """
    found = with_vector(rows, features, "_slots").groupBy(F.lit("all")).agg(
        Summarizer.metrics("mean", "variance", "count").summary(F.col("_slots")).alias("slots"),
        F.avg(label).alias("mean"), F.stddev_pop(label).alias("deviation")).first()
    schema = "feature string, slot int, mean double, scale double"
    if found is None:
        out = [(name, i, None, 1.0) for i, name in enumerate(slot_names)] + [("label", None, None, 1.0)]
    else:
        out = [("label", None, found["mean"], found["deviation"] or 1.0)]
        means, variances, n = found["slots"]
        # The summary divides by n - 1.
        scales = [math.sqrt(v * (n - 1) / n) or 1.0 for v in variances.toArray().tolist()]
        out += [(name, i, m, s) for i, (name, m, s) in enumerate(zip(slot_names, means.toArray().tolist(), scales))]
    return rows.sparkSession.createDataFrame(out, schema)


def sample_transactions(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """Keyed 5% Bernoulli sample of cleaned transactions with copies and the draw."""
    clean = cleaned_table(spark, data_dir)
    return sampling.sample_rows(clean, "transaction_id", fraction).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("copies")).withColumn(
        "u", keyed_uniform("sample", sampling.SEED, F.col("transaction_id")))


def bootstrap_transactions(spark: SparkSession, data_dir: str, members: int = 5) -> DataFrame:
    """Bootstrap draw counts of every kept transaction for each bagging member."""
    ids = market.kept_rows(spark, data_dir).select("transaction_id").distinct()
    per_member = ids.select("transaction_id", F.explode(F.sequence(F.lit(0), F.lit(members - 1))).alias("member"))
    u = keyed_uniform("bootstrap", F.lit(sampling.SEED) + F.col("member"), F.col("transaction_id"))
    return per_member.select("member", "transaction_id", u.alias("u"),
                             poisson_draws(u).alias("draws"))


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold of every kept transaction with its kept-row count."""
    kept = sampling.assign_folds(market.kept_rows(spark, data_dir))
    return kept.groupBy("transaction_id", "fold").agg(F.count(F.lit(1)).alias("rows"))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of every kept transaction with its kept-row count."""
    kept = sampling.holdout_split(market.kept_rows(spark, data_dir))
    return kept.groupBy("transaction_id", "split").agg(F.count(F.lit(1)).alias("rows"))


def market_mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of predicting each kept row's area-quarter mean, per sale year and overall."""
    frame = model_frame(spark, data_dir).frame
    m = stats.regression_metrics(frame, "label", "area_mean_price", by=["sale_year"], rollup=True)
    return m.select("sale_year", F.col("rows").cast("bigint").alias("rows"), "rmse", "mae", "r2")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _keyed_uniform_sql(tag_seed: str, key: str = "transaction_id") -> str:
    """DuckDB form of the keyed uniform draw for the text ``tag:seed:key``."""
    return f"(('0x' || substr(md5({tag_seed} || {key}), 1, 8))::BIGINT / 4294967296.0)"


def _poisson_case_sql(u: str, max_k: int = 30) -> str:
    """Inverse Poisson(1) CDF as a CASE over the same thresholds the Spark job uses."""
    parts, p, cdf = [], math.exp(-1.0), math.exp(-1.0)
    for k in range(max_k + 1):
        parts.append(f"WHEN {u} < {cdf!r} THEN {k}")
        p = p / (k + 1)
        cdf += p
    return "CASE " + " ".join(parts) + f" ELSE {max_k + 1} END"


TARGET_ENCODINGS_SQL = market.KEPT_ROWS_CTE + """
SELECT 'area_name' AS column_name, area_name AS value, avg(label) AS encoded, count(*) AS transactions
FROM kept WHERE area_name IS NOT NULL GROUP BY area_name
UNION ALL
SELECT 'master_project', master_project, avg(label), count(*)
FROM kept WHERE master_project IS NOT NULL GROUP BY master_project
UNION ALL
SELECT 'global', NULL, avg(label), count(*) FROM kept
"""

_FOLD_SQL = "CAST((('0x' || substr(md5('fold:42:' || transaction_id), 1, 8))::BIGINT % 10) AS INTEGER)"

OOF_TARGET_ENCODINGS_SQL = market.KEPT_ROWS_CTE + f""",
kf AS (SELECT *, {_FOLD_SQL} AS fold FROM kept),
ids AS (SELECT transaction_id, any_value(fold) AS fold, any_value(area_name) AS area_name,
               any_value(master_project) AS master_project FROM kf GROUP BY transaction_id)
SELECT i.transaction_id, i.fold,
  coalesce((SELECT avg(label) FROM kf WHERE kf.fold <> i.fold AND kf.area_name = i.area_name),
           (SELECT avg(label) FROM kf WHERE kf.fold <> i.fold)) AS area_name_oof,
  coalesce((SELECT avg(label) FROM kf WHERE kf.fold <> i.fold AND kf.master_project = i.master_project),
           (SELECT avg(label) FROM kf WHERE kf.fold <> i.fold)) AS master_project_oof
FROM ids i
"""

CATEGORY_INDEXES_SQL = market.KEPT_ROWS_CTE + """,
pairs AS (
  SELECT 'property_type' AS column_name, property_type AS value FROM kept
  UNION ALL SELECT 'property_sub_type', property_sub_type FROM kept
  UNION ALL SELECT 'reg_type', reg_type FROM kept
  UNION ALL SELECT 'procedure_group', procedure_group FROM kept
),
counts AS (SELECT column_name, value, count(*) AS transactions FROM pairs GROUP BY ALL),
cols AS (SELECT * FROM (VALUES ('property_type'), ('property_sub_type'), ('reg_type'), ('procedure_group')) t(column_name))
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY transactions DESC, value) - 1 AS INTEGER)
         AS category_index, transactions
FROM counts WHERE value IS NOT NULL
UNION ALL
SELECT c.column_name, NULL,
       CAST((SELECT count(*) FROM counts x WHERE x.column_name = c.column_name AND x.value IS NOT NULL) AS INTEGER),
       coalesce((SELECT transactions FROM counts x WHERE x.column_name = c.column_name AND x.value IS NULL), 0)
FROM cols c
"""

SAMPLE_TRANSACTIONS_SQL = CLEANED_TRANSACTIONS_CTE + f"""
SELECT transaction_id, count(*) AS copies, any_value({_keyed_uniform_sql("'sample:42:'")}) AS u
FROM clean WHERE {_keyed_uniform_sql("'sample:42:'")} < 0.05
GROUP BY transaction_id
"""

_BOOT_U = _keyed_uniform_sql("'bootstrap:' || CAST(42 + member AS VARCHAR) || ':'")

BOOTSTRAP_TRANSACTIONS_SQL = market.KEPT_ROWS_CTE + f"""
SELECT CAST(member AS INTEGER) AS member, transaction_id, {_BOOT_U} AS u,
       CAST({_poisson_case_sql(_BOOT_U)} AS INTEGER) AS draws
FROM (SELECT DISTINCT transaction_id FROM kept), range(0, 5) AS m(member)
"""

ASSIGN_FOLDS_SQL = market.KEPT_ROWS_CTE + f"""
SELECT transaction_id, {_FOLD_SQL} AS fold, count(*) AS rows FROM kept GROUP BY transaction_id
"""

HOLDOUT_SPLIT_SQL = market.KEPT_ROWS_CTE + f"""
SELECT transaction_id,
       CASE WHEN {_keyed_uniform_sql("'holdout:42:'")} < 0.2 THEN 'test' ELSE 'train' END AS split,
       count(*) AS rows
FROM kept GROUP BY transaction_id
"""

MARKET_MEAN_BASELINE_METRICS_SQL = market.KEPT_ROWS_CTE + """,
g AS (SELECT avg(label) AS m FROM kept),
means AS (SELECT area_name, sale_year, sale_quarter, avg(label) AS amp FROM kept
          WHERE area_name IS NOT NULL GROUP BY ALL),
pred AS (SELECT k.sale_year, k.label, coalesce(means.amp, (SELECT m FROM g)) AS p
         FROM kept k LEFT JOIN means ON k.area_name = means.area_name AND k.sale_year = means.sale_year
          AND k.sale_quarter = means.sale_quarter),
by_group AS (
  SELECT sale_year, count(*) AS rows, sqrt(avg((p - label) * (p - label))) AS rmse,
         avg(abs(p - label)) AS mae, sum((p - label) * (p - label)) AS sse,
         sum(label * label) - count(*) * avg(label) * avg(label) AS sst
  FROM pred GROUP BY ROLLUP (sale_year))
SELECT sale_year, rows, rmse, mae,
       CASE WHEN sst > 1e-9 * rows THEN 1 - sse / sst ELSE 0.0 END AS r2
FROM by_group
"""
