"""Why a valuation request got its estimate: what each property attribute added or took off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import attribution, trees
from deedflow.operators.features import ONE_HOT_COLUMNS
from deedflow.plans import requests


def explain_estimates(cleaned: DataFrame, model: requests.ValuationModel) -> DataFrame:
    """One row per priced request and source column of the model.

    ``base_value`` is the estimate with no attribute known; with a request's contributions it adds
    up to its estimate. Requests that get no estimate are left out.
    """
    slots = [name.partition("=")[0] for name in model.features.slot_names]
    columns = list(dict.fromkeys([*slots, *ONE_HOT_COLUMNS]))
    leaves = attribution.ensemble_leaves(cleaned.sparkSession, model.trees, slots)
    priced = cleaned.where((F.col("is_residential") == 1) & (F.col("procedure_area") > 0))
    framed = trees.with_vector(model.features.transform(priced))
    scored = model.trees(framed, "price_per_sqm_estimate").select(
        "request_id", "price_per_sqm_estimate", attribution.contributions("features", leaves, columns).alias("parts"))
    part = F.explode(F.arrays_zip(F.lit(columns).alias("column_name"), F.col("parts").alias("contribution")))
    return scored.select("request_id", "price_per_sqm_estimate", part.alias("part")).select(
        "request_id", "part.column_name", "part.contribution",
        F.lit(attribution.base_value(leaves)).alias("base_value"), "price_per_sqm_estimate")


def explain_valuation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request's estimate, taken apart by the eleven columns the model knows."""
    return explain_estimates(requests.clean_valuation_requests(spark, data_dir), requests.valuation_model(spark, data_dir))
