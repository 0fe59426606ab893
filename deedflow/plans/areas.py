"""Official areas for the area spellings that the registry tables use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.sources import tables


def spelling(name: Column) -> Column:
    """An area name without surrounding spaces and case, by which names are compared."""
    return F.lower(F.trim(name))


def official_areas(pairs: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the official area to each (area_id, area_name) pair of ``pairs``.

    The name decides where the code table knows it, the code otherwise; ``matched_by`` says
    which, or ``none``. Of several official areas with one spelling the smallest id wins.
    """
    area = F.min(F.struct("area_id", F.col("area_name_en").alias("area_name"))).alias
    known = codes.where(F.col("area_id").isNotNull())
    by_name = known.groupBy(spelling(F.col("area_name_en")).alias("_spelling")).agg(area("_by_name"))
    by_code = known.groupBy(F.col("area_id").alias("_code")).agg(area("_by_code"))
    found = (
        pairs.join(by_name, spelling(pairs["area_name"]) == by_name["_spelling"], "left")
        .join(by_code, pairs["area_id"] == by_code["_code"], "left")
        .withColumn("_official", F.coalesce("_by_name", "_by_code"))
    )
    matched_by = F.when(F.col("_by_name").isNotNull(), "name").when(F.col("_by_code").isNotNull(), "code")
    return found.select(*[pairs[c] for c in ("area_id", "area_name")],
                        F.col("_official.area_id").alias("official_area_id"),
                        F.col("_official.area_name").alias("official_area_name"),
                        matched_by.otherwise("none").alias("matched_by"),
                        *[pairs[c] for c in pairs.columns if c not in ("area_id", "area_name")])


def resolve_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (code, name) pair of export, change feed and requests with its official area and row count.

    Rows are counted before they are shuffled, so a frequent area costs no more than a rare one.
    """
    export = tables.read_export(spark, data_dir)
    updates = tables.read_updates(spark, data_dir).where("op = 'upsert'")
    rows = (
        export.select("area_id", F.col("area_name_en").alias("area_name"))
        .unionByName(updates.select("area_id", F.col("area_name_en").alias("area_name")))
        .unionByName(tables.read_requests(spark, data_dir).select("area_id", "area_name"))
    )
    pairs = rows.groupBy("area_id", "area_name").agg(F.count(F.lit(1)).alias("records"))
    return official_areas(pairs, tables.read_table(spark, data_dir, "area_codes"))


RESOLVE_AREA_NAMES_SQL = """
WITH pairs AS (
  SELECT area_id, area_name, count(*) AS records FROM (
    SELECT area_id, area_name_en AS area_name FROM land_transactions
    UNION ALL SELECT area_id, area_name_en FROM transaction_updates WHERE op = 'upsert'
    UNION ALL SELECT area_id, area_name FROM valuation_requests)
  GROUP BY ALL
),
matched AS (
  SELECT p.*,
    (SELECT min(area_id) FROM area_codes c
     WHERE lower(trim(c.area_name_en)) = lower(trim(p.area_name))) AS named,
    (SELECT min(area_id) FROM area_codes c WHERE c.area_id = p.area_id) AS coded
  FROM pairs p
)
SELECT m.area_id, m.area_name, coalesce(named, coded) AS official_area_id,
  (SELECT min(area_name_en) FROM area_codes c WHERE c.area_id = coalesce(named, coded)) AS official_area_name,
  CASE WHEN named IS NOT NULL THEN 'name' WHEN coded IS NOT NULL THEN 'code' ELSE 'none' END AS matched_by,
  records
FROM matched m
"""
