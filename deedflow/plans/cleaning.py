"""Cleaning job: raw bilingual export -> cleaned 24-column transaction table.

The chain is projections plus one filter, so Spark runs it as a single generated
stage per partition. The only global step is the log decision, which needs the
largest deal value among rows that survive the date rule; it is computed in the same
pass that counts the rows dropped by that rule.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions import dates, text
from deedflow.operators import cleaning as C
from deedflow.sources import tables, workspace
from deedflow.sources.schemas import EXPORT_NAMES

log = logging.getLogger(__name__)

WORTH_LOG_THRESHOLD = 50.0

# Output layout of the cleaned table.
CLEAN_COLUMNS = [
    ("transaction_id", "string"),
    ("property_type", "string"),
    ("reg_type", "string"),
    ("area_name", "string"),
    ("property_sub_type", "string"),
    ("master_project", "string"),
    ("nearest_landmark", "string"),
    ("nearest_metro", "string"),
    ("nearest_mall", "string"),
    ("procedure_group", "string"),
    ("has_parking", "tinyint"),
    ("is_penthouse", "tinyint"),
    ("procedure_area", "double"),
    ("actual_worth", "double"),
    ("is_residential", "int"),
    ("is_commercial", "int"),
    ("is_industrial", "int"),
    ("is_hospitality", "int"),
    ("is_storage", "int"),
    ("is_agricultural", "int"),
    ("is_other_usage", "int"),
    ("bedrooms", "int"),
    ("sale_year", "int"),
    ("sale_quarter", "int"),
]
CLEAN_NAMES = [n for n, _ in CLEAN_COLUMNS]


@dataclass
class CleanReport:
    """What one cleaning run did."""

    rows_in: int
    rows_dropped_by_date: int
    max_worth: float | None
    log_applied: bool


def normalise(raw: DataFrame) -> DataFrame:
    """The cleaned columns of export-shaped rows, before the date filter and the log decision.

    ``instance_date`` comes back parsed (NULL when it matches no layout) so callers can
    count or drop the failures. Columns that the export does not have, such as those of a
    change message, are passed on.
    """
    usage, rooms = F.col("property_usage_en"), F.col("rooms_en")
    columns = {name: F.col(f"{name}_en") for name in ("property_type", "reg_type", "area_name")}
    columns |= {name: F.coalesce(f"{name}_en", F.lit(label)) for name, label in text.DEFAULT_FILLS.items()}
    columns |= text.usage_flag_columns(usage)
    columns |= {
        "procedure_group": text.keyword_group(F.col("procedure_name_en")),
        "has_parking": F.col("has_parking").try_cast("tinyint"),
        "bedrooms": text.bedrooms(rooms),
        "is_penthouse": text.is_penthouse(rooms),
        "instance_date": dates.parse_deal_date(F.col("instance_date")),
    }
    passed = [c for c in raw.columns if c not in EXPORT_NAMES]
    return raw.select("transaction_id", "procedure_area", "actual_worth",
                      *(column.alias(name) for name, column in columns.items()), *passed)


def finish(df: DataFrame, log_applied: bool) -> DataFrame:
    """Date filter, calendar parts, the log decision and the output layout."""
    df = df.where(F.col("instance_date").isNotNull())
    df = C.date_parts(df, "instance_date", "sale")
    if log_applied:
        df = df.withColumn("actual_worth", C.log1p_column("actual_worth"))
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in CLEAN_COLUMNS])


def worth_decision(norm: DataFrame, threshold: float = WORTH_LOG_THRESHOLD) -> CleanReport:
    """One pass: rows in, rows failing the date rule, and the maximum worth of the rest."""
    row = norm.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("instance_date").isNull()).alias("bad"),
        F.max(F.when(F.col("instance_date").isNotNull(), F.col("actual_worth"))).alias("m"),
    ).first()
    m = row["m"]
    return CleanReport(row["n"], row["bad"], m, m is not None and m > threshold)


def clean_export(raw: DataFrame) -> tuple[DataFrame, CleanReport]:
    """Clean a raw export DataFrame; returns the cleaned frame and a report."""
    norm = normalise(raw)
    report = worth_decision(norm)
    return finish(norm, report.log_applied), report


#: Per application and dataset: the state of the export's files and the table cleaned from it.
_CURRENT: dict[tuple[str, str], tuple[str, str]] = {}


def cleaned_path(spark: SparkSession, data_dir: str) -> str:
    """Where the cleaned table of the export as it is now lies; the export is cleaned if need be.

    Every cleaning writes a folder of its own, so results that still read an earlier
    version stay valid, and whatever is remembered under this path belongs to one version.
    """
    known = _CURRENT.get((spark.sparkContext.applicationId, data_dir))
    if known is None or known[0] != _export_state(spark, data_dir):
        run_clean_job(spark, data_dir)
    return _CURRENT[spark.sparkContext.applicationId, data_dir][1]


def _export_state(spark: SparkSession, data_dir: str) -> str:
    return workspace.source_fingerprint(spark, tables.table_path(data_dir, "land_transactions"))


def run_clean_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> CleanReport:
    """Read the export, clean it and write the cleaned table.

    Without ``out_path`` the table becomes the current version in this run's working
    folder; a caller's path must not exist yet.
    """
    state = _export_state(spark, data_dir)
    target = out_path or workspace.work_path(
        spark, "clean_transactions", workspace.dataset_tag(data_dir, state), uuid.uuid4().hex)
    cleaned, report = clean_export(tables.read_export(spark, data_dir))
    tables.write_table(cleaned, target, mode="errorifexists")
    if out_path is None:
        _CURRENT[spark.sparkContext.applicationId, data_dir] = state, target
    log.info("cleaned %s: %d rows in, %d dropped by the date rule, log applied: %s",
             data_dir, report.rows_in, report.rows_dropped_by_date, report.log_applied)
    return report


def clean_csv(spark: SparkSession, source: str, target: str | None = None, null: str = "") -> DataFrame:
    """Clean an export held as headed CSV, write the cleaned table as CSV and read it back.

    ``source`` is a file or a folder of part files, in which ``null`` stands for NULL. One task
    reads a whole file if a value in it holds a line break; hand such exports over in parts.
    Without ``target`` the result goes to a new folder of this run; a caller's path must not exist yet.
    """
    target = target or workspace.work_path(spark, "clean_csv", uuid.uuid4().hex)
    raw = tables.read_csv(spark, source, tables.csv_schema(spark, source, "land_transactions"), null)
    cleaned, _ = clean_export(raw)
    tables.write_csv(cleaned, target)
    return tables.read_csv(spark, target, cleaned.schema, tables.CSV_NULL)


def cleaned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table of ``data_dir``, written by the cleaning job where it is not current."""
    return spark.read.parquet(cleaned_path(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job (writing a new version) and return the cleaned table."""
    run_clean_job(spark, data_dir)
    return cleaned_table(spark, data_dir)


# Reference SQL (DuckDB) for the cleaned table, used to test the Spark job. It defines
# the relations ``norm`` (row-wise rules, parsed date) and ``clean`` (the output).
CLEANED_TRANSACTIONS_CTE = r"""
WITH norm AS (
  SELECT
    transaction_id,
    property_type_en AS property_type,
    reg_type_en AS reg_type,
    area_name_en AS area_name,
    coalesce(property_sub_type_en, 'Other') AS property_sub_type,
    coalesce(master_project_en, 'Standalone') AS master_project,
    coalesce(nearest_landmark_en, 'No Landmark') AS nearest_landmark,
    coalesce(nearest_metro_en, 'No Metro Access') AS nearest_metro,
    coalesce(nearest_mall_en, 'No Major Mall') AS nearest_mall,
    CASE
      WHEN contains(lower(procedure_name_en), 'sell') OR contains(lower(procedure_name_en), 'sale') THEN 'Sales'
      WHEN contains(lower(procedure_name_en), 'mortgage') THEN 'Mortgage'
      WHEN contains(lower(procedure_name_en), 'grant') THEN 'Grants'
      WHEN contains(lower(procedure_name_en), 'lease') THEN 'Lease-to-Own'
      ELSE 'Other' END AS procedure_group,
    TRY_CAST(has_parking AS TINYINT) AS has_parking,
    CAST(upper(trim(rooms_en)) = 'PENTHOUSE' AS TINYINT) AS is_penthouse,
    procedure_area,
    actual_worth,
    CAST(contains(lower(trim(property_usage_en)), 'residential') AS INTEGER) AS is_residential,
    CAST(contains(lower(trim(property_usage_en)), 'commercial') AS INTEGER) AS is_commercial,
    CAST(contains(lower(trim(property_usage_en)), 'industrial') AS INTEGER) AS is_industrial,
    CAST(contains(lower(trim(property_usage_en)), 'hospitality') AS INTEGER) AS is_hospitality,
    CAST(contains(lower(trim(property_usage_en)), 'storage') AS INTEGER) AS is_storage,
    CAST(contains(lower(trim(property_usage_en)), 'agricultural') AS INTEGER) AS is_agricultural,
    CAST(contains(lower(trim(property_usage_en)), 'other')
         OR NOT (contains(lower(trim(property_usage_en)), 'residential')
                 OR contains(lower(trim(property_usage_en)), 'commercial')
                 OR contains(lower(trim(property_usage_en)), 'industrial')) AS INTEGER) AS is_other_usage,
    CASE
      WHEN upper(trim(rooms_en)) = 'STUDIO' THEN 0
      WHEN upper(trim(rooms_en)) = 'SINGLE ROOM' THEN 1
      WHEN regexp_extract(upper(trim(rooms_en)), '([0-9]+)\s*B/R', 1) <> ''
        THEN TRY_CAST(regexp_extract(upper(trim(rooms_en)), '([0-9]+)\s*B/R', 1) AS INTEGER)
      END AS bedrooms,
    CASE
      WHEN regexp_full_match(instance_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN CAST(try_strptime(instance_date, '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(instance_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(instance_date, '%Y-%m-%d') AS DATE)
      END AS deal_date
  FROM land_transactions
),
decision AS (
  SELECT coalesce(max(actual_worth) > 50, false) AS log_applied
  FROM norm WHERE deal_date IS NOT NULL
),
clean AS (
  SELECT
    transaction_id, property_type, reg_type, area_name, property_sub_type, master_project,
    nearest_landmark, nearest_metro, nearest_mall, procedure_group, has_parking, is_penthouse,
    procedure_area,
    CASE WHEN (SELECT log_applied FROM decision)
      THEN CASE WHEN actual_worth > -1 THEN ln(1 + actual_worth) END
      ELSE actual_worth END AS actual_worth,
    is_residential, is_commercial, is_industrial, is_hospitality, is_storage, is_agricultural,
    is_other_usage, bedrooms,
    CAST(year(deal_date) AS INTEGER) AS sale_year,
    CAST(quarter(deal_date) AS INTEGER) AS sale_quarter
  FROM norm WHERE deal_date IS NOT NULL
)
"""

CLEANED_TRANSACTIONS_SQL = CLEANED_TRANSACTIONS_CTE + "SELECT * FROM clean"
