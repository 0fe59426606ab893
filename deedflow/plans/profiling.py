"""Profiling, validation and rule-inspection jobs over the raw export.

Rule reports (procedure groups, usage flags, rooms, dates) aggregate the raw column to
its distinct values first and apply the rule to those values only, so the expensive
text work runs once per distinct text rather than once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.functions import dates, text
from deedflow.operators import cleaning as C
from deedflow.operators import merge
from deedflow.operators import profiling as P
from deedflow.plans import cleaning as clean_job
from deedflow.plans import market
from deedflow.sources import tables, workspace
from deedflow.sources.schemas import EXPORT_NAMES



def english_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column layout after dropping Arabic twins and stripping the ``_en`` suffix.

    Only the table's schema is read. Fails when two kept columns would share a name.
    """
    raw = tables.read_stored(spark, data_dir, "land_transactions")
    kept = [(c, t) for c, t in raw.dtypes if not c.endswith("_ar")]
    pairs = C.stripped_names([c for c, _ in kept], "_en")
    rows = [(i + 1, src, new, t) for i, ((src, new), (_, t)) in enumerate(zip(pairs, kept))]
    return spark.createDataFrame(
        rows, "position int, source_column string, column_name string, data_type string")


def _distinct_counts(df: DataFrame, col: str, alias: str) -> DataFrame:
    return P.distinct_values(df.select(F.col(col).alias(alias)), alias)


def procedure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct procedure name with its keyword group and row count."""
    counts = _distinct_counts(tables.read_export(spark, data_dir), "procedure_name_en", "procedure_name")
    return counts.select(
        "procedure_name", text.keyword_group(F.col("procedure_name")).alias("procedure_group"), "transactions")


def parse_instance_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct deal-date text with its parsed date, year, quarter and row count."""
    counts = _distinct_counts(tables.read_export(spark, data_dir), "instance_date", "instance_date")
    d = dates.parse_deal_date(F.col("instance_date"))
    return counts.select(
        "instance_date", d.alias("deal_date"), F.year(d).alias("sale_year"),
        F.quarter(d).alias("sale_quarter"), "transactions")


def usage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct usage text with its seven flags and row count."""
    counts = _distinct_counts(tables.read_export(spark, data_dir), "property_usage_en", "property_usage")
    flags = text.usage_flag_columns(F.col("property_usage"))
    return counts.select("property_usage", *[e.alias(n) for n, e in flags.items()], "transactions")


def parse_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct room description with bedrooms, penthouse flag and row count."""
    counts = _distinct_counts(tables.read_export(spark, data_dir), "rooms_en", "rooms")
    return counts.select(
        "rooms", text.bedrooms(F.col("rooms")).alias("bedrooms"),
        text.is_penthouse(F.col("rooms")).alias("is_penthouse"), "transactions")


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and price per square metre of every cleaned transaction with positive area."""
    clean = clean_job.cleaned_table(spark, data_dir)
    priced = C.unit_price(clean.select("transaction_id", "procedure_area", "actual_worth"))
    return priced.dropDuplicates(["transaction_id"]).select(
        "transaction_id", "procedure_area", "actual_price", "price_per_sqm")


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count, NULL count and blank-text count of every export column, in one pass."""
    return P.table_profile(tables.read_stored(spark, data_dir, "land_transactions"))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry numbers on two or more rows, with copies and distinct versions.

    Rows first collapse to distinct versions, told apart by a digest of the full row, so no task
    holds or moves the 46 columns and the second aggregation sees one row per version.
    """
    raw = tables.read_export(spark, data_dir)
    versions = merge.with_digest(raw, raw.columns).groupBy("transaction_id", "_digest").agg(F.count(F.lit(1)).alias("_c"))
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def area_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export (area_id, area_name_en) pairs that disagree with the area code table."""
    raw = tables.read_export(spark, data_dir)
    codes = tables.read_table(spark, data_dir, "area_codes")
    pairs = (
        raw.where(F.col("area_id").isNotNull() & F.col("area_name_en").isNotNull())
        .groupBy("area_id", "area_name_en").agg(F.count(F.lit(1)).alias("transactions"))
    )
    by_id = codes.select(F.col("area_id").alias("_id"), F.col("area_name_en").alias("code_name"))
    by_name = codes.groupBy(F.col("area_name_en").alias("_name")).agg(F.min("area_id").alias("name_area_id"))
    out = (
        pairs.join(by_id, pairs.area_id == by_id._id, "left")
        .where(F.col("code_name").isNull() | (F.col("code_name") != F.col("area_name_en")))
        .join(by_name, F.col("area_name_en") == F.col("_name"), "left")
    )
    return out.select("area_id", "area_name_en", "code_name", "name_area_id", "transactions")


def procedure_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export (procedure_id, procedure_name_en) pairs that disagree with the code table."""
    raw = tables.read_export(spark, data_dir)
    codes = tables.read_table(spark, data_dir, "procedure_codes")
    pairs = (
        raw.where(F.col("procedure_name_en").isNotNull())
        .groupBy("procedure_id", "procedure_name_en").agg(F.count(F.lit(1)).alias("transactions"))
    )
    by_id = codes.select(F.col("procedure_id").alias("_id"), F.col("procedure_name_en").alias("code_name"))
    out = (
        pairs.join(by_id, pairs.procedure_id == by_id._id, "left")
        .where(F.col("code_name").isNull() | (F.col("code_name") != F.col("procedure_name_en")))
    )
    return out.select("procedure_id", "procedure_name_en", "code_name", "transactions")


def worth_log_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether cleaning logs the deal value, the maximum it rests on and the rows considered."""
    norm = clean_job.normalise(tables.read_export(spark, data_dir))
    parsed = F.col("instance_date").isNotNull()
    m = F.max(F.when(parsed, F.col("actual_worth")))
    return norm.agg(
        m.alias("max_worth"),
        F.coalesce(m > F.lit(clean_job.WORTH_LOG_THRESHOLD), F.lit(False)).alias("log_applied"),
        F.count_if(parsed).alias("rows"),
    )


QUARANTINE_REASONS = ["bad_date", "bad_area", "bad_worth"]


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Export rows failing the date, area or worth check, with the first failure as reason."""
    d = dates.parse_deal_date(F.col("instance_date"))
    area, worth = F.col("procedure_area"), F.col("actual_worth")
    reason = (
        F.when(d.isNull(), "bad_date")
        .when(area.isNull() | (area <= 0), "bad_area")
        .when(worth.isNull() | (worth <= -1), "bad_worth")
    )
    return (
        raw.select("transaction_id", reason.alias("reason"), "instance_date", "procedure_area", "actual_worth")
        .where(F.col("reason").isNotNull())
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write each rejected transaction once, with its reason, to the quarantine table.

    Without ``out_path`` the table goes to this run's working folder; a caller's path
    must not exist yet.
    """
    mode = "errorifexists" if out_path else "overwrite"
    out_path = out_path or workspace.work_path(spark, "quarantine", workspace.dataset_tag(data_dir))
    rejected = rejected_rows(tables.read_export(spark, data_dir)).dropDuplicates(["transaction_id"])
    tables.write_table(rejected, out_path, mode=mode)
    return spark.read.parquet(out_path)


def first_transactions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` export rows in registry-number order (a distributed top-k)."""
    raw = tables.read_export(spark, data_dir)
    cols = ["transaction_id", "instance_date", "procedure_name_en", "area_name_en", "actual_worth"]
    return P.preview(raw.select(*cols), n, ["transaction_id"])


def filter_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before, after and removed at each successive filter, raw export to kept rows.

    The raw row count comes from Parquet metadata; the other steps are cumulative
    conditional counts in one pass over the cleaned table.
    """
    raw_rows = tables.read_export(spark, data_dir).count()
    b = market.dataset_bounds(spark, data_dir)
    price = market.price_expr()
    in_band = price.between(F.lit(b.lower), F.lit(b.upper)) if b.lower is not None else F.lit(False)
    steps = [
        ("parsed_date", F.lit(True)),
        ("residential", F.col("is_residential") == 1),
        ("positive_area", F.col("procedure_area") > 0),
        ("priced", price.isNotNull()),
        ("trimmed", in_band),
    ]
    return P.filter_attrition(clean_job.cleaned_table(spark, data_dir), steps, rows_in=raw_rows)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above.

_PROCEDURE_GROUP_CASE = """CASE
      WHEN contains(lower({c}), 'sell') OR contains(lower({c}), 'sale') THEN 'Sales'
      WHEN contains(lower({c}), 'mortgage') THEN 'Mortgage'
      WHEN contains(lower({c}), 'grant') THEN 'Grants'
      WHEN contains(lower({c}), 'lease') THEN 'Lease-to-Own'
      ELSE 'Other' END"""

PROCEDURE_GROUPS_SQL = f"""
SELECT procedure_name_en AS procedure_name,
       {_PROCEDURE_GROUP_CASE.format(c='procedure_name_en')} AS procedure_group,
       count(*) AS transactions
FROM land_transactions GROUP BY procedure_name_en
"""

_DEAL_DATE = """CASE
      WHEN regexp_full_match(instance_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN CAST(try_strptime(instance_date, '%d/%m/%Y') AS DATE)
      WHEN regexp_full_match(instance_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(instance_date, '%Y-%m-%d') AS DATE)
      END"""

PARSE_INSTANCE_DATES_SQL = f"""
SELECT instance_date, deal_date, CAST(year(deal_date) AS INTEGER) AS sale_year,
       CAST(quarter(deal_date) AS INTEGER) AS sale_quarter, transactions
FROM (SELECT instance_date, {_DEAL_DATE} AS deal_date, count(*) AS transactions
      FROM land_transactions GROUP BY instance_date)
"""

USAGE_FLAGS_SQL = """
SELECT property_usage_en AS property_usage,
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
  count(*) AS transactions
FROM land_transactions GROUP BY property_usage_en
"""

PARSE_ROOMS_SQL = r"""
SELECT rooms_en AS rooms,
  CASE
    WHEN upper(trim(rooms_en)) = 'STUDIO' THEN 0
    WHEN upper(trim(rooms_en)) = 'SINGLE ROOM' THEN 1
    WHEN regexp_extract(upper(trim(rooms_en)), '([0-9]+)\s*B/R', 1) <> ''
      THEN TRY_CAST(regexp_extract(upper(trim(rooms_en)), '([0-9]+)\s*B/R', 1) AS INTEGER)
    END AS bedrooms,
  CAST(upper(trim(rooms_en)) = 'PENTHOUSE' AS TINYINT) AS is_penthouse,
  count(*) AS transactions
FROM land_transactions GROUP BY rooms_en
"""

UNIT_PRICES_SQL = clean_job.CLEANED_TRANSACTIONS_CTE + """
SELECT transaction_id, any_value(procedure_area) AS procedure_area,
       any_value(exp(actual_worth)) AS actual_price,
       any_value(exp(actual_worth) / procedure_area) AS price_per_sqm
FROM clean WHERE procedure_area > 0 GROUP BY transaction_id
"""

RAW_TABLE_PROFILE_SQL = r"""
WITH cols AS (
  SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
         CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END AS data_type
  FROM (DESCRIBE land_transactions)
),
cells AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM land_transactions)
           ON COLUMNS(*) INTO NAME column_name VALUE v),
counts AS (
  SELECT column_name, count(*) AS non_null,
         count(*) FILTER (WHERE regexp_full_match(v, '\s*')) AS blank_count
  FROM cells GROUP BY column_name
)
SELECT c.position, c.column_name, c.data_type,
       (SELECT count(*) FROM land_transactions) AS row_count,
       (SELECT count(*) FROM land_transactions) - coalesce(n.non_null, 0) AS null_count,
       CASE WHEN c.data_type = 'string' THEN coalesce(n.blank_count, 0) END AS blank_count
FROM cols c LEFT JOIN counts n USING (column_name)
"""


DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, sum(c) AS copies, count(*) AS versions
FROM (SELECT {', '.join(EXPORT_NAMES)}, count(*) AS c FROM land_transactions GROUP BY ALL)
GROUP BY transaction_id HAVING sum(c) >= 2
"""

AREA_CODE_MISMATCHES_SQL = """
SELECT p.area_id, p.area_name_en, c.area_name_en AS code_name,
       (SELECT min(n.area_id) FROM area_codes n WHERE n.area_name_en = p.area_name_en) AS name_area_id,
       p.transactions
FROM (SELECT area_id, area_name_en, count(*) AS transactions FROM land_transactions
      WHERE area_id IS NOT NULL AND area_name_en IS NOT NULL GROUP BY area_id, area_name_en) p
LEFT JOIN area_codes c ON c.area_id = p.area_id
WHERE c.area_name_en IS NULL OR c.area_name_en <> p.area_name_en
"""

PROCEDURE_CODE_MISMATCHES_SQL = """
SELECT p.procedure_id, p.procedure_name_en, c.procedure_name_en AS code_name, p.transactions
FROM (SELECT procedure_id, procedure_name_en, count(*) AS transactions FROM land_transactions
      WHERE procedure_name_en IS NOT NULL GROUP BY procedure_id, procedure_name_en) p
LEFT JOIN procedure_codes c ON c.procedure_id = p.procedure_id
WHERE c.procedure_name_en IS NULL OR c.procedure_name_en <> p.procedure_name_en
"""

WORTH_LOG_DECISION_SQL = f"""
SELECT max(actual_worth) AS max_worth, coalesce(max(actual_worth) > 50, false) AS log_applied,
       count(*) AS rows
FROM land_transactions WHERE {_DEAL_DATE} IS NOT NULL
"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT transaction_id, any_value(reason) AS reason, any_value(instance_date) AS instance_date,
       any_value(procedure_area) AS procedure_area, any_value(actual_worth) AS actual_worth
FROM (SELECT *, CASE
        WHEN {_DEAL_DATE} IS NULL THEN 'bad_date'
        WHEN procedure_area IS NULL OR procedure_area <= 0 THEN 'bad_area'
        WHEN actual_worth IS NULL OR actual_worth <= -1 THEN 'bad_worth' END AS reason
      FROM land_transactions)
WHERE reason IS NOT NULL GROUP BY transaction_id
"""

FIRST_TRANSACTIONS_SQL = """
SELECT transaction_id, instance_date, procedure_name_en, area_name_en, actual_worth
FROM land_transactions ORDER BY transaction_id LIMIT 5
"""

FILTER_ATTRITION_SQL = market.KEPT_ROWS_CTE + """,
c AS (SELECT
  (SELECT count(*) FROM land_transactions) AS c0,
  (SELECT count(*) FROM clean) AS c1,
  (SELECT count(*) FROM clean WHERE is_residential = 1) AS c2,
  (SELECT count(*) FROM clean WHERE is_residential = 1 AND procedure_area > 0) AS c3,
  (SELECT count(*) FROM priced) AS c4,
  (SELECT count(*) FROM kept) AS c5)
SELECT * FROM (
  SELECT 1 AS step, 'parsed_date' AS filter_name, c0 AS rows_before, c1 AS rows_after FROM c
  UNION ALL SELECT 2, 'residential', c1, c2 FROM c
  UNION ALL SELECT 3, 'positive_area', c2, c3 FROM c
  UNION ALL SELECT 4, 'priced', c3, c4 FROM c
  UNION ALL SELECT 5, 'trimmed', c4, c5 FROM c)
"""
FILTER_ATTRITION_SQL = FILTER_ATTRITION_SQL.replace(
    "SELECT * FROM (",
    "SELECT step, filter_name, rows_before, rows_after, rows_before - rows_after AS rows_removed, "
    "100.0 * (rows_before - rows_after) / greatest(rows_before, 1) AS pct_removed FROM (", 1)
