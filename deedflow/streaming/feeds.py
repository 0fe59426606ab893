"""Streaming jobs: feed counts per day, the cleaned table, market statistics, request scoring and model drift."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import merge, stats
from deedflow.operators.cleaning import date_parts, log1p_column
from deedflow.operators.trees import with_vector
from deedflow.plans import cleaning as clean_job
from deedflow.plans import market, requests
from deedflow.plans.changefeed import export_snapshot, utc_date
from deedflow.sources import tables, workspace
from deedflow.sources.schemas import EXPORT_NAMES, SCHEMAS
from deedflow.streaming.changelog import ChangeLogTable


def stream_source(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A registry table read as a file stream with its declared schema.

    The path is given as a one-character glob of itself, which matches the same file or
    folder and lets a single-file table act as a stream source.
    """
    path = tables.table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def job_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Output and progress folder of a streaming job for one dataset."""
    return (out_dir or workspace.stream_path(spark, job, workspace.dataset_tag(data_dir))).rstrip("/")


def _run(writer, wait: bool = True):
    q = writer.trigger(availableNow=True).start()
    if wait:
        q.awaitTermination()
    return q


def _append_version(path: str):
    """foreachBatch writer: keep the batch's complete result as version ``batch_id``.

    A replayed batch replaces its own version and touches no other.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.option("partitionOverwriteMode", "dynamic") \
            .mode("overwrite").partitionBy("batch_id").parquet(path)
    return write


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result appended by ``_append_version``."""
    df = spark.read.parquet(path)
    newest = df.agg(F.max("batch_id")).first()[0]
    return df.where(F.col("batch_id") == newest).drop("batch_id")


def stream_update_counts_by_day(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct messages and distinct transactions per UTC change day and operation.

    Two stateful streams read the feed: one de-duplicates message ids and counts them,
    the other de-duplicates (day, op, transaction) and counts those. No watermark is
    set, so a message however late still counts in its own day. Both keep complete
    results, which are small (days x operations), appended as a new version per batch.
    """
    root = job_dir(spark, "update_counts_by_day", data_dir, out_dir)
    feed = stream_source(spark, data_dir, "transaction_updates")
    day = utc_date(F.col("changed_at")).alias("change_day")
    msgs = (feed.select(day, "op", "update_id").dropDuplicates(["update_id"])
            .groupBy("change_day", "op").agg(F.count(F.lit(1)).alias("messages")))
    txs = (feed.select(day, "op", "transaction_id").dropDuplicates(["change_day", "op", "transaction_id"])
           .groupBy("change_day", "op").agg(F.count(F.lit(1)).alias("transactions")))
    q1 = _run(msgs.writeStream.outputMode("complete").foreachBatch(_append_version(f"{root}/messages"))
              .option("checkpointLocation", f"{root}/_progress/messages"), wait=False)
    q2 = _run(txs.writeStream.outputMode("complete").foreachBatch(_append_version(f"{root}/transactions"))
              .option("checkpointLocation", f"{root}/_progress/transactions"), wait=False)
    q1.awaitTermination()
    q2.awaitTermination()
    m = latest_version(spark, f"{root}/messages")
    t = latest_version(spark, f"{root}/transactions")
    return m.join(t, ["change_day", "op"], "full_outer").select(
        "change_day", "op", F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce("transactions", F.lit(0)).alias("transactions"))


def _clean_state_rows(raw: DataFrame) -> DataFrame:
    """Row-wise cleaning of export-shaped rows, keeping the parsed date and raw worth."""
    return clean_job.normalise(raw)


def refresh_cleaned_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the cleaned transaction table current from the change feed.

    Each micro-batch resolves its own winners, cleans them row-wise and writes them as
    one change partition; winners whose date does not parse also go to the quarantine
    table and remove their transaction from the cleaned table. The log decision is
    global, so it is taken when the current table is read.
    """
    root = job_dir(spark, "cleaned_transactions", data_dir, out_dir)
    table = ChangeLogTable(spark, f"{root}/table")
    if not table.has_base():
        base = _clean_state_rows(export_snapshot(spark, data_dir))
        table.write_base(base.where(F.col("instance_date").isNotNull()))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        winners = merge.latest_messages(batch, "transaction_id", EXPORT_NAMES)
        cleaned = _clean_state_rows(winners).persist()
        table.write_changes(cleaned, batch_id)
        bad = cleaned.where((F.col("op") == "upsert") & F.col("instance_date").isNull())
        bad.select("transaction_id", "changed_at", "update_id").withColumn("batch_id", F.lit(batch_id)) \
            .write.option("partitionOverwriteMode", "dynamic") \
            .mode("overwrite").partitionBy("batch_id").parquet(f"{root}/quarantine")
        cleaned.unpersist()

    feed = stream_source(spark, data_dir, "transaction_updates")
    _run(feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", f"{root}/_progress"))
    return current_cleaned(table)


def current_cleaned(table: ChangeLogTable) -> DataFrame:
    """The cleaned table as of now: newest versions with a parsed date, log decision applied."""
    current = table.current().where(F.col("instance_date").isNotNull())
    m = current.agg(F.max("actual_worth").alias("m")).first()["m"]
    log_applied = m is not None and m > clean_job.WORTH_LOG_THRESHOLD
    return clean_job.finish(current, log_applied)


#: What the market statistics need of the export; the other columns are not kept in their snapshot.
PRICED_COLUMNS = ["transaction_id", "instance_date", "property_usage_en", "area_name_en", "procedure_area", "actual_worth"]


def stream_market_stats_from_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Area-by-quarter mean price kept current as the feed streams over the export.

    The raw snapshot, cut to the columns the statistics need, is a change-log table; after
    each micro-batch the statistics are recomputed from the current content (the trim bounds are global, so they must be)
    and appended as the statistics table's newest version.
    """
    root = job_dir(spark, "market_stats", data_dir, out_dir)
    table = ChangeLogTable(spark, f"{root}/snapshot")
    stats_path = f"{root}/area_quarter_mean_price"

    def publish(version: int) -> None:
        raw = table.current(columns=PRICED_COLUMNS).select(*PRICED_COLUMNS).persist()
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["land_transactions"] if f.name not in PRICED_COLUMNS]
        cleaned, _ = clean_job.clean_export(raw.select("*", *others))
        priced = market.priced_residential(cleaned)
        kept = market.apply_trim(priced, market.exact_trim_bounds(priced))
        _append_version(stats_path)(market.market_mean(kept), version)
        raw.unpersist()

    if not table.has_base():
        table.write_base(export_snapshot(spark, data_dir).select(*PRICED_COLUMNS))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table.write_changes(merge.latest_messages(batch, "transaction_id", PRICED_COLUMNS), batch_id)
        publish(batch_id)

    feed = stream_source(spark, data_dir, "transaction_updates")
    _run(feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", f"{root}/_progress"))
    if not table.exists(stats_path):
        publish(-1)
    return latest_version(spark, stats_path).select(*market.MARKET_KEYS, "area_mean_price", "transactions")


def kept_model(spark: SparkSession, data_dir: str, root: str) -> requests.ValuationModel:
    """The valuation model saved in a job's folder; trained and saved first where there is none."""
    model = requests.ValuationModel.load(spark, f"{root}/model")
    if model is None:
        requests.valuation_model(spark, data_dir).save(f"{root}/model")
        model = requests.ValuationModel.load(spark, f"{root}/model")
    return model


def stream_score_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          model_dir: str | None = None) -> DataFrame:
    """Score valuation requests as they arrive with a bagged model trained beforehand.

    The model is saved in the job's folder, so a restarted run prices as the first one did, unless
    ``model_dir`` names the folder of another saved model.
    Repeated deliveries are dropped by a stateful de-duplication on request_id, features
    come from stream-static joins with the fitted statistics, and estimates go to a
    Parquet sink whose commit log makes every estimate land exactly once.
    """
    root = job_dir(spark, "request_scores", data_dir, out_dir)
    model = requests.saved_model(spark, model_dir) if model_dir else kept_model(spark, data_dir, root)
    incoming = stream_source(spark, data_dir, "valuation_requests").dropDuplicates(["request_id"])
    scored = model.score(requests.clean_requests(incoming))
    _run(scored.writeStream.format("parquet").option("path", f"{root}/estimates")
         .option("checkpointLocation", f"{root}/_progress").outputMode("append"))
    return spark.read.parquet(f"{root}/estimates")


@dataclass(frozen=True)
class PriceRules:
    """What the export says about deals to be priced: the log decision and the trim bounds."""

    log_applied: bool
    lower: float | None
    upper: float | None

    @classmethod
    def kept(cls, spark: SparkSession, data_dir: str, path: str) -> PriceRules:
        """The rules saved at ``path``, taken from the export where there are none yet."""
        if not ChangeLogTable(spark, path).exists(path):
            decision = clean_job.worth_decision(clean_job.normalise(tables.read_export(spark, data_dir)))
            bounds = market.dataset_bounds(spark, data_dir)
            spark.createDataFrame([(decision.log_applied, bounds.lower, bounds.upper)], "log_applied boolean, lower double, upper double") \
                .coalesce(1).write.mode("append").parquet(path)
        return cls(*spark.read.parquet(path).first())


def price_errors(winners: DataFrame, model: requests.ValuationModel, rules: PriceRules) -> DataFrame:
    """``transaction_id``, ``changed_at``, ``update_id`` and ``error`` (estimate minus price per square metre).

    Every message has a row. ``error`` is NULL for deletions and for deals that the model is not
    meant for, so that such a message takes back what an older one had said.
    """
    rows = date_parts(clean_job.normalise(winners), "instance_date", "sale")
    if rules.log_applied:
        rows = rows.withColumn("actual_worth", log1p_column("actual_worth"))
    rows = rows.withColumn("_price", market.price_expr())
    scored = model.trees(with_vector(model.features.transform(rows)), "_estimate")
    meant = (F.col("op") == "upsert") & F.col("sale_year").isNotNull() & (F.col("is_residential") == 1) & (
        F.col("procedure_area") > 0) & F.col("_price").between(F.lit(rules.lower), F.lit(rules.upper))
    return scored.select("transaction_id", "changed_at", "update_id", F.when(meant, F.col("_estimate") - F.col("_price")).alias("error"))


def error_by_month(errors: DataFrame) -> DataFrame:
    """Monthly accuracy over the newest message of each transaction, by the month of that message."""
    newest = errors.groupBy("transaction_id").agg(
        F.max_by(F.struct("changed_at", "error"), merge.version_key()).alias("v")).where("v.error IS NOT NULL")
    priced = newest.select(F.trunc(utc_date(F.col("v.changed_at")), "month").alias("change_month"), F.col("v.error").alias("error"))
    priced = priced.withColumn("size", F.abs("error"))
    means = priced.groupBy("change_month").agg(
        F.count(F.lit(1)).alias("transactions"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg("size").alias("mae"), F.avg("error").alias("bias"))
    nine_tenths = stats.exact_percentiles(priced, "size", [0.9], ["change_month"]).select("change_month", F.col("q0").alias("p90_error"))
    return stats.join_groups(means, nine_tenths, ["change_month"])


def stream_model_error_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Watch the valuation model for drift: its error on new registrations, by month of the change feed.

    The model and the rules are taken from the export before the stream starts and kept in the
    job's folder. Each micro-batch writes the errors of its newest messages as one partition, which
    a replay replaces. Reading keeps the newest message of each transaction, so late, repeated and
    reordered messages end in the same result, and a correction or deletion takes back an error.
    """
    root = job_dir(spark, "model_error_by_month", data_dir, out_dir)
    model, rules = kept_model(spark, data_dir, root), PriceRules.kept(spark, data_dir, f"{root}/rules")
    path = f"{root}/errors"

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        known = tables.read_export(spark, data_dir).select("transaction_id")
        fresh = merge.latest_messages(batch, "transaction_id", EXPORT_NAMES).join(known, "transaction_id", "left_anti")
        _append_version(path)(price_errors(fresh, model, rules), batch_id)

    feed = stream_source(spark, data_dir, "transaction_updates")
    _run(feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", f"{root}/_progress"))
    errors = spark.read.schema(ERRORS).parquet(path) if ChangeLogTable(spark, path).exists(path) else spark.createDataFrame([], ERRORS)
    return error_by_month(errors)


ERRORS = "transaction_id string, changed_at timestamp, update_id long, error double"


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the streamed results equal the batch queries applied to the
# merged snapshot of the export and the whole feed.

def _over_snapshot(sql: str) -> str:
    """Rewrite SQL over ``land_transactions`` to read the merged snapshot instead."""
    from deedflow.plans.changefeed import APPLY_TRANSACTION_UPDATES_SQL

    body = sql.replace("FROM land_transactions", "FROM snapshot")
    head = "WITH snapshot AS (" + APPLY_TRANSACTION_UPDATES_SQL + "),\n"
    return head + body.replace("WITH ", "", 1)


STREAM_UPDATE_COUNTS_BY_DAY_SQL = """
SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS change_day, op,
       count(DISTINCT update_id) AS messages, count(DISTINCT transaction_id) AS transactions
FROM transaction_updates GROUP BY 1, 2
"""

REFRESH_CLEANED_TRANSACTIONS_SQL = _over_snapshot(clean_job.CLEANED_TRANSACTIONS_SQL)

STREAM_MARKET_STATS_FROM_UPDATES_SQL = _over_snapshot(market.AREA_QUARTER_MEAN_PRICE_SQL)
