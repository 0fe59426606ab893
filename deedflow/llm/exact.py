"""Exact duplicates by progressive refinement: length, then a hash of the start, then the full hash.

Each pass counts its keys over all rows and only lets groups of two or more go on, so full
texts are compared only where length and start already agree. Counts and minimums are
combined before the shuffle. What is known of each pass is written, so Spark knows its size
when it joins: it sends small tables to the rows, and splits the hot keys of large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.sources.workspace import store

PREFIX = 256


def one_space(text: Column) -> Column:
    """NULL as empty, and every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(body: Column) -> Column:
    return F.unhex(F.sha2(F.encode(body, "UTF-8"), 256))


def repeated_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``digest``, ``keep_id`` (the smallest id) and ``group_size`` of every text that several rows hold."""
    rows = docs.select(F.col(id_col).alias("id"), one_space(F.col(text_col)).alias("body")).withColumn("size", F.length("body"))
    sizes = store(rows.groupBy("size").count().where("count > 1").select("size"), "repeated-lengths")
    rows = rows.join(sizes, "size", "left_semi").withColumn("start", F.xxhash64(F.substring("body", 1, PREFIX)))
    starts = store(rows.groupBy("size", "start").count().where("count > 1").select("size", "start"), "repeated-starts")
    digests = rows.join(starts, ["size", "start"], "left_semi").select("id", _digest(F.col("body")).alias("digest"))
    return store(digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")).where(
        "group_size > 1"), "repeated-texts")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256) for every row of ``docs``.

    Texts are equal if they are after white space has been made even, and the row with the
    smallest id of a group stays. NULL counts as empty text. A row without an id stays only where
    no row of its group has one. Rows repeated with the same id count separately in
    ``group_size`` and are all marked as kept. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), _digest(one_space(F.col(text_col))).alias("digest"))
    found = rows.join(repeated_texts(docs, id_col, text_col), "digest", "left").withColumn(
        "keep_id", F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")))
    return found.select(
        F.col("id").alias(id_col), "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, white space aside, with a digest of each text."""
    found = exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
