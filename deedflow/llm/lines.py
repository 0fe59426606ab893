"""Removal of lines that repeat in blocks of three, anywhere in the corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, carried: Sequence[str] = ()
) -> DataFrame:
    """``id_col``, ``text`` (what stays), ``n_lines``, ``n_removed`` and ``carried`` for every row of ``docs``.

    Every ``window`` consecutive lines are hashed. A window seen before, in a document with a
    smaller id or further up in the same one, is a later occurrence, and the lines that later
    occurrences cover are removed. A window that overlaps its own first occurrence (as in a
    run of one repeated line) does not count as later. Texts of fewer lines stay as they are.
    NULL text counts as empty, and a NULL id as the largest. Rows with equal ids count as one
    document and all come back, each without the repeated lines of its own text. Other columns
    are not read.

    First occurrences are minimums, combined before the shuffle, so a passage found in a
    large share of all rows reaches a task as one row per input partition.
    """
    others = {f"carried_{i}": name for i, name in enumerate(carried)}
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
                        *(F.col(name).alias(c) for c, name in others.items()))
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    lines = F.split("text", "\n", -1)
    hashes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("l") - (window - 1), F.lit(1))),
        lambda i: F.struct(i.alias("pos"), F.xxhash64(F.slice("l", i, window)).alias("h1"),
                           F.hash(F.slice("l", i, window)).alias("h2")))
    windows = texts.select("id", "row", lines.alias("l")).filter(F.size("l") >= window).select(
        "id", "row", F.explode(hashes).alias("w")).select("id", "row", "w.*")
    first = windows.groupBy("h1", "h2").agg(
        F.min(F.struct(F.isnull("id").alias("no_id"), "id", "pos")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    # No id comes before the first one, so a different id is a later one.
    later = windows.join(first, ["h1", "h2"]).filter(
        ~F.col("id").eqNullSafe(F.col("first.id")) | (F.col("pos") >= F.col("first.pos") + window))
    covered = later.groupBy(F.col("id").alias("of"), "row").agg(F.sort_array(F.collect_set("pos")).alias("starts"))
    same = (texts["row"] == covered["row"]) & texts["id"].eqNullSafe(covered["of"])
    marked = texts.join(covered, same, "left").select(*others, "id", "text", lines.alias("l"), F.flatten(F.transform(
        F.coalesce("starts", F.array().cast("array<int>")), lambda p: F.sequence(p, p + (window - 1)))).alias("gone"))
    stays = F.transform(
        F.array_except(F.sequence(F.lit(1), F.size("l")), F.col("gone")), lambda i: F.element_at("l", i))
    return marked.select(
        F.col("id").alias(id_col),
        F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"),
        F.size("l").cast("long").alias("n_lines"),
        F.size(F.array_distinct("gone")).cast("long").alias("n_removed"),
        *(F.col(c).alias(name) for c, name in others.items()))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat an earlier block of three lines."""
    return drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
