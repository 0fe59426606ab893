"""From raw documents to training sequences, in five stages.

Each stage takes the documents its predecessor kept and is written before the next one
reads it, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm import language, lines, packing, simhash, substrings
from deedflow.sources.workspace import store

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(rows: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with at least one letter; a missing language is filled with the predicted one.

    Where no document has a language to learn from, all stay without.
    """
    written = docs.select(*COLUMNS).filter(F.col("text").rlike(r"\p{L}"))
    model = language.fit_language_model(docs)
    found = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    return language.predict_languages(written, model).withColumn("lang", F.coalesce("lang", found)).select(*COLUMNS)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated lines; those of which nothing is left go."""
    return _documents(lines.drop_repeated_lines(docs, carried=["lang", "source"])).filter(F.trim("text") != "")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates.

    A NULL id counts as the largest. Documents that share an id are told apart by their content.
    """
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64(*COLUMNS).alias("content"))
    rows = docs.select(*COLUMNS, key.alias("key"))
    first = simhash.near_duplicates(rows, id_col="key").filter("key = component_id").select("key").distinct()
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages known from smaller ids; those of which nothing is left go."""
    left = substrings.remove_repeats(docs.select(*COLUMNS), whole_characters=True)
    return _documents(left.withColumn("text", F.col("kept").cast("string"))).filter(F.trim("text") != "")


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language ID", known_language),
    ("line dedup", new_lines),
    ("SimHash near-dedup", one_of_each),
    ("suffix-array dedup", new_passages),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents below ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
