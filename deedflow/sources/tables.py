"""Readers and writers for the registry tables.

Every reader takes the folder that holds the tables and applies the declared schema,
so no job pays for schema inference and every job sees the same column types.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from deedflow.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a registry table with its declared schema.

    Columns come back in the order the stored file lists them; a declared column that
    the file lacks reads as NULL, which the cleaning rules tolerate.
    """
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*stored_column_order(spark, path, schema.fieldNames()))


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table with the columns and types its files have, whatever is declared for it."""
    return spark.read.parquet(table_path(data_dir, name))


def stored_column_order(spark: SparkSession, path: str, declared: list[str]) -> list[str]:
    """Declared column names, ordered as the stored Parquet footer lists them.

    Only the footer is read. Declared columns missing from the file go last.
    """
    stored = spark.read.parquet(path).columns
    present = [c for c in stored if c in declared]
    return present + [c for c in declared if c not in present]


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw 46-column registry export."""
    return read_table(spark, data_dir, "land_transactions")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed over the export, as a batch table."""
    return read_table(spark, data_dir, "transaction_updates")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation requests submitted for an estimate."""
    return read_table(spark, data_dir, "valuation_requests")


#: Marks NULL in the CSV files written here, so that it differs from empty text.
CSV_NULL = "\\N"
_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def csv_schema(spark: SparkSession, path: str, name: str) -> StructType:
    """The declared types of table ``name`` in the order of the CSV header; other columns are text."""
    declared = {field.name: field for field in SCHEMAS[name].fields}
    header = spark.read.options(header=True, escape='"', multiLine=True).csv(path).columns
    return StructType([declared.get(c, StructField(c, StringType())) for c in header])


def files_by_layout(spark: SparkSession, path: str) -> dict[tuple[str, bool], list[str]]:
    """The CSV files at ``path`` by how they end their lines and whether any value holds a line break.

    The kind of line end is told from the header lines, which are the same in all files. A line on
    which a value stays open has an odd number of quotes. Lines are counted up where they lie; one
    row per file comes back.
    """
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("file"), "value")
    first = lines.first()
    if first is None:
        return {("\n", False): [path]}
    header = first["value"].removesuffix("\r")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    kinds = lines.groupBy("file").agg(F.bool_or(F.col("value") == header + "\r").alias("dos"),
                                      F.bool_or(quotes % 2 == 1).alias("breaks")).orderBy("file").collect()
    found: dict[tuple[str, bool], list[str]] = {}
    for row in kinds:
        found.setdefault(("\r\n" if row["dos"] else "\n", row["breaks"]), []).append(row["file"])
    return {layout: [path] if len(files) == len(kinds) else files for layout, files in found.items()}


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*(change(df[f"`{f.name}`"]).alias(f.name) if isinstance(f.dataType, StringType) else df[f"`{f.name}`"]
                       for f in df.schema.fields))


def escaped_texts(df: DataFrame) -> DataFrame:
    """``df`` with one more backslash before text that starts with one, so that ``CSV_NULL`` means NULL only."""
    return _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))


def read_csv(spark: SparkSession, path: str, schema=None, null: str = "", **options) -> DataFrame:
    """Read headed CSV (a file or a folder of part files) with either kind of line end; white space is kept.

    With a schema the data are parsed once; without one Spark infers types, which costs an extra
    pass and should be kept to exploration. ``null`` is the text that stands for NULL: nothing in
    most exports, ``CSV_NULL`` in files from ``write_csv``. ``options`` go to Spark's reader.

    Several tasks share a large file, unless a value in it holds a line break.
    """
    parts = []
    for (end, breaks), files in files_by_layout(spark, path).items():
        reader = spark.read.options(nullValue=null, emptyValue="", multiLine=breaks, lineSep=end, **_CSV, **options)
        parts.append((reader.schema(schema) if schema is not None else reader.option("inferSchema", True)).csv(files))
    rows = reduce(DataFrame.unionByName, parts)
    if null != CSV_NULL:
        return rows
    return _texts(rows, lambda c: F.when(c.startswith("\\\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists", **options) -> None:
    """Write headed CSV to ``path``; by default an existing path is an error, not replaced.

    Text keeps its white space. NULL is written as ``CSV_NULL``, and text that starts with a
    backslash gets another one in front, so that ``read_csv(..., null=CSV_NULL)`` gives the same
    rows back.

    ``single_file`` funnels all rows through one task and is meant only for small
    hand-offs; the default writes one part per partition in parallel. Pass
    ``mode="overwrite"`` to replace earlier output deliberately. ``options`` go to Spark's writer; one
    task reads a whole compressed file, so ``compression`` wants ``maxRecordsPerFile`` beside it.
    """
    writer = escaped_texts(df.coalesce(1) if single_file else df).write.mode(mode)
    writer.options(nullValue=CSV_NULL, emptyValue='""', lineSep="\n", **_CSV, **options).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a Parquet table; by default an existing path is an error, not replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
