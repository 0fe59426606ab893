"""Shared working folder for materialised tables, checkpoints and stream progress.

Jobs that must write a table, cut lineage or keep streaming progress do so under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on shared
storage so every executor and a restarted driver see it. A local-mode session without
the setting uses a folder in its warehouse instead.

Batch outputs go to a folder of their own for each run, so a job only ever replaces
files it wrote in the same run. Streaming jobs keep a stable folder per job and dataset,
so a restarted run finds its progress; they only append there.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared working folder of this session; the same after a restart.

    Spark adds a random folder of its own below the one it is given, so the path comes
    from the setting and not from the context.
    """
    context = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None)
    if not root and context.getCheckpointDir():
        root = context.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage before "
                "running jobs that write tables or keep streaming progress"
            )
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


RUN_ID = time.strftime("%Y%m%d-%H%M%S") + "-" + uuid.uuid4().hex[:8]


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path in this run's own folder under the shared working folder."""
    run = f"{RUN_ID}-{spark.sparkContext.applicationId}"
    return "/".join([checkpoint_root(spark), "deedflow", "runs", run, *parts])


def stream_path(spark: SparkSession, *parts: str) -> str:
    """A stable path for streaming progress and state, the same in every run."""
    return "/".join([checkpoint_root(spark), "deedflow", "streams", *parts])


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and read it back.

    Later steps then read the written rows: nothing above is computed twice, lost
    executors cost only their own tasks, and values such as generated ids are fixed.
    """
    spark = df.sparkSession
    path = work_path(spark, "stored", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dataset_tag(*paths: str) -> str:
    """A short stable tag naming the inputs a materialised table was built from."""
    digest = hashlib.sha1("|".join(p.rstrip("/") for p in paths).encode()).hexdigest()
    return digest[:16]


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """File count, total bytes and latest modification time of the files at ``path``.

    Only file metadata is read (the binary-file source skips content that is not
    selected), so a materialised table can tell whether its input has changed.
    """
    from pyspark.sql import functions as F

    row = (
        spark.read.format("binaryFile").load(path)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("b"),
             F.max("modificationTime").alias("t"))
        .first()
    )
    return f"{row['n']}-{row['b']}-{row['t']}"
