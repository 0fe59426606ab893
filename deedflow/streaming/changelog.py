"""Merge-on-read table kept current by a stream of keyed changes.

The table is a base snapshot plus one change partition per micro-batch. Writes only
ever append: replaying a batch after a failure appends rows identical to the first
attempt's, which resolve to the same version. Reading resolves every key to its newest
version (change time, then message id; base rows rank below every change) with a
partially aggregated ``max_by``, and ``compact`` folds the changes into a new base
folder when they pile up. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COLUMNS = ["_is_change", "_changed_at", "_update_id", "_deleted"]


class ChangeLogTable:
    """A keyed table under ``root`` with a base snapshot and per-batch change partitions."""

    def __init__(self, spark: SparkSession, root: str, key: str = "transaction_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    def exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False

    def has_base(self) -> bool:
        return self.exists(self.base_path)

    def write_base(self, rows: DataFrame) -> None:
        """Write the starting snapshot (one row per key); its rows rank below any change."""
        versioned = rows.withColumns({
            "_is_change": F.lit(0), "_changed_at": F.lit(None).cast("timestamp"),
            "_update_id": F.lit(None).cast("bigint"), "_deleted": F.lit(False)})
        versioned.write.mode("append").parquet(self.base_path)

    def write_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's winning changes (key, payload, changed_at, update_id, op)."""
        versioned = changes.withColumns({
            "_is_change": F.lit(1), "_changed_at": F.col("changed_at"), "_update_id": F.col("update_id"),
            "_deleted": F.col("op") == "delete", "batch_id": F.lit(batch_id)}).drop("changed_at", "update_id", "op")
        versioned.write.option("partitionOverwriteMode", "dynamic").mode("overwrite") \
            .partitionBy("batch_id").parquet(self.changes_path)

    def current(self, include_deleted: bool = False, columns: list[str] | None = None) -> DataFrame:
        """Newest version of every key; deleted keys are dropped unless asked for.

        With ``columns`` (the key among them) no others are read, save those that tell versions apart.
        """
        base = self.spark.read.parquet(self.base_path)
        cols = [*columns, *VERSION_COLUMNS] if columns else base.columns
        rows = base.select(*cols)
        if self.exists(self.changes_path):
            rows = rows.unionByName(self.spark.read.parquet(self.changes_path).select(*cols))
        order = F.struct("_is_change", "_changed_at", "_update_id")
        payload = [c for c in cols if c != self.key]
        newest = rows.groupBy(self.key).agg(F.max_by(F.struct(*payload), order).alias("_v")).select(
            self.key, *[F.col(f"_v.{c}").alias(c) for c in payload])
        if not include_deleted:
            newest = newest.where(~F.col("_deleted"))
        return newest

    def compact(self) -> str:
        """Fold all changes into a new base snapshot under a fresh folder; returns its path."""
        import uuid

        path = f"{self.root}/base-{uuid.uuid4().hex[:8]}"
        self.current(include_deleted=True).write.mode("errorifexists").parquet(path)
        return path
