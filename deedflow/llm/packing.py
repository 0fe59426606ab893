"""Packing of tokenised documents into sequences of fixed length, with as few as possible.

Only lengths decide which pieces share a sequence, and there are at most ``capacity`` of
them. The plan is therefore made on counts per length: exact complements first (single,
pair and triple sums that fill a gap to the last token, consumed as often as their counts
allow), then best fit for what is left. Spark ranks the pieces of each length and looks up
their places in the plan, so no task or driver ever sees all pieces.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from deedflow.llm.bytepairs import byte_pairs
from deedflow.sources.workspace import store

CAPACITY = 2048
VOCABULARY = "byte_bpe_50k.json"
_PIECE = "id long, piece int, start long, length long, ids array<int>"
#: Tokens that a task gathers before it hands pieces on.
_GATHERED = 1 << 20


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, capacity: int) -> DataFrame:
    """Each document's ids, closed by id 0, as pieces of at most ``capacity``; the first may be shorter."""

    def table(rows: list[tuple], ids: list[bytes]) -> pa.RecordBatch:
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64()))]
        edges = np.cumsum([0, *(r[3] for r in rows)], dtype=np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        return pa.RecordBatch.from_arrays([*columns, tokens], ["id", "piece", "start", "length", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs(vocabulary).encode_special
        rows, gathered, size = [], [], 0
        for batch in batches:
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = array("I", encode(text.as_py() or "")).tobytes() + bytes(4)
                n = len(ids) // 4
                edges = [0, *range(n % capacity or min(n, capacity), n + 1, capacity)]
                rows += [(i, k, a, b - a) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                gathered.append(ids)
                size += n
                if size >= _GATHERED:
                    yield table(rows, gathered)
                    rows, gathered, size = [], [], 0
        if rows:
            yield table(rows, gathered)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        cut, _PIECE)


def plan_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, tuple[int, ...]]]:
    """``(times, lengths)`` patterns that use up ``counts`` pieces per length.

    Gaps beside the longest pieces are filled exactly: all that one other piece can fill,
    then all that a pair can, then a triple, each as often as its lengths are available. Every
    piece without an exact complement then takes the largest that fits, again and again.
    Where best fit alone needs fewer sequences, its plan is returned.
    """
    plans = [_plan(counts, capacity, sizes) for sizes in (range(4), ())]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _plan(counts: dict[int, int], capacity: int, sizes) -> list[tuple[int, tuple[int, ...]]]:
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] += n
    plan: list[tuple[int, tuple[int, ...]]] = []

    def take(lengths: tuple[int, ...]) -> None:
        need = {x: lengths.count(x) for x in lengths}
        times = int(min(left[x] // n for x, n in need.items()))
        for x, n in need.items():
            left[x] -= times * n
        plan.append((times, lengths))

    for size in sizes:
        for longest in range(capacity, 0, -1):
            while left[longest]:
                left[longest] -= 1
                fill = _exact(left, capacity - longest, size)
                left[longest] += 1
                if fill is None:
                    break
                take((longest, *fill))
    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths, gap = [], capacity
            for x in range(longest, 0, -1):
                if n := min(int(left[x]), gap // x, 1 if x == longest else capacity):
                    lengths += [x] * n
                    gap -= n * x
            take(tuple(lengths))
    return plan


def _exact(left: np.ndarray, gap: int, size: int) -> tuple[int, ...] | None:
    """``size`` available lengths that add up to ``gap``, the largest first."""
    if size == 0 or gap <= 0:
        return () if size == gap == 0 else None
    if size == 1:
        return (gap,) if left[gap] else None
    if size == 2:
        return _pair(left, gap)
    for third in np.flatnonzero(left[:gap])[::-1].tolist():
        left[third] -= 1
        pair = _pair(left, gap - third)
        left[third] += 1
        if pair:
            return (third, *pair)
    return None


def _pair(left: np.ndarray, gap: int) -> tuple[int, int] | None:
    """Two available lengths that add up to ``gap``, the most frequent such pair."""
    if gap < 2:
        return None
    both = np.minimum(left[1:gap], left[1:gap][::-1])
    if gap % 2 == 0:
        both[gap // 2 - 1] = left[gap // 2] // 2
    best = int(both.argmax())
    return (best + 1, gap - best - 1) if both[best] else None


def pack_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY,
) -> DataFrame:
    """One row per piece: ``id_col``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    A sequence is the ``ids`` of its pieces in order of ``offset``.
    NULL text counts as empty and makes one piece of the closing id alone. Repeated rows are
    packed as often as they occur. Other columns are not read. An empty table gives no rows.
    ``vocabulary`` is a byte-level BPE file that every executor can read.
    """
    pieces = store(token_pieces(docs, vocabulary, id_col, text_col, capacity), "pieces")
    spark, n_lots = pieces.sparkSession, 256 + pieces.count() // 100_000
    lot = F.pmod(F.xxhash64("id", "piece"), F.lit(n_lots))
    lots = pieces.groupBy("length", lot.alias("lot")).count()
    before = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = store(lots.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "lots")
    counts = {r["length"]: r["n"] for r in lots.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, lengths in plan_patterns(counts, capacity):
        offset = 0
        for x in lengths:
            slots.append((x, used[x], used[x] + times, sequence - used[x], offset))
            used[x], offset = used[x] + times, offset + x
        sequence += times
    # A pattern uses up one of its lengths or is one best fit, so lengths bound the plan, not rows.
    plan = spark.createDataFrame(slots, "length long, first long, last long, shift long, offset long")
    plan = plan.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "last", "shift", "offset"))).alias("slots"))
    # Each lot gets its own part of the plan, so that the ids are dealt out once only.
    mine = F.filter("slots", lambda s: (s["first"] < F.col("before") + F.col("count")) & (F.col("before") < s["last"]))
    lots = lots.join(plan, "length").select("length", "lot", "before", mine.alias("slots"))

    rank = F.row_number().over(Window.partitionBy("length", "lot").orderBy("id", "piece")) - 1
    ranked = pieces.withColumn("lot", lot).withColumn("rank", rank).join(lots, ["length", "lot"]).withColumn(
        "rank", F.col("rank") + F.col("before"))
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("rank")) & (F.col("rank") < s["last"]))[0]
    return ranked.withColumn("slot", slot).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids",
        (F.col("rank") + F.col("slot.shift")).alias("sequence_id"), F.col("slot.offset").alias("offset"))


@F.pandas_udf(LongType())
def ids_checksum(ids: pd.Series) -> pd.Series:
    """CRC32 of token ids as little-endian 32-bit numbers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<u4").tobytes()))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens, by the tokenizer file in ``TOKENIZER_DIR``.

    ``ids_crc32`` stands for the ids of a piece.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return packed.select(
        "doc_id", "piece", "start", "length", ids_checksum("ids").alias("ids_crc32"), "sequence_id", "offset")
