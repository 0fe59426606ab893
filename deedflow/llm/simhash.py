"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two 64-bit fingerprints that differ in at most two bits agree in at least six of their
eight bytes. An inverted index on byte positions finds such pairs by count filtering: the
tally of shared positional bytes must reach six. A list per single byte would hold a
256th of all fingerprints, so the index is keyed by six positional bytes at once, which is
where six such lists meet: a pair shares a key exactly when its tally reaches the minimum.
The members of one key differ in two bytes only, so there are at most 65,536 of them
whatever the size of the corpus, and they are verified bit by bit within their task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.components import connected_components
from deedflow.sources.workspace import store

SHINGLE_WORDS = 3
MAX_BITS = 2


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for NULL or a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set if it is set
    in over half of the shingles' XXH64 hashes, repeats included.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined, size = b" ".join(tokens), min(words, len(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = map(slice, starts[:len(tokens) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 255):
        bits = np.unpackbits(hashes[i:i + 255].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (column ``fp``, distinct) within ``max_bits``.

    Within a key only as many links are returned as hold its groups together.
    """
    hidden = [sum(255 << 8 * i for i in pair) for pair in combinations(range(8), max_bits)]
    masks = [~m if ~m >= -(1 << 63) else ~m + (1 << 64) for m in hidden]
    index = fingerprints.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))))
    keys = index.groupBy("pos", "col").agg(F.collect_set("fp").alias("members")).filter(F.size("members") > 1)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_hold_together(np.sort(np.asarray(m, np.int64)), max_bits) for m in batch["members"]]
            if found:
                yield pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return keys.select("members").mapInPandas(verify, "a long, b long").distinct()


def _hold_together(members: np.ndarray, max_bits: int) -> np.ndarray:
    """Links from members to the first member of their group, groups linked within ``max_bits``."""
    near = [np.empty((2, 0), np.int64)]
    step = max(1, (1 << 22) // len(members))
    for i in range(0, len(members), step):
        apart = np.bitwise_count((members[i:i + step, None] ^ members[None, :]).view(np.uint64))
        a, b = np.nonzero(apart <= max_bits)
        near.append(np.stack([a + i, b])[:, a + i > b])
    a, b = np.concatenate(near, axis=1)
    label = np.arange(len(members))
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            break
        label = low
    moved = label != np.arange(len(members))
    return np.stack([members[moved], members[label[moved]]], axis=1)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` are linked, and
    ``component_id`` is the smallest id reachable over links. Texts without words have
    fingerprint zero and are linked like any others. Repeated rows stay repeated; other
    columns are not read. Equal fingerprints are gathered first, so copies cost no pairs.
    """
    hashed = F.pandas_udf(lambda s: s.map(lambda t: fingerprint(t, words)).astype("int64"), "long")
    rows = docs.select(F.col(id_col).alias("id"), hashed(F.col(text_col).cast("string")).alias("fp"))
    rows = store(rows, "fingerprints")
    classes = rows.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(classes.select("fp"), max_bits))
    placed = classes.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    ids = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    members = placed.join(ids, "root").select("fp", "component_id")
    return rows.join(members, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles and two differing bits."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
