"""Alignment of two tokenizers over a corpus: which tokens of one end where tokens of the other do.

Rows are first brought together by their full text, so that each distinct text is tokenised
and aligned once and counts for as many rows as hold it. The steps are separate, so that a
caller can reduce the groups of a text (to a digest, say) before anything is stored:

``align_texts`` gives one row per distinct text, ``score_links`` adds what takes the whole
corpus to know, and ``join_documents`` brings the measures back to the rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.bytepairs import byte_pairs
from deedflow.sources.workspace import store

VOCABULARY = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: Characters of text that are aligned in one go.
_GATHERED = 400_000


class Aligner:
    """Both tokenizers, the bytes their ids stand for, and the text of every id for the groups."""

    def __init__(self, vocabulary: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.first, self.second = byte_pairs(vocabulary), SentencePieceProcessor(model_file=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.pieces = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(names)]
        self.lengths = [np.array(list(map(len, spelled)), np.int64) for spelled in (self.first.spelled, self.pieces)]
        # An id within a group is followed by a comma, the last of its side by "|" or ";".
        self.written = [f"{i}{mark}" for size, last in ((len(self.first.spelled), "|"), (len(names), ";"))
                        for i in range(size) for mark in (",", last)]

    def align(self, texts: list[str | None]) -> tuple[list[int], list[int], list[int], list[str], np.ndarray]:
        """Per text the tokens of either side, the groups and how they read; then all links in order.

        A link is ``first id * number of pieces + second id``.
        """
        texts = [" " + t if t else "" for t in texts]
        second = self.second.encode([t[1:] for t in texts], num_threads=1)
        whole = [b"".join(map(self.pieces.__getitem__, ids)) == t.encode() for t, ids in zip(texts, second)]
        first = [self.first.encode(t) if same else [] for t, same in zip(texts, whole)]
        second = [ids if same else [] for ids, same in zip(second, whole)]
        sizes = [np.fromiter(map(len, ids), np.int64, len(texts)) for ids in (first, second)]
        a, b = (np.fromiter((i for ids in side for i in ids), np.int64, int(n.sum())) for side, n in zip((first, second), sizes))
        # Both sides spell the same bytes, so their ends can be compared over all texts at once.
        ends_a, ends_b = self.lengths[0][a].cumsum(), self.lengths[1][b].cumsum()
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[last_a], closes_b[last_b] = 1, 1
        group_a, group_b = closes_a.cumsum() - closes_a, closes_b.cumsum() - closes_b
        signs = np.empty(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = 2 * a + closes_a
        signs[np.arange(len(b)) + (last_a + 1)[group_b]] = 2 * (b + len(self.first.spelled)) + closes_b
        signs, edges = signs.tolist(), np.concatenate([[0], (sizes[0] + sizes[1]).cumsum()]).tolist()
        written = ["".join(map(self.written.__getitem__, signs[i:j]))[:-1] for i, j in zip(edges, edges[1:])]
        groups = np.diff(np.concatenate([[0], closes_a.cumsum()])[np.concatenate([[0], sizes[0].cumsum()])])
        return sizes[0].tolist(), sizes[1].tolist(), groups.tolist(), written, a[last_a] * len(self.pieces) + b[last_b]


@cache
def _aligner(vocabulary: str, pieces: str) -> Aligner:
    return Aligner(vocabulary, pieces)


def _key(text: Column) -> Column:
    return F.unhex(F.sha2(F.encode(text, "UTF-8"), 256))


def align_texts(docs: DataFrame, vocabulary: str, pieces: str, text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``text_key``, ``copies``, ``n_a``, ``n_b``, ``n_groups``, ``groups``, ``links``.

    Every text is encoded with a blank in front: by the byte-level BPE file ``vocabulary`` (a)
    and by the SentencePiece file ``pieces`` (b, which puts the blank there itself). Where
    tokens of both end at the same byte, a group ends: ``groups`` reads ``a1,a2|b1;a3|b2,b3``
    in ids. ``links`` numbers the pairs of tokens that end together. NULL and empty texts, and
    texts whose bytes the pieces do not give back, have no tokens. Both files must be
    readable by every executor.
    """
    rows = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    distinct = rows.groupBy("text").agg(F.count(F.lit(1)).alias("copies"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _aligner(vocabulary, pieces)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            at = 0
            while at < len(texts):
                to, size = at, 0
                while to < len(texts) and size < _GATHERED:
                    size, to = size + len(texts[to]), to + 1
                n_a, n_b, n_groups, groups, links = both.align(texts[at:to])
                edges = pa.array(np.concatenate([[0], np.cumsum(n_groups)]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(c).slice(at, to - at) for c in ("text_key", "copies")),
                    *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(edges, pa.array(links, pa.int64()))],
                    ["text_key", "copies", "n_a", "n_b", "n_groups", "groups", "links"])
                at = to

    return distinct.select(_key(F.col("text")).alias("text_key"), "copies", "text").mapInArrow(
        align, "text_key binary, copies long, n_a long, n_b long, n_groups long, groups string, links array<long>")


def score_links(aligned: DataFrame, pieces: str) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A pair of ids counts as often as it is linked in all rows. ``count_sum`` adds up the counts
    of a text's links; ``n_best`` tells how many of them are the most frequent partner of
    their piece, ties included.

    Of two tokens that end together, one's bytes end with the other's. So there are at most as
    many pairs as the vocabularies have bytes (twice, for pieces that are single bytes),
    whatever the size of the corpus, and every task can hold all their counts.
    """
    aligned = store(aligned, "aligned-texts")
    pairs = aligned.select("copies", F.explode("links").alias("link")).groupBy("link").agg(F.sum("copies").alias("n")).toPandas()
    pairs = pairs.sort_values("link", ignore_index=True)
    from sentencepiece import SentencePieceProcessor

    piece = pairs["link"] % SentencePieceProcessor(model_file=pieces).get_piece_size()
    best = pairs["n"] == pairs.groupby(piece)["n"].transform("max")
    known = aligned.sparkSession.sparkContext.broadcast(
        (pairs["link"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64), best.to_numpy(np.int64)))

    @F.pandas_udf("n_best long, count_sum long")
    def score(links: pd.Series) -> pd.DataFrame:
        keys, counts, tops = known.value
        edges = np.concatenate([[0], links.map(len).to_numpy(np.int64).cumsum()]).astype(np.int64)
        at = np.searchsorted(keys, np.concatenate([np.empty(0, np.int64), *links]))
        total = lambda x: np.diff(np.concatenate([[0], x[at].cumsum()])[edges]) if len(keys) else np.zeros(len(links), np.int64)
        return pd.DataFrame({"n_best": total(tops), "count_sum": total(counts)})

    others = [c for c in aligned.columns if c != "links"]
    return aligned.select(*others, F.size("links").cast("long").alias("n_links"), score("links").alias("s")).select(
        *others, "n_links", "s.n_best", "s.count_sum")


def join_documents(docs: DataFrame, measured: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` of every row of ``docs`` with the measures of its text; repeated rows stay repeated."""
    rows = docs.select(F.col(id_col).alias("_id"), _key(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text_key"))
    return rows.join(measured.drop("copies"), "text_key").drop("text_key").withColumnRenamed("_id", id_col)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers of ``TOKENIZER_DIR`` cut all documents, with a digest of the groups of each."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = os.environ["TOKENIZER_DIR"]
    vocabulary, pieces = os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.encode("groups", "UTF-8"), 256))
    aligned = align_texts(docs, vocabulary, pieces).withColumn("groups_sha256", digest).drop("groups")
    return join_documents(docs, score_links(aligned, pieces)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
