"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer is compiled once per process from a model file: the normaliser (blanks become
the mark "▁", one is put in front), one path per piece from its characters to its id, and
one per byte for characters that no piece covers. A text composed with it is a lattice, and
the encoding is its shortest path in the tropical semiring: costs add along a path and the
smallest total wins.

In a unigram model a piece costs its negated score. A merge model has no costs but an order of
merges: a piece may follow another only if merging their joined text gives just these two.
Only the encoding that the merges give passes this test at every step, so one path is left.

Where pieces hold the mark only at their start, every shortest path passes through the
places where a word begins. The lattice is therefore solved word by word, each distinct word once.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
MARK = "▁"
_RESULT = "ids array<int>, n_tokens long, n_byte_tokens long, round_trip boolean"


class PieceTransducer:
    """Encoder and decoder for a unigram or merge model with byte fallback and no normaliser of its own."""

    def __init__(self, path: str, most: int = 1_000_000):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, kind, kinds = model.normalizer_spec, model.trainer_spec, model.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces or kind.treat_whitespace_as_suffix:
            raise ValueError(f"the model changes texts before it encodes them: {path}")
        if kind.model_type not in (kind.UNIGRAM, kind.BPE) or not kind.byte_fallback:
            raise ValueError(f"neither a unigram nor a merge model with byte fallback: {path}")
        self.merges = kind.model_type == kind.BPE
        self.pieces = [p.piece for p in model.pieces]
        self.spelled = [p.replace(MARK, " ").encode() for p in self.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        self.scores = {p.piece: p.score for p in model.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        self.trie = {}
        for i, p in enumerate(self.pieces):
            if p in self.scores:
                state = self.trie
                for char in p:
                    state = state.setdefault(char, {})
                state[""] = 0.0 if self.merges else -self.scores[p], p, i.to_bytes(4, "little")
        self.fallback = 0.0 if self.merges else 10 - min(self.scores.values())
        self.prefix, self.split = rules.add_dummy_prefix, not any(MARK in p.lstrip(MARK) for p in self.scores)
        self.known, self.pairs, self.n_pairs, self.most = {}, {}, 0, most

    def normalise(self, text: str) -> str:
        return ((" " if self.prefix and text else "") + text).replace(" ", MARK)

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges: that of the highest score first, the leftmost of equal ones."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = max((scores.get(a + b, -math.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == -math.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether a merge model can have ``piece`` right after ``before`` (nothing at the start of a word)."""
        if self.n_pairs >= self.most:
            self.pairs.clear()
            self.n_pairs = 0
        self.n_pairs += 1
        found = self.merged(before + piece) == [p for p in (before, piece) if p]
        self.pairs.setdefault(before, {})[piece] = found
        return found

    def shortest_path(self, word: str) -> bytes:
        """Ids on the cheapest path through the lattice of ``word``, as little-endian bytes."""
        n, trie, fallback, merges = len(word), self.trie, self.fallback, self.merges
        costs, steps = [0.0] + [math.inf] * n, [(0, "", b"")] + [None] * n
        for i in range(n):
            if steps[i] is None:
                continue
            state, base, before = trie, costs[i], steps[i][1]
            followers = self.pairs.get(before, {}) if merges else {}
            for end in range(i + 1, n + 1):
                state = state.get(word[end - 1])
                if state is None:
                    break
                if "" in state:
                    cost, piece, ids = state[""]
                    if base + cost < costs[end]:
                        allowed = not merges or followers.get(piece)
                        if allowed or allowed is None and self.may_follow(before, piece):
                            costs[end], steps[end] = base + cost, (i, piece, ids)
            char = word[i]
            if char not in self.scores and base + fallback < costs[i + 1] and (not merges or self.may_follow(before, char)):
                costs[i + 1] = base + fallback
                steps[i + 1] = i, char, b"".join(self.bytes[b].to_bytes(4, "little") for b in char.encode())
        out = []
        while n:
            n, _, ids = steps[n]
            out.append(ids)
        return b"".join(reversed(out))

    def encode(self, text: str) -> np.ndarray:
        text = self.normalise(text)
        words = _WORD.findall(text) if self.split else [text]
        found = []
        for word in words:
            ids = self.known.get(word)
            if ids is None:
                if len(self.known) >= self.most:
                    self.known.clear()
                ids = self.known[word] = self.shortest_path(word)
            found.append(ids)
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        parts = list(map(self.spelled.__getitem__, ids.tolist()))
        return b"".join(parts).decode("utf-8", "replace")[1 if self.prefix and parts else 0:]


@cache
def transducer(path: str) -> PieceTransducer:
    """One transducer per process, so that tasks share the words already solved."""
    return PieceTransducer(path)


_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids``, ``n_tokens``, ``n_byte_tokens`` and ``round_trip`` for every row of ``docs``.

    ``round_trip`` tells whether decoding gives the text back; it fails only for texts that
    hold the mark "▁" themselves, which decodes to a blank. NULL counts as empty and has no
    ids. Other columns are not read. ``model`` is a file that every executor can read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(model)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            ids = [machine.encode(t) for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            low = machine.bytes[0] if machine.bytes else 0
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, "<i4")])),
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([int(((x >= low) & (x < low + 256)).sum()) for x in ids], pa.int64()),
                pa.array([machine.decode(x) == t for x, t in zip(ids, texts)], pa.bool_()),
            ], ["id", "ids", "n_tokens", "n_byte_tokens", "round_trip"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, {_RESULT}").withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, by the model file in ``TOKENIZER_DIR``."""
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
