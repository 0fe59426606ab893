"""Removal of passages that repeat across documents, judged on bytes.

A byte goes when it lies in a string of ``threshold`` bytes that also starts in a
document with a smaller id. The suffixes of all documents are ordered by radix passes
that stop at the threshold depth, most significant digit first; suffixes that are still
equal there are exactly the repeated strings:

1. **First digit.** Every window of ``threshold`` bytes is filed under its least hashed
   ``DIGIT``-byte string. Equal windows choose the same one, and neighbouring windows
   mostly share it, so one entry stands for a dozen suffixes.
2. **Whole run.** Entries of a first digit are told apart by the full text that their
   windows cover. If a smaller document holds the same text, all its windows repeat; if a
   first digit occurs with one text only, none does.
3. **Full depth.** Only what those passes leave open is compared window by window.

A pass sends each distinct key once per block of documents with the smallest id that has
it, so a passage found in a third of all rows costs one entry per block, not per row.
Digits and texts travel as hashes of 64 bits each: two different runs would have to agree in
both to be taken for equal, and two different windows in all 64 bits of theirs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.sources.workspace import store

THRESHOLD = 50
DIGIT = 24
#: Bytes of text whose intermediate hashes are held at a time.
STRETCH = 1 << 17
RESULTS = ("kept", "n_bytes", "n_removed", "n_spans")
_ODD = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: int = THRESHOLD,
    whole_characters: bool = False,
    block_bytes: int = 4 << 20,
    bucket_bytes: int = 256 << 20,
) -> DataFrame:
    """The rows of ``docs`` with ``text_col`` replaced by what is left of it.

    Result columns: ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal
    removed runs). An input column with one of these names gives way to the result; all
    others are carried along. NULL text counts as empty. Rows with equal ids never remove
    anything from each other, and a NULL id counts as the largest. An empty table gives an
    empty result. ``whole_characters`` keeps every UTF-8 character that is only partly covered.

    ``block_bytes`` of text are worked on at a time, which bounds a task's memory whatever
    the length of a document; ``bucket_bytes`` of text feed one task that compares digits.
    """
    spark = docs.sparkSession
    taken = {text_col.lower(), *RESULTS}
    carried = [f for f in docs.schema if f.name.lower() not in taken]
    plain = docs.select(*(F.col(f"`{f.name}`") for f in carried),
                        F.col(f"`{text_col}`").cast("string").alias("text"))
    blocks = store(plain.mapInArrow(_blocks_of(block_bytes), "block string, bytes long, body binary"), "blocks")
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // bucket_bytes))
    rule = _Rule(id_col, threshold, buckets)

    first = _compare(blocks.mapInArrow(rule.send_runs, _MESSAGE), 1)
    first = store(first, "runs")
    deep = _compare(_with_replies(blocks, first).applyInArrow(
        lambda own, replies: rule.send_windows(own, replies), _MESSAGE), 2)
    schema = T.StructType([
        *carried, T.StructField("kept", T.BinaryType()),
        *(T.StructField(c, T.LongType()) for c in RESULTS[1:]),
    ])
    return _with_replies(blocks, first.unionByName(deep)).applyInArrow(
        lambda own, replies: rule.cut(own, replies, whole_characters), schema)


_MESSAGE = "block string, section int, bucket int, body binary"


def _with_replies(blocks: DataFrame, replies: DataFrame):
    return blocks.groupBy("block").cogroup(replies.groupBy("block"))


def _compare(messages: DataFrame, step: int) -> DataFrame:
    """Each message's entries marked 0 (nothing to remove), 1 (a smaller id has the same key) or
    2 (the first digit occurs with several texts)."""

    def mark(table: pa.Table) -> pa.Table:
        bodies = [_unpack(x.as_py()) for x in table["body"]]
        keys, texts, ids = np.concatenate(bodies, axis=1)
        ids = ids.view(np.int64)
        order = np.lexsort((ids, texts, keys))
        keys, texts, ids = keys[order], texts[order], ids[order]
        starts = _starts(keys, texts)
        least = np.repeat(ids[starts], np.diff(starts, append=len(keys)))
        groups = _starts(keys)
        several = np.diff(np.searchsorted(starts, groups), append=len(starts)) > 1
        mixed = np.repeat(several, np.diff(groups, append=len(keys)))
        state = np.empty(len(keys), np.uint8)
        state[order] = np.where(ids > least, 1, np.where(mixed, 2, 0))
        parts = np.split(state, np.cumsum([len(b[0]) for b in bodies])[:-1])
        return pa.table({
            "block": table["block"], "section": table["section"], "bucket": table["bucket"],
            "step": pa.array([step] * len(parts), pa.int32()),
            "body": pa.array([zstandard.compress(x.tobytes()) for x in parts], pa.binary()),
        })

    return messages.groupBy("bucket").applyInArrow(
        mark, "block string, section int, bucket int, step int, body binary")


def _blocks_of(block_bytes: int):
    """Packs rows into compressed blocks of about ``block_bytes`` of text."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def block():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for r in rows:
                    out.write_batch(r)
            return pa.RecordBatch.from_pydict({
                "block": [uuid.uuid4().hex], "bytes": pa.array([size], pa.int64()),
                "body": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        for batch in batches:
            lengths = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
            start = 0
            for i, n in enumerate(lengths.tolist()):
                size += n
                if size >= block_bytes:
                    rows.append(batch.slice(start, i + 1 - start))
                    yield block()
                    rows, size, start = [], 0, i + 1
            if start < batch.num_rows:
                rows.append(batch.slice(start))
        if rows:
            yield block()

    return pack


class _Rule:
    """What tasks need to know to read blocks and compare windows."""

    def __init__(self, id_col: str, threshold: int, buckets: int, section: int = 4 << 20):
        self.id_col, self.threshold, self.buckets, self.section = id_col, threshold, buckets, section
        self.digit = min(DIGIT, threshold)

    def read(self, body: bytes):
        """The rows of a block, their bytes end to end, where each text ends, and the ids."""
        table = pa.ipc.open_stream(body).read_all().combine_chunks()
        text = pa.concat_arrays(table["text"].chunks).fill_null("").cast(pa.large_binary())
        ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
        ids = table[self.id_col].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        data = np.frombuffer(b"".join(text.to_pylist()), np.uint8)
        return table, data, ends, ids

    def sections(self, data: np.ndarray, ends: np.ndarray, ids: np.ndarray):
        """Runs of windows that share a first digit, for a bounded stretch of the block at a time."""
        reach = self.threshold
        for at in range(0, len(data) - reach + 1, self.section):
            text = data[at:at + self.section + reach - 1]
            windows, digits = gram_hashes(text, reach), gram_hashes(text, self.digit)
            chosen = np.empty(len(windows), np.int32)
            for a in range(0, len(windows), STRETCH):
                starts = np.arange(at + a, at + min(a + STRETCH, len(windows)))
                inside = starts + reach <= ends[np.searchsorted(ends, starts, side="right")]
                least = _leftmost_least(digits[a:a + len(starts) + reach - self.digit], reach - self.digit + 1)
                chosen[a:a + STRETCH] = np.where(inside, a + least, -1)
            first = _starts(chosen)
            last = np.append(first[1:], len(chosen)) - 1
            real = chosen[first] >= 0
            first, last = first[real], last[real]
            doc = np.searchsorted(ends, at + first, side="right")
            yield _Runs(at, windows, first, last, digits[chosen[first]], ids[doc], self.buckets)

    def send_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch.column("block").to_pylist(), batch.column("body")):
                _, data, ends, ids = self.read(body.as_py())
                for k, runs in enumerate(self.sections(data, ends, ids)):
                    yield from runs.entries().messages(block, k).to_batches()

    def send_windows(self, own: pa.Table, replies: pa.Table) -> pa.Table:
        answers, sent = _answers(replies), []
        for block, body in zip(own["block"].to_pylist(), own["body"]):
            _, data, ends, ids = self.read(body.as_py())
            for k, runs in enumerate(self.sections(data, ends, ids)):
                open_runs = runs.states(answers, k) == 2
                if open_runs.any():
                    sent.append(runs.open_windows(open_runs)[1].messages(block, k))
        return pa.concat_tables(sent) if sent else _no_messages()

    def cut(self, own: pa.Table, replies: pa.Table, whole_characters: bool) -> pa.Table:
        answers, out = _answers(replies), []
        for body in own["body"]:
            table, data, ends, ids = self.read(body.as_py())
            edges = np.zeros(len(data) + 1, np.int32)
            for k, runs in enumerate(self.sections(data, ends, ids)):
                states = runs.states(answers, k)
                gone = states == 1
                np.add.at(edges, runs.at + runs.first[gone], 1)
                np.add.at(edges, runs.at + runs.last[gone] + self.threshold, -1)
                if (states == 2).any():
                    places, entries = runs.open_windows(states == 2)
                    places = places[entries.answer(answers, 2, k) == 1]
                    np.add.at(edges, places, 1)
                    np.add.at(edges, places + self.threshold, -1)
            covered = np.cumsum(edges[:-1]) > 0
            if whole_characters and len(data):
                heads = np.flatnonzero((data & 0xC0) != 0x80)
                covered = np.repeat(np.logical_and.reduceat(covered, heads), np.diff(heads, append=len(data)))
            kept, removed, spans, begin = [], [], [], 0
            for end in ends.tolist():
                mask = covered[begin:end]
                kept.append(data[begin:end][~mask].tobytes())
                removed.append(int(mask.sum()))
                spans.append(int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum()))
                begin = end
            columns = {name: table[name] for name in table.column_names if name != "text"}
            out.append(pa.table(columns | {
                "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(np.diff(ends, prepend=0), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())}))
        return pa.concat_tables(out)


class _Runs:
    """Stretches of neighbouring windows with one first digit: window hashes, bounds, digit and id."""

    def __init__(self, at, windows, first, last, digits, ids, buckets):
        self.at, self.windows, self.first, self.last = at, windows, first, last
        self.digits, self.ids, self.buckets = digits, ids, buckets

    def entries(self) -> _Entries:
        text = _mix(self.windows[self.first] * np.uint64(_ODD[0]) + self.windows[self.last] * np.uint64(_ODD[1])
                    + (self.last - self.first).astype(np.uint64))
        return _Entries((self.digits >> np.uint64(32)) % np.uint64(self.buckets), self.digits, text, self.ids)

    def states(self, answers: dict, section: int) -> np.ndarray:
        return self.entries().answer(answers, 1, section)

    def open_windows(self, chosen: np.ndarray) -> tuple[np.ndarray, _Entries]:
        """Places in the block and entries of every single window of the chosen runs."""
        first, count = self.first[chosen], (self.last - self.first + 1)[chosen]
        places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        keys = self.windows[places]
        spread = _mix(keys * np.uint64(_ODD[2]) + np.repeat(self.digits[chosen], count))
        return self.at + places, _Entries(spread % np.uint64(self.buckets), keys, np.zeros_like(keys), np.repeat(self.ids[chosen], count))


class _Entries:
    """Keys and texts (0 for single windows) with ids, dealt to buckets; each distinct pair is sent
    once, with its smallest id."""

    def __init__(self, buckets: np.ndarray, keys: np.ndarray, texts: np.ndarray, ids: np.ndarray):
        self.order = np.lexsort((ids, texts, keys, buckets))
        self.buckets, self.keys, self.texts, self.ids = (x[self.order] for x in (buckets, keys, texts, ids))
        self.distinct = _starts(self.buckets, self.keys, self.texts)
        self.group = np.repeat(np.arange(len(self.distinct)), np.diff(self.distinct, append=len(keys)))

    def _by_bucket(self) -> Iterator[tuple[int, slice]]:
        buckets = self.buckets[self.distinct]
        starts = _starts(buckets)
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(buckets)]):
            yield int(buckets[a]), slice(a, b)

    def messages(self, block: str, section: int) -> pa.Table:
        keys, texts, ids = (x[self.distinct] for x in (self.keys, self.texts, self.ids))
        sent = [(bucket, _pack(keys[s], texts[s], ids[s])) for bucket, s in self._by_bucket()]
        return pa.table({
            "block": [block] * len(sent), "section": pa.array([section] * len(sent), pa.int32()),
            "bucket": pa.array([b for b, _ in sent], pa.int32()), "body": pa.array([x for _, x in sent], pa.binary()),
        }) if sent else _no_messages()

    def answer(self, answers: dict, step: int, section: int) -> np.ndarray:
        """The state of each key in the order given; 1 also where this block has a smaller id."""
        state = np.zeros(len(self.distinct), np.uint8)
        for bucket, s in self._by_bucket():
            state[s] = np.frombuffer(zstandard.decompress(answers[step, section, bucket]), np.uint8)
        out = np.empty(len(self.keys), np.uint8)
        out[self.order] = np.where(self.ids > self.ids[self.distinct][self.group], 1, state[self.group])
        return out


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` bytes, built from hashes of runs half as long."""
    out = np.empty(max(len(data) - size + 1, 0), np.uint64)
    for a in range(0, len(out), STRETCH):
        out[a:a + STRETCH] = _stretch_hashes(data[a:a + STRETCH + size - 1], size)
    return out


def _stretch_hashes(data: np.ndarray, size: int) -> np.ndarray:
    count = len(data) - size + 1
    table = _mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_ODD[0]))
    hashes, span = table[data], 1
    while span * 2 <= size:
        hashes = _mix(hashes[:-span] * np.uint64(_ODD[1]) + hashes[span:])
        span *= 2
    return _mix(hashes[:count] * np.uint64(_ODD[2]) + hashes[size - span:][:count])


def _mix(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(29)
    x *= np.uint64(_ODD[1])
    x ^= x >> np.uint64(32)
    return x


def _leftmost_least(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of the smallest one, the leftmost of ties."""
    best, place, span = values, np.arange(len(values), dtype=np.int32), 1
    while span < width:
        step = min(span, width - span)
        right = best[step:] < best[:-step]
        place = np.where(right, place[step:], place[:-step])
        best = np.minimum(best[step:], best[:-step])
        span += step
    return place


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of neighbours starts that are equal in all columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return np.flatnonzero(new)


def _pack(keys: np.ndarray, texts: np.ndarray, ids: np.ndarray) -> bytes:
    """Three columns of 64-bit values, byte planes apart, so that equal high bytes compress away."""
    together = np.concatenate([keys, texts, ids.view(np.uint64)])
    return zstandard.compress(together.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(body: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).reshape(3, -1)


def _answers(replies: pa.Table) -> dict[tuple[int, int, int], bytes]:
    places = zip(*(replies[c].to_pylist() for c in ("step", "section", "bucket")))
    return dict(zip(places, replies["body"].to_pylist()))


def _no_messages() -> pa.Table:
    return pa.schema([("block", pa.string()), ("section", pa.int32()), ("bucket", pa.int32()),
                      ("body", pa.binary())]).empty_table()


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """What stays of each document once passages of 50 bytes known from smaller ids are gone."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
