"""Periodic runs: stretches of words that repeat at a fixed distance, four times over or more.

A run with period q covers at least three neighbouring points of a grid with spacing q at which
the word q further on is the same. All grids together have about n log n points (a harmonic
sum), and each is compared in one step. Where three such points meet, the ends of the run are
found by longest common extensions: only suffixes at positions of a difference cover are
sorted, any two positions reach a sampled pair after a few words, and a sparse table over the
common prefixes of neighbours in that order answers the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every difference modulo 31 is one between two of these residues.
COVER, MODULUS = (1, 5, 11, 24, 25, 27), 31
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words, and grid points, that are worked on together.
_GATHERED = 1 << 19


class CommonExtensions:
    """How many words are equal from any two positions on; the last word must occur only once."""

    def __init__(self, words: np.ndarray):
        # Past the end every position has a word of its own.
        self.words = np.concatenate([words, -1 - np.arange(MODULUS)]).astype(np.int32)
        residues, steps = np.array(COVER), np.arange(MODULUS)
        sampled = np.isin((steps[:, None] + steps) % MODULUS, residues)
        self.shift = (sampled[:, None] & sampled[None]).argmax(2)
        chains = [np.arange(r, len(words), MODULUS) for r in COVER if r < len(words)]
        at = np.concatenate([np.empty(0, np.int64), *chains])
        self.place = np.zeros(len(words), np.int64)
        self.place[at] = np.arange(len(at))
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, MODULUS)[at]
        follows = np.arange(1, len(at) + 2)
        follows[np.cumsum([*map(len, chains), 1]) - 1] = len(at)
        levels = self._sort(blocks, follows)
        self._compare(blocks, levels)

    def _sort(self, blocks: np.ndarray, follows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ranks the sampled suffixes; returns for each doubling the ranks of that many blocks and what follows them."""
        number = lambda keys: np.append(np.unique(keys, return_inverse=True)[1], -1)
        levels = [(number(blocks.astype(">i4").view(f"V{4 * MODULUS}").ravel()), follows)]
        while len(blocks) and levels[-1][0].max() < len(blocks) - 1:
            rank, follows = levels[-1]
            levels.append((number((rank[:-1] + 1) * (len(blocks) + 1) + rank[follows[:-1]] + 1), follows[follows]))
        self.rank = levels[-1][0]
        return levels

    def _compare(self, blocks: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Common prefixes of neighbours in the order, and their minimums over 2, 4, 8... of them."""
        order = np.argsort(self.rank[:-1])
        a, b, common = order[:-1], order[1:], np.zeros(max(0, len(order) - 1), np.int64)
        for k in reversed(range(len(levels))):
            rank, follows = levels[k]
            same = rank[a] == rank[b]
            common += same * (MODULUS << k)
            a, b = np.where(same, follows[a], a), np.where(same, follows[b], b)
        self.least = [common + (blocks[a] != blocks[b]).argmax(1)]
        while (half := 1 << len(self.least) - 1) * 2 <= len(common):
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Lengths for arrays of positions, with ``i`` and ``j`` different in each pair."""
        steps, found = self.shift[i % MODULUS, j % MODULUS], np.zeros(len(i), np.int64)
        going = np.flatnonzero(steps)
        for k in range(MODULUS):
            going = going[self.words[i[going] + k] == self.words[j[going] + k]]
            found[going] += 1
            going = going[steps[going] > k + 1]
        synchronised = np.flatnonzero(found == steps)
        ranks = [self.rank[self.place[x[synchronised] + steps[synchronised]]] for x in (i, j)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            mine = level == k
            found[synchronised[mine]] += np.minimum(self.least[k][low[mine]], self.least[k][high[mine] - (1 << k)])
        return found


def _line(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in a row, each closed by a number of its own, and where each starts (and the last ends)."""
    parts = [part for i, t in enumerate(texts) for part in (t + len(texts), [i])]
    return np.concatenate([np.empty(0, np.int64), *parts]), np.cumsum([0, *(len(t) + 1 for t in texts)])


def _grid_points(line: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Per period the grid points from which the word repeats three times; texts must be in falling order of length."""
    for q in range(1, int(sizes[0]) // LEAST_PERIODS + 1 if len(sizes) else 0):
        grid = line[:starts[np.searchsorted(-sizes, -LEAST_PERIODS * q, side="right")]:q]
        same = grid[1:] == grid[:-1]
        hits = np.flatnonzero(same[2:] & same[1:-1] & same[:-2])
        if len(hits):
            yield q, hits * q


def periodic_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Start, length and period of all runs of each text (numbers from 0 for words), by start, then period."""
    order = sorted((i for i, t in enumerate(texts) if len(t) >= LEAST_WORDS), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    line, starts = _line([texts[i] for i in order])
    hit = np.zeros(len(order) + 1, bool)
    for q, x in _grid_points(line, starts, sizes):
        text = np.searchsorted(starts, x, side="right") - 1
        hit[text[x + 3 * q < starts[text + 1]]] = True
    out = [np.empty((0, 3), np.int64)] * len(texts)
    if not hit.any():
        return out

    # Only texts with such points need extensions.
    order, sizes = [i for i, h in zip(order, hit) if h], sizes[hit[:-1]]
    line, starts = _line([texts[i] for i in order])
    forward, backward, last = CommonExtensions(line), CommonExtensions(np.append(line[-2::-1], len(line) * 2)), len(line) - 2
    found, waiting, size = [np.empty((0, 3), np.int64)], [], 0

    def extend() -> None:
        q, x = (np.concatenate(c) for c in zip(*((np.full(len(x), q), x) for q, x in waiting)))
        start = x + 1 - backward(last - x, last - x - q)
        length = x + q + forward(x, x + q) - start
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(np.unique(np.stack([start, length, q], axis=1)[long], axis=0))

    for q, x in _grid_points(line, starts, sizes):
        waiting.append((q, x))
        size += len(x)
        if size >= _GATHERED:
            extend()
            waiting, size = [], 0
    if waiting:
        extend()
    # Multiples of a period find the same stretch again; the smallest stays.
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    edges = np.searchsorted(runs[:, 0], starts)
    for i, start, a, b in zip(order, starts.tolist(), edges, edges[1:]):
        out[i] = runs[a:b] - [start, 0, 0]
    return out


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` for every row of ``docs``.

    Words are what stands between ASCII white space, numbered from 0. ``runs`` lists all
    stretches of at least six words that repeat with some period four times or more, each with
    its smallest period and as long as the period holds, by start, then period. ``collapsed`` is
    the text with one blank between words and only the first period of every run. NULL counts
    as empty. Repeated rows stay repeated; other columns are not read.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, size, begin = [], 0, at
                while at < batch.num_rows and size < _GATHERED:
                    texts.append((batch.column("text")[at].as_py() or b"").split())
                    size, at = size + len(texts[-1]), at + 1
                numbers = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
                runs = periodic_runs(np.split(numbers, np.cumsum([len(t) for t in texts])[:-1]))
                left = []
                for text, mine in zip(texts, runs):
                    again = np.zeros(len(text), bool)
                    for start, length, period in mine.tolist():
                        again[start + period:start + length] = True
                    left.append(b" ".join([w for w, a in zip(text, again) if not a] if len(mine) else text).decode())
                flat = np.concatenate(runs)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(begin, len(texts)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])),
                    pa.array(left, pa.string())], ["id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    found = rows.mapInArrow(search, f"id {rows.schema['id'].dataType.simpleString()}, "
                                    "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row of ``collapse_repeats`` the number of runs, the longest one and digests of all runs and of the text left."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.col2")).alias("start"), "longest.length",
        (-F.col("longest.col3")).alias("period"), F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        digest(listed).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
