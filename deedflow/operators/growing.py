"""Bagged trees for every quarter, each trained on all quarters before it and all grown in the same passes.

Rows are stored once with a code for each column's value. How a quarter's trees see a code follows from
the rows before that quarter: which interval of its numbers it lies in, and which mean price its area or
project had by then. A level of all trees takes one pass, however many quarters there are. The trees are
those of Spark's learner: variance impurity, all features, and up to 32 intervals per number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.forest import interval_limits
from deedflow.operators.sampling import bootstrap_weight

#: Rows of each quarter from which intervals are chosen; all rows are fitted.
INTERVAL_ROWS = 2_000
_LAST = np.iinfo(np.int32).max
_BLOCKS = "quarter binary, codes binary, draws binary, label binary, market binary"


@dataclass
class View:
    """How trees see the codes: for each column the place of each code in a row of sums.

    Places from ``starts[c]`` on belong to column c. They are intervals in ascending order, or single values,
    which are tried in the order of ``tried[c]``.
    """

    places: list[np.ndarray]
    starts: np.ndarray
    tried: list[np.ndarray | None]

    def of(self, codes: np.ndarray) -> np.ndarray:
        return np.stack([places[column] for places, column in zip(self.places, codes)])


class Tree:
    """The tree of a quarter and bootstrap member; rows with ``low`` < place <= ``high`` go to the right child, 2i + 2."""

    def __init__(self, quarter: int, member: int, view: int, depth: int):
        size = 2 ** (depth + 1) - 1
        self.quarter, self.member, self.view, self.depth = quarter, member, view, depth
        self.column, self.value, self.open = np.zeros(size, np.intp), np.zeros(size), np.zeros(size, bool)
        self.low, self.high = np.full(size, _LAST, np.int32), np.full(size, _LAST, np.int32)
        self.open[0] = True

    def nodes(self, places: np.ndarray, depth: int) -> np.ndarray:
        """The node at ``depth`` of each row; ``places`` has a line per column."""
        n = places.shape[1]
        node, rows, flat = np.zeros(n, np.intp), np.arange(n), places.ravel()
        for _ in range(depth):
            place = flat[self.column[node] * n + rows]
            node = 2 * node + 1 + ((place > self.low[node]) & (place <= self.high[node]))
        return node

    def split(self, level: int, sums: np.ndarray, view: View) -> None:
        """Split each open node of ``level`` where the variance falls most."""
        nodes = 2 ** level - 1 + np.flatnonzero(self.open[2 ** level - 1:2 ** (level + 1) - 1])
        weight, label = sums.reshape(2, len(nodes), -1)
        n, s = (x[:, :view.starts[1]].sum(axis=1) for x in (weight, label))
        self.value[nodes] = np.divide(s, n, out=np.zeros(len(nodes)), where=n > 0)
        best, each = np.zeros(len(nodes)), np.arange(len(nodes))
        for column, order in enumerate(view.tried):
            start, end = view.starts[column:column + 2]
            if order is None:
                left_n, left_s = (np.cumsum(x[:, start:end], axis=1)[:, :-1] for x in (weight, label))
            else:
                left_n, left_s = (whole[:, None] - x[:, start + order] for x, whole in ((weight, n), (label, s)))
            if not left_n.shape[1]:
                continue
            right_n, right_s = n[:, None] - left_n, s[:, None] - left_s
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = left_s ** 2 / left_n + right_s ** 2 / right_n - (s ** 2 / n)[:, None]
                # Sums in another order differ in their last digits, which must not decide.
                noise = 1e-12 * np.abs(s ** 2 / n)
            gain[(left_n < 0.5) | (right_n < 0.5)] = 0
            at = gain.argmax(axis=1) if order is None else (
                gain >= (gain.max(axis=1) * (1 - 1e-9) - noise)[:, None]).argmax(axis=1)
            better = np.flatnonzero(gain[each, at] > best * (1 + 1e-9) + noise)
            at, found = at[better], nodes[better]
            best[better], self.column[found] = gain[better, at], column
            self.low[found] = start + at if order is None else start + order[at] - 1
            self.high[found] = _LAST if order is None else start + order[at]
            self.value[2 * found + 1] = left_s[better, at] / left_n[better, at]
            self.value[2 * found + 2] = right_s[better, at] / right_n[better, at]
        found = nodes[best > 0]
        self.open[2 * found + 1] = self.open[2 * found + 2] = level + 1 < self.depth


@dataclass
class Block:
    """Some thousands of rows in the order of their quarters; ``codes`` has a line per column, ``draws`` one per member."""

    quarter: np.ndarray
    codes: np.ndarray
    draws: np.ndarray
    label: np.ndarray
    market: np.ndarray


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in batch.to_pylist():
            quarter = np.frombuffer(row["quarter"], np.int32)
            yield Block(quarter, np.frombuffer(row["codes"], np.int32).reshape(-1, len(quarter)),
                        np.frombuffer(row["draws"], np.int8).reshape(-1, len(quarter)),
                        np.frombuffer(row["label"]), np.frombuffer(row["market"]))


class GrowingTrees:
    """Labelled rows of numbered quarters, cached in short form, and the trees of every quarter but the first.

    ``rows`` has ``quarter`` (from 0, none left out), ``label``, ``transaction_id`` and the columns named:
    ``numbers``, ``market`` (a number, or NULL where the mean label stands in), ``encoded`` (replaced by the value's
    mean label) and ``single`` (each value is a feature of its own).
    """

    def __init__(self, rows: DataFrame, numbers: list[str], market: str, encoded: list[str], single: list[str],
                 members: int = 5, depth: int = 6, seed: int = 42):
        self.spark, self.depth = rows.sparkSession, depth
        measured, named = [*numbers, market], [*encoded, *single]
        draws = F.array(*[bootstrap_weight(i, seed=seed).cast("tinyint") for i in range(members)])
        rows = rows.select("quarter", "transaction_id", F.col("label").cast("double").alias("label"), draws.alias("draws"),
                           *[F.col(c).cast("double").alias(c) for c in measured], *named)
        self.totals = np.array([tuple(r) for r in rows.groupBy("quarter").agg(
            F.sum("label"), F.count(F.lit(1))).orderBy("quarter").collect()], float).reshape(-1, 3)[:, 1:]
        self.trees: list[Tree] = []
        quarters = len(self.totals)
        if quarters < 2:
            return
        #: For each quarter the number of rows before it and their mean label.
        self.before = np.concatenate([[0], np.cumsum(self.totals[:-1, 1])])
        self.mean = np.concatenate([[0], np.cumsum(self.totals[:-1, 0]) / self.before[1:]])

        # As many sums as there are distinct values and quarters, which is what the tasks look their rows up in.
        values, sums = {}, {}
        for c in named:
            found = rows.where(F.col(c).isNotNull()).groupBy(c, "quarter").agg(F.sum("label"), F.count(F.lit(1))).collect()
            values[c] = sorted({r[0] for r in found})
            place = {v: i for i, v in enumerate(values[c])}
            sums[c] = np.zeros((2, len(place), quarters + 1))
            for value, quarter, *both in found:
                sums[c][:, place[value], quarter + 1] = both
            sums[c] = np.cumsum(sums[c], axis=2)

        share = np.minimum(1.0, INTERVAL_ROWS / self.totals[:, 1])
        drawn = F.pmod(F.xxhash64("transaction_id"), F.lit(1_000_000)) < F.element_at(
            F.array(*[F.lit(float(x) * 1_000_000) for x in share]), F.col("quarter") + 1)
        seen = rows.where(drawn).toArrow().combine_chunks()
        seen = {c: seen[c].combine_chunks() for c in seen.column_names}
        quarter, whole = seen["quarter"].to_numpy(), bool((share == 1).all())
        seen_draws = seen["draws"].flatten().to_numpy().reshape(-1, members)
        # Where all rows are looked at, each tree has the intervals of its own resample.
        learners = [(q, m if whole else None) for q in range(1, quarters) for m in range(members if whole else 1)]
        distinct = {c: np.unique(seen[c].to_numpy(zero_copy_only=False), return_inverse=True) for c in measured}
        ids = {c: pc.index_in(seen[c], value_set=pa.array(values[c], seen[c].type)).fill_null(len(values[c])).to_numpy()
               for c in encoded}

        def means(c: str, q: int) -> np.ndarray:
            """The mean label of each value before quarter q; the last is for NULL."""
            total, n = sums[c][:, :, q]
            return np.append(np.divide(total, n, out=np.full(len(n), self.mean[q]), where=n > 0), self.mean[q])

        limits = []
        for q, member in learners:
            mine = quarter < q
            weight = (1 / share[quarter[mine]]) if member is None else seen_draws[mine, member].astype(float)
            own = {}
            for c in (*measured, *encoded):
                known, place = distinct[c] if c in distinct else (means(c, q), ids[c])
                merged, group = np.unique(np.where(np.isnan(known), self.mean[q], known), return_inverse=True)
                own[c] = interval_limits(merged, np.bincount(group[place[mine]], weight, len(merged)))
            limits.append(own)
        # Codes of numbers are the intervals between the limits of all trees; the last code is for NULL.
        every = {c: np.unique(np.concatenate([own[c] for own in limits])) for c in measured}
        views = []
        for (q, _), own in zip(learners, limits):
            places, tried = [], []
            for c in measured:
                codes = np.searchsorted(np.searchsorted(every[c], own[c]), np.arange(len(every[c]) + 1))
                places.append(np.append(codes, np.searchsorted(own[c], self.mean[q])))
                tried.append(None)
            for c in encoded:
                places.append(np.searchsorted(own[c], means(c, q)))
                tried.append(None)
            for c in single:
                places.append(np.arange(len(values[c]) + 1))
                tried.append(np.array(sorted(np.flatnonzero(sums[c][1, :, q]), key=lambda v: (-sums[c][1, v, q], v)), np.intp))
            widths = [*(len(own[c]) + 1 for c in (*measured, *encoded)), *(len(values[c]) + 1 for c in single)]
            starts = np.concatenate([[0], np.cumsum(widths)])
            views.append(View([(p + start).astype(np.int32) for p, start in zip(places, starts)], starts, tried))
        self.views = views
        self.trees = [Tree(q, m, (q - 1) * members + m if whole else q - 1, depth) for q in range(1, quarters) for m in range(members)]

        def shorten(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                codes = []
                for c in measured:
                    column = batch[c].to_numpy(zero_copy_only=False)
                    codes.append(np.where(np.isnan(column), len(every[c]) + 1, np.searchsorted(every[c], column)))
                for c in named:
                    codes.append(pc.index_in(batch[c], value_set=pa.array(values[c], batch[c].type)).fill_null(
                        len(values[c])).to_numpy())
                draws = batch["draws"].flatten().to_numpy().reshape(-1, members).T
                yield pa.RecordBatch.from_pylist([{
                    "quarter": batch["quarter"].to_numpy().astype(np.int32).tobytes(),
                    "codes": np.stack(codes).astype(np.int32).tobytes(), "draws": draws.astype(np.int8).tobytes(), "label": batch["label"].to_numpy().tobytes(),
                    "market": batch[market].to_numpy(zero_copy_only=False).astype(float).tobytes()}])

        number = int(self.totals[:, 1].sum())
        parts = min(1 + number // 20_000, 24 + number // 1_500_000)
        self.blocks = rows.repartition(parts, "transaction_id").sortWithinPartitions("quarter", "transaction_id", "label").mapInArrow(
            shorten, _BLOCKS).persist()
        self.sent = self.spark.sparkContext.broadcast(views)
        for level in range(depth):
            for i, found in self._sums(level).items():
                self.trees[i].split(level, found, views[self.trees[i].view])
        for tree in self.trees:  # where growth ended early, the values still go down to the last level
            for node in range(2 ** depth - 1):
                if tree.low[node] == _LAST:
                    tree.value[2 * node + 1] = tree.value[node]

    def _sums(self, level: int) -> dict[int, np.ndarray]:
        """For each tree the weights and weighted labels per open node of ``level`` and place."""
        views, trees, first = self.sent, self.spark.sparkContext.broadcast(self.trees), 2 ** level - 1

        def add_up(batches):
            total = {}
            for block in _blocks(batches):
                seen = places = None
                for i, tree in enumerate(trees.value):
                    n, is_open = int(np.searchsorted(block.quarter, tree.quarter)), tree.open[first:2 * first + 1]
                    if not n or not is_open.any():
                        continue
                    if seen != (tree.view, n):
                        seen, places = (tree.view, n), views.value[tree.view].of(block.codes[:, :n])
                    weight, node = block.draws[tree.member, :n].astype(float), tree.nodes(places, level) - first
                    if not is_open.all():
                        weight, node = weight * is_open[node], (np.cumsum(is_open) - 1).clip(0)[node]
                    nodes, width = int(is_open.sum()), views.value[tree.view].starts[-1]
                    key = (places + node * width).ravel()
                    found = np.stack([np.bincount(key, np.tile(x, len(places)), nodes * width)
                                      for x in (weight, weight * block.label[:n])])
                    total[i] = total[i] + found if i in total else found
            for i, found in total.items():
                yield pa.RecordBatch.from_pydict({"tree": pa.array([i], pa.int32()), "sums": pa.array([found.ravel()])})

        rows = self.blocks.mapInArrow(add_up, "tree int, sums array<double>").groupBy("tree").agg(
            Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
        trees.destroy()
        return {r["tree"]: r["sums"].toArray() for r in rows}

    def priced(self) -> DataFrame:
        """``quarter``, ``label``, the trees' mean ``prediction`` and the ``market`` price of all rows but the first quarter's."""
        views, trees, mean = self.sent, self.spark.sparkContext.broadcast(self.trees), self.mean

        def price(batches):
            by_quarter = {}
            for tree in trees.value:
                by_quarter.setdefault(tree.quarter, []).append(tree)
            for block in _blocks(batches):
                for quarter in np.unique(block.quarter[block.quarter > 0]).tolist():
                    mine = slice(*np.searchsorted(block.quarter, [quarter, quarter + 1]))
                    guesses = [tree.value[tree.nodes(views.value[tree.view].of(block.codes[:, mine]), tree.depth)]
                               for tree in by_quarter[quarter]]
                    market = block.market[mine]
                    yield pa.RecordBatch.from_pydict({
                        "quarter": pa.array(block.quarter[mine]), "label": block.label[mine],
                        "prediction": sum(guesses) / len(guesses), "market": np.where(np.isnan(market), mean[quarter], market)})

        return self.blocks.mapInArrow(price, "quarter int, label double, prediction double, market double")

    def release(self) -> None:
        if self.trees:
            self.blocks.unpersist()
