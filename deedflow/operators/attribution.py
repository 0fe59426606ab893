"""How much each column moves the estimate of a tree ensemble: exact Shapley values.

With only some columns known, a tree answers with the mean of the leaves that the known columns
allow, weighted by training rows. A leaf then counts with a product of one factor per column on its
path: 1 or 0 for a known column, the share of training rows that its splits let through for an
unknown one. The average over all orders in which columns can become known is the integral of a
polynomial over that product, which a few fixed points give exactly. So the cost grows with the
leaves and their depth, not with the number of orders.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.trees import TreePredictor
from deedflow.sources.workspace import work_path


@dataclass(frozen=True)
class Leaf:
    """A leaf's value, already weighted by its tree, and what the columns on its path ask for.

    ``shares`` holds for each column the share of training rows let through, ``limits`` the feature
    slots with the bounds (above, up to) that the column's splits set.
    """

    value: float
    shares: dict[str, float]
    limits: dict[str, list[tuple[int, float, float]]]


def tree_leaves(nodes: dict, columns: list[str], weight: float = 1.0) -> list[Leaf]:
    """The leaves of one tree from its table of nodes by id; ``columns`` names each slot's column."""
    found, open_nodes = [], [(0, {}, {})]
    while open_nodes:
        number, shares, limits = open_nodes.pop()
        node = nodes[number]
        if node["leftChild"] < 0:
            found.append(Leaf(weight * node["prediction"], shares, limits))
            continue
        slot, (threshold, *_) = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"]
        column = columns[slot]
        sides = ((node["leftChild"], -np.inf, threshold), (node["rightChild"], threshold, np.inf))
        # The first impurity statistic of a node is the weight of its training rows.
        rows = [nodes[child]["impurityStats"][0] for child, *_ in sides]
        for (child, low, high), n in zip(sides, rows):
            open_nodes.append((child, {**shares, column: shares.get(column, 1.0) * n / sum(rows)},
                               {**limits, column: [*limits.get(column, []), (slot, low, high)]}))
    return found


def ensemble_leaves(spark: SparkSession, model: TreePredictor, columns: list[str]) -> list[Leaf]:
    """The leaves of all trees; a tree's nodes are read from its saved form."""
    leaves = []
    for member, weight in zip(model.models, model.weights):
        path = work_path(spark, "tree_nodes", uuid.uuid4().hex)
        member.save(path)
        nodes = {row["id"]: row for row in spark.read.parquet(f"{path}/data").collect()}
        leaves += tree_leaves(nodes, columns, weight)
    return leaves


def base_value(leaves: list[Leaf]) -> float:
    """The estimate with no column known."""
    return float(sum(leaf.value * np.prod(list(leaf.shares.values())) for leaf in leaves))


def shapley_values(x: np.ndarray, leaves: list[Leaf], columns: list[str]) -> np.ndarray:
    """Contribution of each of ``columns`` for each row of slots in ``x``."""
    out = np.zeros((len(x), len(columns)))
    place = {c: i for i, c in enumerate(columns)}
    for leaf in leaves:
        if not leaf.shares:
            continue
        share = np.array(list(leaf.shares.values()))[:, None]
        known = np.array([np.all([(x[:, s] > low) & (x[:, s] <= high) for s, low, high in leaf.limits[c]], axis=0)
                          for c in leaf.shares], dtype=float)
        # Exact for polynomials of a degree below twice the number of points.
        points, weights = np.polynomial.legendre.leggauss(len(share) // 2 + 1)
        at = (points[:, None, None] + 1) / 2
        factors = at * known + (1 - at) * share
        for i, column in enumerate(leaf.shares):
            others = np.prod(np.delete(factors, i, axis=1), axis=1)
            out[:, place[column]] += leaf.value * (known[i] - share[i]) * (weights / 2 @ others)
    return out


def contributions(features: str, leaves: list[Leaf], columns: list[str]) -> Column:
    """An array with the contribution of each of ``columns`` to the estimate for array ``features``."""
    @F.pandas_udf("array<double>")
    def explained(rows: pd.Series) -> pd.Series:
        if rows.empty:
            return pd.Series([], dtype=object)
        return pd.Series(list(shapley_values(np.stack(rows.to_numpy()), leaves, columns)))

    return explained(F.col(features))
