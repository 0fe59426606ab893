"""Connected components of a graph given as links, without gathering any group in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.sources.workspace import store


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node in links ``a``, ``b``.

    Each round links every node's larger neighbours to its smallest one, then its smaller
    neighbours likewise, so paths halve and the graph becomes one star per component. Both
    steps are minimums, which Spark combines before it shuffles, and joins whose hot keys it
    can split. Links from a node to itself are ignored; no links give no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges, before = store(edges, "links"), None
    while True:
        edges = store(_star(_star(edges, larger=True), larger=False), "links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    both = edges.union(edges.select("b", "a")) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(joined.select("a", "m"))
    return moved.filter("a <> b").distinct()
