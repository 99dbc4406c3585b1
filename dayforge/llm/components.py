"""Connected components of a large graph, by rounds of contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayforge.operators.common import checkpointed


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few as keep the same nodes connected: each node to its group's smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_links = low != high
        if not open_links.any():
            break
        a, b = a[open_links], b[open_links]
        np.minimum.at(root, high[open_links], low[open_links])
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns ``a``, ``b``, of type long) a ``root`` shared by its component.

    Each round points every node to the neighbour that comes first in a random order (or to
    itself) and merges it into that node, so a component shrinks by a constant factor however
    its ids are arranged. Rounds are checkpointed; nothing is gathered in one task, and a node
    with very many links is reduced before its links are shuffled. An empty table gives an
    empty result; a link from a node to itself makes a component of one.
    """
    left = checkpointed(links.select("a", "b").where("a is not null and b is not null").distinct())
    merges: list[DataFrame] = []
    while not left.isEmpty():
        def rank(name: str, turn: int = len(merges)):
            return F.xxhash64(F.lit(turn), F.col(name))

        both = left.union(left.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("best"))
        into = checkpointed(
            first.select("node", F.when(F.col("best.rank") < rank("node"), F.col("best.b")).otherwise(F.col("node")).alias("root"))
        )
        merges.append(into)
        to_a = into.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        to_b = into.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        left = checkpointed(
            left.join(to_a, "a").join(to_b, "b").where("new_a != new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct()
        )
    if not merges:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    found = merges.pop()
    while merges:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = merges.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return found
