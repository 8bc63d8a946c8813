"""Connected components of links: inside a task with numpy, across tasks with Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonframe.llm.texts import apart, stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values as ``a[i] - b[i]`` do: each value to the smallest of its group."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if np.array_equal(before, root):
            break
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connect(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, root), root being its smallest node.

    ``links`` has the columns a and b. Every round points each node at the smallest neighbour of
    itself and of its neighbours (large star, then small star), which halves long chains; the links
    of a round are written to the shared folder, so a lost executor costs no earlier round. Self links and repeated
    links are harmless; an empty table gives an empty result.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def each(*pairs: tuple[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]))

    now = state(edges)
    while now[0]:
        both = edges.select(each(("a", "b"), ("b", "a")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(apart(low, "a"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(apart(low, "a"), "a").select(each(("b", "low"), ("a", "low")))
        edges = stored(small.where("a <> b").distinct(), "links")
        before, now = now, state(edges)
        if now == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
