"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import staged


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as those from ``a`` to ``b``: one from
    the smallest node of each connected part to every other node of it."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends.reshape(2, -1)
    top, before = np.arange(len(nodes)), None
    while not np.array_equal(top, before):
        before, top = top, top.copy()
        np.minimum.at(top, a, before[b])
        np.minimum.at(top, b, before[a])
        top = top[top]
    others = top != np.arange(len(nodes))
    return nodes[top[others]], nodes[others]


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is
    its smallest node.

    In every pass each node takes the smallest label among itself and its
    neighbours, then the label of that label, which halves long chains. All
    steps are joins and grouped minima; a node with many links is one partial
    row per task. Each pass is written out, so a lost executor repeats little.
    """
    both = links.select("a", "b").where("a <> b")
    both = staged(both.union(both.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy("a").agg(F.min("b").alias("m"))
                    .select(F.col("a").alias("node"), F.least("a", "m").alias("component")), "labels")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        best = (labels.join(seen.withColumnRenamed("a", "node"), "node")
                .select("node", F.col("component").alias("old"), F.least("component", "near").alias("up")))
        up = labels.select(F.col("node").alias("up"), F.col("component").alias("top"))
        new = staged(best.join(up, "up").select("node", "old", F.least("up", "top").alias("component")), "labels")
        changed = not new.where("component <> old").isEmpty()
        labels = new.select("node", "component")
        if not changed:
            return labels
