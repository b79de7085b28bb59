"""Connected groups of linked nodes, on the cluster and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to count - 1 joined by the pairs (left, right), the smallest node each can reach."""
    roots = np.arange(count)
    while True:
        before = roots.copy()
        np.minimum.at(roots, left, roots[right])
        np.minimum.at(roots, right, roots[left])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (left, right), root being its group's smallest node.

    Each round, nodes take the smallest root among their neighbours and then
    that root's own root, so the way to the smallest node about halves. Rounds
    end when no root changes. Labels are checkpointed, so a lost executor costs
    one round at most. NULL nodes link nothing. An empty table gives an empty one.
    """
    links = links.where(F.col("left").isNotNull() & F.col("right").isNotNull())
    both = (
        links.select("left", "right")
        .union(links.select(F.col("right").alias("left"), F.col("left").alias("right")))
        .distinct()
        .checkpoint()
    )
    roots = (
        both.groupBy(F.col("left").alias("node"))
        .agg(F.min("right").alias("root"))
        .select("node", F.least("node", "root").alias("root"), F.lit(True).alias("moved"))
        .checkpoint()
    )
    while roots.where("moved").limit(1).count():
        near = (
            both.join(roots.select(F.col("node").alias("right"), "root"), "right")
            .groupBy(F.col("left").alias("node"))
            .agg(F.min("root").alias("near"))
        )
        hooked = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("near"))
        ahead = roots.select(F.col("node").alias("near"), F.col("root").alias("ahead"))
        roots = (
            hooked.join(ahead, "near")
            .select("node", F.least("near", "ahead").alias("next"), "root")
            .select("node", F.col("next").alias("root"), (F.col("next") < F.col("root")).alias("moved"))
            .checkpoint()
        )
    return roots.select("node", "root")
