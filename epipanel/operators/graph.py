"""Groups that chains of links form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.session import stored


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For each ``node``: ``group``, the smallest node that links (``a``, ``b``) reach from it, in any direction.

    In each round a node takes the smallest group among its neighbours, and then that
    group's own group, which halves long chains.  Rounds end when nothing changes.
    """
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(links.select(F.inline(ends)).distinct(), "links")
    groups = stored(nodes.select("node", F.col("node").alias("group")).distinct(), "groups")
    while True:
        seen = both.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        near = groups.join(seen, "node", "left").select("node", F.col("group").alias("old"), F.least("group", "near").alias("near"))
        above = groups.select(F.col("node").alias("near"), "group")
        moved = stored(near.join(above, "near").select("node", "old", F.least("near", "group").alias("group")), "groups")
        groups = moved.select("node", "group")
        if moved.where(F.col("old") != F.col("group")).isEmpty():
            return groups
