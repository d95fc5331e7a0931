"""Counting how many groups each pair of items shares.

Pairs are formed where a group (say a basket) already is, and are counted there before anything
moves: only one partial count per pair and task is shuffled. Memory follows the size of one
group, never the number of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_group_counts(memberships: DataFrame, item: str, group: str, min_groups: int) -> DataFrame:
    """``(item_a, item_b, groups)`` for item pairs (a < b) sharing at least ``min_groups`` groups."""
    sets = (memberships.where(F.col(item).isNotNull())
            .groupBy(group).agg(F.array_sort(F.collect_set(item)).alias("items"))
            .where(F.size("items") >= 2))
    firsts = sets.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))
            .where(F.col("groups") >= min_groups))
