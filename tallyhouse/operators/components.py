"""Connected components of a bipartite graph by iterated minimum-label propagation.

Items (say products) are linked through groups (say orders) they share. Each round every
group takes the smallest label among its items and every item the smallest label among its
groups; the edge list is never expanded into item pairs, so a large group costs one row per
member, not one per pair. Groups with the same smallest item are merged first, so an item has at
most one link per other item, however many groups it is in. Labels are checkpointed every round to
keep the lineage short.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root


def merge_groups(members: DataFrame, item: str, group: str) -> DataFrame:
    """Distinct ``members`` with each group named by its smallest item; the same items stay connected."""
    smallest = members.groupBy(group).agg(F.min(item).alias("smallest"))
    return members.join(smallest, group).select(item, F.col("smallest").alias(group)).distinct()


def connected_components(edges: DataFrame, item: str, group: str, max_rounds: int | None = None) -> DataFrame:
    """``(item, component_id, component_size)``; a component is named by its smallest item.

    ``edges`` holds (item, group) memberships. Stops when a round changes no label. An item also
    passes its new label to the item that its old label names, and takes over the label of the
    one that the new label names, so labels cross long chains in few rounds. There is no limit
    unless ``max_rounds`` sets one; passing it is an error.
    """
    checkpoint_root(edges.sparkSession)
    members = edges.select(item, group).where(F.col(item).isNotNull() & F.col(group).isNotNull()) \
        .distinct().checkpoint(eager=True)
    links = merge_groups(members, item, group).checkpoint(eager=True)
    labels = links.select(item).distinct().withColumn("label", F.col(item)).checkpoint(eager=True)
    for done in itertools.count():
        if done == max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        group_label = links.join(labels, item).groupBy(group).agg(F.min("label").alias("label"))
        proposed = (links.join(group_label, group).groupBy(item).agg(F.min("label").alias("label")))
        merged = (labels.join(proposed.withColumnRenamed("label", "proposed"), item, "left")
                  .select(item, "label", F.least("label", F.coalesce("proposed", "label")).alias("new")))
        hooked = merged.where("new < label").groupBy(F.col("label").alias(item)).agg(F.min("new").alias("hook"))
        merged = merged.join(hooked, item, "left").select(item, "label", F.least("new", F.coalesce("hook", "new")).alias("new"))
        # Pointer jumping: a label names an item of the same component, so taking that item's
        # label too is safe and halves the remaining distance on long chains.
        jumps = merged.select(F.col(item).alias("new"), F.col("new").alias("jump"))
        updated = (merged.join(jumps, "new", "left")
                   .select(item, F.least("new", F.coalesce("jump", "new")).alias("next"), "label")
                   .select(item, F.col("next").alias("label"), (F.col("next") < F.col("label")).alias("moved"))
                   .checkpoint(eager=True))
        labels = updated.select(item, "label")
        if updated.where(F.col("moved")).isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        item, F.col("label").alias("component_id"), "component_size")
