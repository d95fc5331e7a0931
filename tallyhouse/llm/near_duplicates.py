"""Group documents whose sets of word n-grams are alike, by a prefix-tree join.

Two documents link when the Jaccard similarity of their sets is ``PERCENT`` percent or more, and
links are followed to whole groups. The work narrows in steps, each on less data:

1. Equal sets become one. With all n-grams in one order, here that of their hashes, two linked sets
   share several of their first ones: a set lacks few of its partner's, so the first that they share
   stand near the beginning of both. Only sets whose beginning holds enough n-grams from the
   beginnings of others go on. No link is lost.
2. The n-grams of these sets are counted and put in one global order, frequent ones first. An
   n-gram that no other set holds can only lower a similarity, so a set keeps the number of those
   and the list of the others. A set can only link to one that shares an n-gram of its rare end,
   as long as the part of the set that a partner may lack.
3. Among the sets that share such an n-gram, the one with the fewest n-grams of its own is the
   likeliest partner, and all others are compared with it. Only sets that stay apart from it are
   compared with the rest, so a large group of copies is not expanded into its pairs.
4. Comparisons walk a prefix tree: lists of a common centre are read in order, the overlap of a
   beginning shared with the list before is reused, and a branch is left as soon as the lengths
   that remain cannot reach the threshold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.hashing import shingle_sets
from tallyhouse.operators.components import connected_components
from tallyhouse.session import checkpoint_root, scratch_path

SHINGLE_WORDS, PERCENT = 5, 80
EXTRA = 10  # a set's beginning is longer by one in this many of its n-grams, and so many more must be shared


def _shared_first(size: int) -> int:
    """How many n-grams the beginnings of two linked sets share, the smaller of which has ``size``."""
    return size // EXTRA + 1


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, marks = [], []
        for own in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes.append(len(own))
            marks.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary())], names=["doc_id", "size", "mark"])


def _grams(texts: DataFrame, beginning: bool) -> DataFrame:
    """``set_id`` and ``grams``: the n-grams of each text in the order of their hashes, or the beginning of that list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
            lists = [own[:(100 - PERCENT) * len(own) // 100 + _shared_first(len(own))] if beginning else own for own in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([own.view(np.int64) for own in lists], pa.list_(pa.int64()))],
                                             names=["set_id", "grams"])

    return texts.mapInArrow(run, "set_id long, grams array<long>")


def _beginnings(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id`` and ``gram``: the n-grams at the beginning of each of the ``sets``.

    The beginnings take about half the room of the texts, so they are moved to the join, not the texts.
    """
    kept = sets.select(F.col("doc_id").alias("set_id"))
    return _grams(texts, beginning=True).join(kept, "set_id", "left_semi").select("set_id", F.explode("grams").alias("gram"))


def _needed(a: Column, b: Column) -> Column:
    """The least overlap with which sets of two sizes link."""
    return F.ceil(PERCENT * (a + b) / (100 + PERCENT))


def _walk_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs that link; rows come sorted by centre and list."""
    centre, members, before, overlap = None, None, np.empty(0, np.int64), np.zeros(1, np.int64)
    for batch in batches:
        kept = []
        needs = batch.column("needed").to_pylist()
        for row, (centre_id, need) in enumerate(zip(batch.column("centre_id").to_pylist(), needs, strict=True)):
            own = batch.column("grams")[row].values.to_numpy()
            if centre_id != centre:
                centre, members = centre_id, np.sort(batch.column("centre_grams")[row].values.to_numpy())
                before, overlap = np.empty(0, np.int64), np.zeros(1, np.int64)
            short = min(len(own), len(before))
            apart = np.flatnonzero(own[:short] != before[:short])
            shared = int(apart[0]) if len(apart) else short
            depth, parts = shared, [overlap[:shared + 1]]
            while depth < len(own) and parts[-1][-1] + min(len(own) - depth, len(members) - parts[-1][-1]) >= need:
                part = own[depth:depth + 256]
                found = members[np.minimum(np.searchsorted(members, part), len(members) - 1)] == part
                parts.append(parts[-1][-1] + np.cumsum(found))
                depth += len(part)
            before, overlap = own[:depth], np.concatenate(parts)
            kept.append(depth == len(own) and overlap[-1] >= need)
        yield batch.select(["set_id", "centre_id"]).filter(pa.array(kept, pa.bool_()))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``set_id, centre_id`` that link."""
    centres = sets.select(F.col("set_id").alias("centre_id"), F.col("grams").alias("centre_grams"),
                          F.col("size").alias("centre_size"))
    compared = (pairs.join(sets, "set_id").join(centres, "centre_id")
                .withColumn("needed", _needed(F.col("size"), F.col("centre_size")))
                .where(F.least(F.size("grams"), F.size("centre_grams")) >= F.col("needed"))
                .select("set_id", "centre_id", "grams", "centre_grams", "needed"))
    return compared.sortWithinPartitions("centre_id", "grams").mapInArrow(_walk_tree, "set_id long, centre_id long")


def _groups(links: DataFrame) -> DataFrame:
    stars = links.select("set_id", "centre_id").union(links.select("centre_id", "centre_id"))
    return connected_components(stars, "set_id", "centre_id").select("set_id", "component_id")


def _apart(placed: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the group of each set, ``own``, and that of its centre, ``main``."""
    group_of = lambda name: groups.select(F.col("set_id").alias(name), F.col("component_id").alias(f"{name}_group"))
    return (placed.join(group_of("set_id"), "set_id", "left").join(group_of("centre_id"), "centre_id", "left")
            .withColumn("own", F.coalesce("set_id_group", "set_id"))
            .withColumn("main", F.coalesce("centre_id_group", "centre_id")))


def _stored(ids: DataFrame) -> DataFrame:
    """The same rows as a written table. Spark knows its size, so a join sends it to all tasks only if it is small."""
    path = scratch_path(ids.sparkSession, "near-duplicates")
    ids.write.parquet(path)
    return ids.sparkSession.read.parquet(path)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach. Words are lower-cased (A to Z).
    A text of fewer than five words is one n-gram; one without words, or null, links with nothing.
    Ids must be unique and are integers.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summaries = texts.mapInArrow(_summaries, "doc_id long, size long, mark binary").checkpoint()
    sets = _stored(summaries.where("size > 0").groupBy("mark").agg(F.min("doc_id").alias("doc_id"), F.any_value("size").alias("size")))
    firsts = _beginnings(texts, sets)
    shared = firsts.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    least = F.floor(F.ceil(PERCENT * F.col("size") / 100) / EXTRA) + 1  # a partner may be smaller
    candidates = _stored(firsts.join(shared, "gram").groupBy(F.col("set_id").alias("doc_id")).agg(F.count(F.lit(1)).alias("n"))
                         .join(sets, "doc_id").where(F.col("n") >= least).select("doc_id"))

    # Stored as lists, which take a third of the room of single rows.
    grams = _grams(texts.join(candidates, "doc_id", "left_semi"), beginning=False).checkpoint().select("set_id", F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("holders")).alias("order"), "gram")))
    sizes = summaries.select(F.col("doc_id").alias("set_id"), "size")
    lists = (grams.join(counts, "gram").groupBy("set_id").agg(ordered.alias("ordered")).join(sizes, "set_id")
             .select("set_id", "size", F.col("ordered.gram").alias("grams"))
             .where(100 * F.size("grams") >= PERCENT * F.col("size")).checkpoint())

    # A partner lacks at most this many n-grams of the set; those that no other set holds come first.
    rare = F.floor((100 - PERCENT) * F.col("size") / 100) + 1 - (F.col("size") - F.size("grams"))
    rare = F.least(rare, F.size("grams")).cast("int")
    ends = (lists.select("set_id", "size", F.size("grams").alias("common"), rare.alias("rare"),
                         F.posexplode(F.slice("grams", -rare, rare)).alias("at", "gram"))
            .withColumn("place", F.col("common") - F.col("rare") + F.col("at") + 1).drop("rare", "at"))
    own_share = (F.col("size") - F.col("common")) / F.col("size")
    centres = ends.groupBy("gram").agg(F.min(F.struct(own_share.alias("own_share"), "set_id")).alias("centre"),
                                       F.count(F.lit(1)).alias("n")).where("n > 1").select("gram", "centre.set_id")
    placed = ends.join(centres.withColumnRenamed("set_id", "centre_id"), "gram").checkpoint()
    stars = placed.where("set_id != centre_id").select("set_id", "centre_id").distinct()
    links = _linked(stars, lists).checkpoint()
    groups = _groups(links)

    apart = _apart(placed, groups)
    # At the rarest n-gram that two sets share, no more can be shared than what stands before it in both.
    alone = apart.where("own != main").select("gram", F.col("set_id").alias("a"), F.col("own").alias("a_group"),
                                              F.col("size").alias("a_size"), F.col("place").alias("a_place"))
    rest = (alone.join(apart.where("set_id != centre_id"), "gram")
            .where((F.col("own") != F.col("a_group")) & ((F.col("own") == F.col("main")) | (F.col("a") < F.col("set_id")))
                   & (F.least("a_place", "place") >= _needed(F.col("a_size"), F.col("size"))))
            .select(F.col("a").alias("set_id"), F.col("set_id").alias("centre_id")).distinct())
    more = _linked(rest, lists).checkpoint()
    if not more.isEmpty():
        groups = _groups(links.union(more))

    named = sets.select("mark", F.col("doc_id").alias("set_id")).join(groups, "set_id", "left").select(
        "mark", F.coalesce("component_id", "set_id").alias("component_id"))
    return summaries.join(named, "mark", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
