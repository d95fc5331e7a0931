"""Distributed operators against brute-force versions on small rows built here."""

import random
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components, merge_groups
from tallyhouse.operators.ranking import global_row_number, top_n_per_group
from tallyhouse.operators.sequence import previous_in_sequence


def test_global_row_number_matches_single_window(spark):
    rng = random.Random(3)
    data = [(rng.randint(0, 5), rng.choice([None, "a", "b"]), i) for i in range(500)]
    df = spark.createDataFrame(data, "k int, s string, i int").repartition(7)
    order = [F.col("k").desc(), F.col("s").asc_nulls_first(), F.col("i").asc()]
    got = {r["i"]: r["rank"] for r in global_row_number(df, order, partitions=5).collect()}
    want = {r["i"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 501))


def test_global_row_number_with_ties_and_empty_input(spark):
    df = spark.createDataFrame([(1,)] * 7 + [(2,)] * 3, "k int")
    ranks = sorted(r["rank"] for r in global_row_number(df, [F.col("k").asc()]).collect())
    assert ranks == list(range(1, 11))
    empty = spark.createDataFrame([], "k int")
    assert global_row_number(empty, [F.col("k").asc()]).count() == 0


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("x", 1), ("x", 5), ("x", 3), ("y", 2)], "g string, v int")
    top = top_n_per_group(df, ["g"], [F.col("v").desc()], 2)
    assert sorted((r["g"], r["v"], r["position"]) for r in top.collect()) == [
        ("x", 3, 2), ("x", 5, 1), ("y", 2, 1)]


def test_previous_in_sequence_matches_lag(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), f"2026-01-{rng.randint(1, 9):02d} {rng.randint(0, 23):02d}:00:00")
            for i in range(300)]
    df = (spark.createDataFrame(rows, "id long, key long, t string")
          .withColumn("t", F.to_timestamp_ntz("t")))
    got = previous_in_sequence(df, "key", ["t", "id"], ["id"], F.to_date("t"))
    lag = F.lag("id").over(Window.partitionBy("key").orderBy("t", "id"))
    want = df.withColumn("previous_id", lag)
    assert sorted(got.select("id", "previous_id").collect()) == sorted(want.select("id", "previous_id").collect())


def test_connected_components_match_union_find(spark):
    rng = random.Random(9)
    edges = [(rng.randint(1, 60), rng.randint(1, 40)) for _ in range(70)] + [(100, 999)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for item, group in edges:
        groups[group].append(item)
    for members in groups.values():
        for m in members:
            parent.setdefault(m, m)
        for a, b in zip(members, members[1:]):
            parent[find(a)] = find(b)
    members_of = defaultdict(list)
    for item in parent:
        members_of[find(item)].append(item)
    want = {i: (min(ms), len(ms)) for ms in members_of.values() for i in ms}
    df = spark.createDataFrame(edges, "item long, grp long")
    got = {r["item"]: (r["component_id"], r["component_size"])
           for r in connected_components(df, "item", "grp").collect()}
    assert got == want


def test_an_item_of_many_groups_keeps_few_links(spark):
    # Item 5 is in all 300 groups, each time with one of the items 3, 4, 6 and 7.
    edges = [(5, g) for g in range(300)] + [((3, 4, 6, 7)[g % 4], g) for g in range(300)]
    df = spark.createDataFrame(edges, "item long, grp long")
    links = sorted(tuple(r) for r in merge_groups(df, "item", "grp").collect())
    assert links == [(3, 3), (4, 4), (5, 3), (5, 4), (5, 5), (6, 5), (7, 5)]
    assert {tuple(r) for r in connected_components(df, "item", "grp").collect()} == {(i, 3, 5) for i in range(3, 8)}


def test_next_in_sequence_matches_lead(spark):
    from tallyhouse.operators.sequence import next_in_sequence

    rng = random.Random(6)
    rows = [(i, rng.choice([1, 1, 2]), f"2026-02-{rng.randint(1, 6):02d} {rng.randint(0, 23):02d}:30:00")
            for i in range(200)]
    df = (spark.createDataFrame(rows, "id long, key long, t string")
          .withColumn("t", F.to_timestamp_ntz("t")))
    got = next_in_sequence(df, "key", ["t", "id"], ["id"], F.to_date("t"))
    want = df.withColumn("next_id", F.lead("id").over(Window.partitionBy("key").orderBy("t", "id")))
    assert sorted(got.select("id", "next_id").collect()) == sorted(want.select("id", "next_id").collect())


def test_shared_group_counts_match_brute_force(spark):
    from itertools import combinations

    from tallyhouse.operators.pairs import shared_group_counts

    rng = random.Random(12)
    memberships = [(rng.choice([1, 2, 3, 3, 3, 4, 5, 6, 7, 8]), g) for g in range(300) for _ in range(rng.randint(1, 5))]
    memberships += [(i, 999) for i in range(1, 40)]  # one large group
    groups = {}
    for item, g in memberships:
        groups.setdefault(g, set()).add(item)
    want = {}
    for members in groups.values():
        for a, b in combinations(sorted(members), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    df = spark.createDataFrame(memberships, "item long, grp long")
    for min_groups in (1, 3, 5):
        got = {(r["item_a"], r["item_b"]): r["groups"]
               for r in shared_group_counts(df, "item", "grp", min_groups).collect()}
        assert got == {k: v for k, v in want.items() if v >= min_groups}


def test_components_settle_quickly_on_a_long_chain(spark):
    # Items 1..128 linked in a chain by groups {i, i+1}: plain propagation would need about 64
    # rounds, pointer jumping about a dozen.
    edges = [(i, i) for i in range(1, 128)] + [(i + 1, i) for i in range(1, 128)]
    df = spark.createDataFrame(edges, "item long, grp long")
    got = connected_components(df, "item", "grp", max_rounds=16).collect()
    assert {(r["component_id"], r["component_size"]) for r in got} == {(1, 128)} and len(got) == 128


def test_shared_group_counts_of_overlapping_large_groups(spark):
    from itertools import combinations

    from tallyhouse.operators import pairs

    groups = {0: list(range(1, 30)), 1: list(range(10, 25)), 2: [3, 4], 3: list(range(5, 15))}
    memberships = [(i, g) for g, members in groups.items() for i in members]
    want = {}
    for members in groups.values():
        for a, b in combinations(sorted(members), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    df = spark.createDataFrame(memberships, "item long, grp long")
    got = {(r["item_a"], r["item_b"]): r["groups"]
           for r in pairs.shared_group_counts(df, "item", "grp", 2).collect()}
    assert got == {k: v for k, v in want.items() if v >= 2}
