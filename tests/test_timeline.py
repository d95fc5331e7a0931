"""As-of lookups and range counts against plain loops over made-up times."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tallyhouse.operators.timeline import count_between, latest_before, micros
from tallyhouse.plans import login_effects

START = dt.datetime(2026, 3, 28, 22)


def _feed(spark, seed, n):
    # One busy key; times fall on whole minutes, so many are equal.
    rng = random.Random(seed)
    rows = [(i, 1 if rng.random() < 0.6 else rng.randint(2, 6), START + dt.timedelta(minutes=rng.randrange(4000))) for i in range(n)]
    return rows, spark.createDataFrame(rows, "id long, k long, t timestamp_ntz").repartition(3)


def test_latest_before_matches_a_loop(spark):
    rows, frame = _feed(spark, 1, 500)
    events, event_frame = _feed(spark, 2, 120)
    events = [e for e in events if e[1] != 5]
    event_frame = event_frame.where("k != 5").select("k", F.col("t").alias("seen"), F.col("id").alias("event_id"))
    got = latest_before(frame, event_frame, "k", "t", "seen", "last").collect()
    assert len(got) == len(rows)
    for r in got:
        want = max(((t, i) for i, k, t in events if k == r.k and t <= r.t), default=None)
        assert (tuple(r["last"]) if r["last"] else None) == want


def test_count_between_matches_a_loop_at_any_width(spark):
    rows, frame = _feed(spark, 3, 300)
    events, event_frame = _feed(spark, 4, 900)
    for minutes in (1, 10, 1440):
        at, width = micros("t"), minutes * login_effects.MINUTE
        got = dict(map(tuple, count_between(frame, event_frame.drop("id"), "k", "id", at - width, at, "t", width).collect()))
        want = {i: sum(e[1] == k and dt.timedelta(0) < t - e[2] <= dt.timedelta(minutes=minutes) for e in events) for i, k, t in rows}
        assert got == {i: n for i, n in want.items() if n}


def test_takeovers_and_their_orders(spark):
    # Made-up account attacked for nine minutes, with a success in between and one at the end.
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    feed = [(i, 7, False, at(0.2 * i)) for i in range(25)] + [(25, 7, True, at(4.9)), (26, 7, True, at(10.1)), (27, 7, True, at(60))]
    feed += [feed[3], (28, None, True, at(5)), (29, 8, True, at(5)), (30, 7, None, at(5))]
    logins = spark.createDataFrame(feed, "id long, customer_id long, login_successful boolean, attempted_at timestamp_ntz")
    placed = [(1, 7, "PENDING", at(4.9)), (2, 7, "x", at(5)), (3, 7, None, at(4.9 + 1440)), (4, 7, "x", at(10.2 + 1440)), (5, 8, "x", at(6))]
    orders = spark.createDataFrame(placed, "id long, customer_id long, status string, created_at timestamp_ntz")
    takeovers = login_effects.orders_per_takeover(login_effects.account_takeovers(logins), orders)
    assert sorted((r.attempt_id, r.failures, r.orders_next_day) for r in takeovers.collect()) == [(25, 25, 2), (26, 24, 1)]
    assert sorted(r.id for r in login_effects.orders_to_review(takeovers, orders).collect()) == [2, 3]
