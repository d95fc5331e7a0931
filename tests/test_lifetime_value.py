"""The spend forecast on a hidden quarter, and the purchase model on made-up histories."""

import datetime as dt
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.plans import orders
from tallyhouse.plans.lifetime_value import PurchaseModel, customer_lifetime_value
from tallyhouse.sources.shop import ShopTables

from .conftest import folder


def test_hidden_quarter_is_forecast(spark):
    shop = ShopTables(spark, folder("sf0.1"))
    values = orders.order_values(orders.priced_lines(shop.orders, shop.order_items, shop.products, shop.coupons)).where(
        "customer_id IS NOT NULL").select("customer_id", "created_at", "final_units").cache()
    as_of = dt.datetime(2026, 4, 1)
    got = customer_lifetime_value(values, as_of)
    spent = values.where(F.col("created_at") >= F.lit(as_of).cast("timestamp_ntz")).groupBy("customer_id").agg(F.sum("final_units").alias("units"))
    rows = got.join(spent, "customer_id", "left").select(
        "expected_spend", (F.coalesce("units", F.lit(0)) / 10_000).cast("double").alias("spent")).collect()
    assert len(rows) == values.where("created_at < '2026-04-01'").select("customer_id").distinct().count()
    expected, spent = np.array(rows).T
    assert (expected >= 0).all()
    print("ratio", expected.sum() / spent.sum())
    assert abs(expected.sum() - spent.sum()) < 0.25 * spent.sum()
    best = expected >= np.quantile(expected, 0.9)
    assert spent[best].mean() > 1.1 * spent[~best].mean()


def test_model_learns_from_made_up_histories():
    # Buyers buy in 4 of 10 periods on average and leave with a chance of 1 in 10 after each.
    rng = np.random.default_rng(3)
    seen, later = Counter(), Counter()
    for _ in range(20_000):
        chance, leaves = rng.beta(4, 6), rng.beta(3, 27)
        alive = rng.geometric(leaves) - 1
        active = (rng.random(13) < chance) & (np.arange(13) < alive)
        bought = active[:10]
        key = (int(bought.sum()), int(np.flatnonzero(bought).max(initial=-1)) + 1, 10)
        seen[key] += 1
        later[key] += int(active[10:].sum())
    keys = sorted(seen)
    model = PurchaseModel(*np.array(keys).T)
    buyers = np.array([seen[k] for k in keys], float)
    expected = model.expected(model.fit(buyers))
    actual = np.array([later[k] for k in keys])
    assert abs(expected @ buyers - actual.sum()) < 0.05 * actual.sum()
    large = buyers > 500
    assert np.abs(expected[large] - actual[large] / buyers[large]).max() < 0.15


def test_orders_after_the_date_change_nothing_and_odd_input_is_taken(spark):
    at = dt.datetime(2026, 1, 5, 12)
    rows = [(1, at, 50_000), (1, at - dt.timedelta(days=40), 70_000), (2, at, -90_000), (None, at, 10_000)]
    table = lambda own: spark.createDataFrame(own, "customer_id long, created_at timestamp_ntz, final_units long")
    plain = sorted(customer_lifetime_value(table(rows)).collect())
    assert [(r.customer_id, r.valued_orders, r.last_order_at, r.average_order_value) for r in plain] == [(1, 2, at, 6.0), (2, 1, at, -9.0)]
    assert all(r.expected_spend >= 0 for r in plain)
    more = rows + [(1, dt.datetime(2026, 1, 6), 10**9), (3, dt.datetime(2026, 2, 1), 10**9)]
    assert sorted(customer_lifetime_value(table(more), dt.datetime(2026, 1, 6)).collect()) == plain
    assert customer_lifetime_value(table([])).count() == 0
