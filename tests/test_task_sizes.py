"""Whole tables stay dealt over all shuffle partitions, so that no task's share grows faster than the table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse import refresh
from tallyhouse.operators.sequence import previous_in_sequence
from tallyhouse.plans import cancellations, orders, quality

AT = dt.datetime(2026, 1, 10)


@pytest.fixture
def shop(spark):
    placed = spark.createDataFrame([(i, 1, "FINISHED", AT) for i in range(50)], "id long, customer_id long, status string, created_at timestamp_ntz")
    items = spark.createDataFrame([(i, 5, 1, None) for i in range(50)], "order_id long, product_id long, amount long, coupon_id long")
    products = spark.createDataFrame([(5, "Mug", 1.0, 1, 1)], "id long, name string, price double, category_id long, supplier_id long")
    return placed, items, products, spark.createDataFrame([(1, 10)], "id long, discount_percent long")


def _partitions(rows):
    return rows.rdd.getNumPartitions()


def test_priced_lines(spark, shop):
    values = orders.order_values(orders.priced_lines(*shop))
    assert values.count() == 50 and _partitions(values) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stored_lines_meet_orders_before_products(spark, shop, capsys):
    lines = orders.priced_lines(*shop, to_store=True)
    assert sorted(lines.collect()) == sorted(orders.priced_lines(*shop).collect())
    lines.explain("simple")
    plan = capsys.readouterr().out
    dealt = plan[plan.index("REPARTITION_BY_NUM"):].split("\n")[1]
    assert "order_id" in dealt and "price" not in dealt and "name" not in dealt
    steps = dict(refresh.derived_steps({"finished_orders": shop[0], "order_items": shop[1], "products": shop[2], "coupons": shop[3]}.get))
    steps["_priced_lines"]().explain("simple")
    stored = capsys.readouterr().out
    assert "name" not in stored[stored.index("REPARTITION_BY_NUM"):].split("\n")[1]


def test_checked_order_lines(spark, shop):
    placed, items, products, coupons = shop
    checked = quality.classify_order_items(items, placed, products, coupons)
    assert checked.count() == 50 and _partitions(checked) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_neighbours_in_a_sequence(spark, shop, capsys):
    linked = previous_in_sequence(shop[0], "customer_id", ["id"], ["id"], F.floor(F.col("id") / 5))
    assert linked.where("previous_id = id - 1").count() == 49
    linked.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_baskets_of_risky_orders(spark, shop, capsys):
    placed, items, products, _ = shop
    known = placed.select(F.col("id").alias("order_id"), "customer_id", "created_at", F.expr("int(id % 2)").alias("bad"), F.expr("int(id % 5)").alias("fold"))
    features = cancellations._features(known, items, products, 0.5)
    assert features.where("lines > 0").count() == 50
    features.explain()
    plan = capsys.readouterr().out
    # Lines are dealt by order twice: to meet the orders, and to be summed up.
    assert plan.count("REPARTITION_BY_NUM") >= 2
