"""Matching of customer lists, mailing lists, purges and cancellation risks on small and odd tables."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tallyhouse import jobs, schemas
from tallyhouse.plans import cancellations, mailing, privacy
from tallyhouse.plans.orders import finished_order_value, order_values, priced_lines
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.shop import ShopTables

from .conftest import folder, rows

PEOPLE = "id long, first_name string, last_name string, address string"


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _pairs(ours, theirs):
    def comparable(people):
        for key, *texts in people:
            first, last, address = (" ".join((t or "").split()).lower() for t in texts)
            if first and last and address:
                yield key, f"{first} {last}", address
    right = list(comparable(theirs))
    found = [(a, b, _edits(n, m), _edits(s, t)) for a, n, s in comparable(ours) for b, m, t in right]
    return [pair for pair in found if max(pair[2:]) <= 2]


def test_households_and_unreachable_customers(spark):
    day = dt.datetime(2026, 7, 1)
    people = [(1, "Ann", None, "f", "1  Main Street", "123", day), (2, "Bo", "Li", "m", "1 MAIN street ", "00999", day),
              (3, "Cy", "Li", "m", "1 Main Street", "12a", day), (4, "Di", "Li", "m", " \n", "12345", day),
              (5, "Ed", "Li", "m", "1 Máin Street", " 1 ", day), (5, "Ed", "Li", "m", None, "1", day - dt.timedelta(1))]
    details = mailing.postal_details(spark.createDataFrame(people, schemas.CUSTOMERS))
    assert rows(mailing.mailing_list(details).collect()) == rows([
        (1, "Ann", None, "1 Main Street", "00123", 2), (5, "Ed", "Li", "1 Máin Street", "00001", 1)])
    assert rows(mailing.unreachable_customers(details).select("customer_id", "problem").collect()) == [(3, "no zip code"), (4, "no address")]


def test_purge_leaves_no_trace_and_keeps_the_sales(spark):
    source = folder("sf0.001")
    jobs.customers_latest_table(spark, source)
    jobs.export_login_attempts_json(spark, source)
    purged = {r.customer_id for r in jobs.purge_inactive_customers(spark, source).collect()}
    assert purged
    stored, raw = Warehouse(spark), ShopTables(spark, source)
    for name, column in (("customers", "id"), ("login_attempts", "customer_id"), ("orders", "customer_id"), ("finished_orders", "customer_id"),
                         ("successful_logins", "customer_id"), ("_priced_lines", "customer_id"), ("customers_latest", "id")):
        assert not purged & {r[0] for r in stored.table(name).select(column).distinct().collect()}, name
    exported = spark.read.json(stored.path("exports/login_attempts_json")).select("customer_id").distinct()
    assert not purged & {r[0] for r in exported.collect()}
    value = lambda orders: rows(finished_order_value(order_values(priced_lines(orders, raw.order_items, raw.products, raw.coupons))).collect())
    assert value(stored.table("orders")) == value(raw.orders)
    again = privacy.inactive_customers(stored.table("customers"), stored.table("login_attempts"), stored.table("orders"))
    assert again.count() == 0


def test_purge_date_is_a_parameter_and_needs_orders(spark):
    at = dt.datetime(2026, 1, 10)
    people = spark.createDataFrame([(1, at), (2, at)], "id long, exported_at timestamp_ntz")
    logins = spark.createDataFrame([(1, True, at), (3, False, at), (None, True, at)],
                                   "customer_id long, login_successful boolean, attempted_at timestamp_ntz")
    orders = spark.createDataFrame([], "id long, customer_id long, created_at timestamp_ntz")
    assert privacy.inactive_customers(people, logins, orders).count() == 0
    gone = lambda as_of: rows(privacy.inactive_customers(people, logins, orders, as_of).collect())
    assert gone(at + dt.timedelta(180)) == rows([(2, None, 1, 0, 0), (3, None, 0, 1, 0)])
    assert len(gone(at + dt.timedelta(181))) == 3


def test_risks_follow_the_share_of_bad_ends_and_bad_products_and_buyers(spark):
    shop = ShopTables(spark, folder("sf0.1"))
    hidden = F.xxhash64("id", F.lit(3)) % 10 == 0
    decided = shop.orders.where("status IN ('FINISHED', 'CANCELLED', 'REFUNDED')")
    some = decided.withColumn("status", F.when(hidden, "PENDING").otherwise(F.col("status")))
    risk = cancellations.order_cancellation_risk(some, shop.order_items, shop.products).agg(F.avg("risk")).first()[0]
    truth = decided.where(hidden).agg(F.avg((F.col("status") != "FINISHED").cast("int"))).first()[0]
    assert abs(risk / truth - 1) < 0.1
    lines = shop.order_items.join(decided.select(F.col("id").alias("order_id")), "order_id")
    product = lines.groupBy("product_id").agg(F.count_distinct("order_id").alias("n")).orderBy(F.desc("n")).first().product_id
    buyer = decided.where("customer_id IS NOT NULL").groupBy("customer_id").count().orderBy(F.desc("count")).first().customer_id
    having = shop.order_items.where(F.col("product_id") == product).select(F.col("order_id").alias("id")).distinct()
    for members in (having, shop.orders.where(F.col("customer_id") == buyer).select("id")):
        marked = shop.orders.join(members.withColumn("member", F.lit(True)), "id", "left")
        turned = marked.withColumn("status", F.when(F.col("member") & F.col("status").isin("FINISHED", "REFUNDED"), "CANCELLED").otherwise(F.col("status")))
        risks = cancellations.order_cancellation_risk(turned.drop("member"), shop.order_items, shop.products)
        means = {r.member: r.risk for r in risks.join(members.withColumnRenamed("id", "order_id").withColumn("member", F.lit(True)), "order_id", "left")
                 .groupBy("member").agg(F.avg("risk").alias("risk")).collect()}
        assert means[True] > 2 * means[None]


def test_risk_without_decided_orders(spark):
    at = dt.datetime(2026, 1, 10)
    orders = spark.createDataFrame([(1, None, "PENDING", at), (2, 5, "finished", at)], "id long, customer_id long, status string, created_at timestamp_ntz")
    shop = ShopTables(spark, folder("odd"))
    assert cancellations.order_cancellation_risk(orders, shop.order_items, shop.products).collect() == [(1, None, at, 0.5)]
