"""Approximate reports and learned views against exact figures on the small tables."""

import math

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans import orders
from tallyhouse.sources.shop import ShopTables

from .conftest import duck, folder


def test_approx_daily_active_logins_within_five_percent(spark):
    got = {r["day"]: r["active_accounts"] for r in jobs.approx_daily_active_logins(spark, folder("sf0.001")).collect()}
    exact = duck(folder("sf0.001")).execute(
        "SELECT CAST(attempted_at AS DATE), count(DISTINCT customer_id) FROM login_attempts "
        "WHERE login_successful AND customer_id IS NOT NULL GROUP BY 1").fetchall()
    assert set(got) == {d for d, _ in exact}
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact)


def test_approx_quantiles_within_rank_tolerance(spark):
    values = sorted(r[0] for r in jobs.finished_order_value(spark, folder("sf0.001")).select("final_value").collect())
    n = len(values)
    for row in jobs.approx_final_value_quantiles(spark, folder("sf0.001")).collect():
        positions = [i + 1 for i, v in enumerate(values) if v == row["value"]]
        assert any(abs(p - row["fraction"] * n) <= 0.01 * n + 1 for p in positions)


def test_approx_buyers_and_heavy_hitters(spark):
    source = folder("sf0.001")
    got = {r["product_id"]: r["buyers_estimate"] for r in jobs.approx_distinct_buyers_per_product(spark, source).collect()}
    shop = ShopTables(spark, source)
    lines = orders.priced_lines(shop.orders, shop.order_items, shop.products, shop.coupons)
    exact = (lines.select("order_id", "product_id").join(shop.orders.select(F.col("id").alias("order_id"), "customer_id"), "order_id")
             .groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).collect())
    assert {r["product_id"] for r in exact} == set(got)
    assert all(abs(got[r["product_id"]] - r["n"]) <= 0.05 * r["n"] for r in exact)
    units = {r["product_id"]: r["product_purchased"] for r in jobs.best_sellers_table(spark, source).collect()}
    total = sum(u for u in units.values() if u is not None)
    heavy = {r["product_id"] for r in jobs.approx_top_products_by_units(spark, source).collect()}
    assert {p for p, u in units.items() if u is not None and u >= 0.01 * total} <= heavy
    assert all(units[p] >= 0.005 * total for p in heavy)


def test_login_failure_model_beats_chance_on_holdout(spark):
    scored = jobs.login_failure_model(spark, folder("sf0.01")).where("holdout AND login_successful IS NOT NULL")
    rows = [(r["failure_probability"], 0 if r["login_successful"] else 1) for r in scored.collect()]
    positives = [p for p, y in rows if y == 1]
    negatives = [p for p, y in rows if y == 0]
    sample = negatives[:2000]
    wins = sum((p > q) + 0.5 * (p == q) for p in positives[:2000] for q in sample)
    auc = wins / (min(len(positives), 2000) * len(sample))
    assert auc > 0.6


def _sales(spark, rows):
    return spark.createDataFrame(rows, "product_id long, amount long, created_at string").withColumn(
        "created_at", F.to_timestamp_ntz("created_at"))


def test_segments_cover_every_buyer_once(spark):
    segments = jobs.customer_segments(spark, folder("sf0.001"))
    summary = jobs.customer_order_summary(spark, folder("sf0.001"))
    assert segments.count() == summary.count() == segments.select("customer_id").distinct().count()
    assert {r["segment"] for r in segments.select("segment").distinct().collect()} <= set(range(4))


def test_repeat_purchase_interval_matches_brute_force(spark):
    from pyspark.sql import Window

    source = folder("sf0.01")
    got = {r["product_id"]: r for r in jobs.repeat_purchase_interval(spark, source).collect()}
    shop = ShopTables(spark, source)
    lines = orders.priced_lines(shop.orders, shop.order_items, shop.products, shop.coupons)
    bought = (lines.select("order_id", "product_id").distinct()
              .join(shop.orders.where("customer_id IS NOT NULL")
                    .select(F.col("id").alias("order_id"), "customer_id", "created_at"), "order_id"))
    w = Window.partitionBy("customer_id", "product_id").orderBy("created_at", "order_id")
    gaps = (bought.withColumn("prev", F.lag("created_at").over(w)).where("prev IS NOT NULL")
            .select("product_id", "customer_id",
                    (F.expr("timestampdiff(SECOND, prev, created_at)") / 86400.0).alias("days")))
    exact = {r["product_id"]: r for r in gaps.groupBy("product_id").agg(
        F.count_distinct("customer_id").alias("b"), F.count(F.lit(1)).alias("n"), F.avg("days").alias("m"),
        F.collect_list("days").alias("all")).collect()}
    assert set(got) == set(exact)
    for product, row in exact.items():
        mine = got[product]
        assert (mine["repeat_buyers"], mine["repeats"]) == (row["b"], row["n"])
        assert math.isclose(mine["mean_days"], row["m"], rel_tol=1e-9)
        values = sorted(row["all"])
        rank = values.index(mine["median_days"]) + 1 if mine["median_days"] in values else None
        assert rank is not None and abs(rank - 0.5 * len(values)) <= 0.01 * len(values) + 1


def test_exact_percentiles_with_a_coarse_sketch(spark):
    import random
    from decimal import Decimal

    from tallyhouse.plans import distribution

    rng = random.Random(4)
    values = [rng.choice([0, 5, 5, 7, 100]) * 10_000 + rng.randint(0, 3) for _ in range(997)]
    df = spark.createDataFrame([(v,) for v in values], "final_units long")
    ordered = sorted(values)
    for accuracy in (10, 10_000):
        got = {r["fraction"]: r["value"] for r in
               distribution.final_value_percentiles(df, accuracy=accuracy).collect()}
        want = {float(f): ordered[math.ceil(Decimal(f) * len(values)) - 1] / 10_000
                for f in distribution.FRACTIONS}
        assert got == want


def test_exact_percentiles_of_nothing_are_no_rows(spark):
    from tallyhouse.plans import distribution

    empty = spark.createDataFrame([], "final_units long")
    assert distribution.final_value_percentiles(empty).collect() == []
