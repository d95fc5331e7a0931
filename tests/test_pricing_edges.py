"""Order pricing on hand-built rows with the cases the shop data can hold."""

from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import pricing
from tallyhouse.plans import baskets, marts, orders


def _shop(spark):
    # Made-up shop rows for the test, one per case worth checking.
    shop_orders = spark.createDataFrame([
        (10, 1, "FINISHED"), (11, 2, "FINISHED"), (12, 2, "FINISHED"), (13, 3, "finished"),
        (14, 4, "FINISHED"), (15, 1, "FINISHED"), (16, 5, "Finished "), (17, None, None),
    ], "id long, customer_id long, status string").selectExpr(
        "*", "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS created_at")
    items = spark.createDataFrame([
        (10, 100, 2, 1), (10, 101, 1, None), (11, 101, 3, 11), (11, 102, 4, 5), (12, 100, 1, 10),
        (12, 999, 7, None), (13, 103, 5, None), (14, 104, 2, 5), (14, 104, 2, 5), (10, 100, None, 2),
        (11, 105, 1, 7), (12, 102, 0, 12), (12, 102, -1, None),
    ], "order_id long, product_id long, amount long, coupon_id long")
    products = spark.createDataFrame([
        (100, "Pen", 10.0), (101, "Ink", 20.0), (102, "Pad", 5.0), (103, "Mug", 8.0),
        (104, None, 4.0), (105, "Cup", None),
    ], "id long, name string, price double").selectExpr("*", "1L AS category_id", "1L AS supplier_id")
    coupons = spark.createDataFrame([(1, 10), (2, 20), (5, 50), (10, 100), (11, 50), (12, None)],
                                    "id long, discount_percent long")
    return shop_orders, items, products, coupons


def test_order_values_cover_coupon_and_null_rules(spark):
    shop_orders, items, products, coupons = _shop(spark)
    lines = orders.priced_lines(shop_orders, items, products, coupons)
    values = {r["order_id"]: r for r in orders.finished_order_value(orders.order_values(lines)).collect()}
    assert set(values) == {10, 11, 12, 14}  # 13 and 16 are not FINISHED exactly; 15 has no lines
    # 10: Pen(2) coupon 1 -> 2 off; Pen(?) NULL amount -> NULL total, coupon 2 gives NULL discount.
    assert values[10]["products_ordered"] == "Pen(2), Pen(?), Ink(1)"
    assert (values[10]["total_value"], values[10]["discount"], values[10]["final_value"]) == (40.0, 2.0, 38.0)
    # 11: coupon 11 exists but does not discount; coupon 5 halves Pad; Cup has no price.
    assert values[11]["products_ordered"] == "Ink(3), Pad(4), Cup(1)"
    assert (values[11]["total_value"], values[11]["discount"], values[11]["final_value"]) == (80.0, 10.0, 70.0)
    # 12: coupon 10 is 100 %; coupon 12 has no percent, so its line leaves the net total.
    assert values[12]["products_ordered"] == "Pen(1), Pad(-1), Pad(0)"
    assert (values[12]["total_value"], values[12]["discount"], values[12]["final_value"]) == (5.0, 10.0, -5.0)
    # 14: a repeated line counts twice; a nameless product prints as '?'.
    assert values[14]["products_ordered"] == "?(2), ?(2)"
    assert values[14]["final_value"] == 8.0


def test_best_sellers_and_units(spark):
    shop_orders, items, products, coupons = _shop(spark)
    lines = orders.priced_lines(shop_orders, items, products, coupons)
    sellers = {r["product_id"]: r["product_purchased"] for r in marts.best_sellers(lines).collect()}
    assert sellers == {100: 3, 101: 4, 102: 3, 104: 4, 105: 1}


def test_money_is_exact_units_until_published(spark):
    shop_orders, items, products, coupons = _shop(spark)
    lines = orders.priced_lines(shop_orders, items, products, coupons)
    row = lines.where("order_id = 10 AND amount = 2").first()
    assert (row["total_units"], row["discount_units"], row["net_units"]) == (200_000, 20_000, 180_000)
    published = orders.order_lines_priced(lines).where("order_id = 10 AND amount = 2").first()
    assert (published["total_value"], published["discount"], published["net_value"]) == (20.0, 2.0, 18.0)


def test_price_cents_round_trip_awkward_doubles(spark):
    df = spark.createDataFrame([(19.99,), (0.07,), (1234567.89,), (None,)], "price double")
    got = [r[0] for r in df.select(pricing.price_cents(df.price)).collect()]
    assert got == [1999, 7, 123456789, None]
    back = [r[0] for r in spark.createDataFrame([(Decimal("19.99") * 10000,)], "u decimal(18,0)")
            .select(pricing.to_money(F.col("u").cast("bigint"))).collect()]
    assert back == [19.99]


def test_pairs_match_brute_force(spark):
    shop_orders, items, products, coupons = _shop(spark)
    lines = orders.priced_lines(shop_orders, items, products, coupons)
    got = baskets.product_pair_copurchase(lines, min_orders=1).collect()
    assert sorted(tuple(r) for r in got) == [(100, 101, 1), (100, 102, 1), (101, 102, 1), (101, 105, 1), (102, 105, 1)]
