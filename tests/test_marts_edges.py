"""The derived shop tables on hand-built rows: ties, repeated ids, missing links."""

from pyspark.sql import functions as F

from tallyhouse.plans import marts, orders


def _tables(spark):
    # Made-up shop rows for the test, one per case worth checking.
    customers = spark.createDataFrame([
        (1, "Ana", "Lee"), (2, "Bo", None), (3, "Cy", "Ng"), (4, "Di", "Oz"), (2, "Bo", "Two"),
    ], "id long, first_name string, last_name string").selectExpr(
        "*", "'F' AS gender", "'street' AS address", "'00123' AS zip_code")
    logins = spark.createDataFrame([
        (1, True), (1, True), (2, True), (2, True), (3, True), (3, None), (4, False), (99, True), (None, True),
    ], "customer_id long, login_successful boolean")
    shop_orders = spark.createDataFrame([(10, 1, "FINISHED"), (11, 2, "FINISHED"), (14, 4, "FINISHED")],
                                        "id long, customer_id long, status string").selectExpr(
        "*", "TIMESTAMP_NTZ '2026-01-01 00:00:00' AS created_at")
    items = spark.createDataFrame([(10, 100, 2, None), (11, 101, 3, None), (14, 100, 1, None)],
                                  "order_id long, product_id long, amount long, coupon_id long")
    products = spark.createDataFrame([
        (100, "Pen", 10.0, 2, 1), (101, "Ink", 20.0, 1, 1), (102, "Pad", 5.0, 9, 1),
        (103, "Mug", 8.0, 2, 2), (104, "Cup", 4.0, None, 3), (105, "Box", 1.0, 1, None),
    ], "id long, name string, price double, category_id long, supplier_id long")
    coupons = spark.createDataFrame([], "id long, discount_percent long")
    categories = spark.createDataFrame([(1, "Office"), (2, "Home"), (9, None)], "id long, name string")
    suppliers = spark.createDataFrame([(1, "Acme", "ID"), (2, "Bolt", None), (3, "Core", "SG")],
                                      "id long, name string, country string")
    return customers, logins, shop_orders, items, products, coupons, categories, suppliers


def test_login_counts_and_ranking(spark):
    customers, logins, shop_orders, items, products, coupons, *_ = _tables(spark)
    counts = marts.customer_login_count(marts.successful_logins(logins), customers)
    assert sorted(((r["customer_id"], r["login_count"], r["last_name"]) for r in counts.collect()), key=repr) == sorted(
        [(1, 2, "Lee"), (2, 2, None), (2, 2, "Two"), (3, 1, "Ng")], key=repr)
    lines = orders.priced_lines(shop_orders, items, products, coupons)
    ranked = marts.best_customers(counts, customers, lines)
    got = sorted(((r["rank"], r["customer_id"], r["last_name"], r["total_purchase"]) for r in ranked.collect()),
                 key=lambda row: row[0])
    # Customer 2 has two rows, so 2 x 2 rows; spend 60 beats 20 at equal logins; NULL names sort first.
    assert got == [(1, 2, None, 60.0), (2, 2, None, 60.0), (3, 2, "Two", 60.0), (4, 2, "Two", 60.0),
                   (5, 1, "Lee", 20.0), (6, 3, "Ng", 0.0)]
    by_logins = marts.best_customers(counts, customers, lines, marts.LOGIN_ORDER)
    assert [r["customer_id"] for r in by_logins.orderBy("rank").collect()] == [1, 2, 2, 2, 2, 3]


def test_supplier_profiles(spark):
    customers, logins, shop_orders, items, products, coupons, categories, suppliers = _tables(spark)
    sellers = marts.best_sellers(orders.priced_lines(shop_orders, items, products, coupons))
    profiles = {r["supplier_id"]: tuple(r) for r in
                marts.best_suppliers(suppliers, products, categories, sellers).collect()}
    # Acme: Home and Office tie at one product each (Pad's category has no name), so the lower id
    # wins; Bolt has no sales; Core has no categorised product and is absent.
    assert profiles == {1: (1, "Acme", "ID", "Office", 6), 2: (2, "Bolt", None, "Home", 0)}
    assert sellers.where(F.col("product_id") == 100).first()["product_purchased"] == 3


def test_quarantine_reasons_in_order(spark):
    from tallyhouse.plans import quality

    # Made-up order lines, one per rejection reason, plus a repeated clean line.
    shop_orders = spark.createDataFrame([(1, 1, "FINISHED")], "id long, customer_id long, status string")
    products = spark.createDataFrame([(10, "Pen", 1.0)], "id long, name string, price double")
    coupons = spark.createDataFrame([(5, 10)], "id long, discount_percent long")
    items = spark.createDataFrame([
        (2, 99, 0, 7), (1, 99, 0, 7), (1, 10, 0, 7), (1, 10, None, None), (1, 10, 2, 7),
        (1, 10, 2, 5), (1, 10, 2, 5), (1, 10, 1, None)],
        "order_id long, product_id long, amount long, coupon_id long")
    got = sorted((tuple(r) for r in quality.classify_order_items(items, shop_orders, products, coupons).collect()),
                 key=repr)
    assert got == sorted([
        (2, 99, 0, 7, "unknown_order"), (1, 99, 0, 7, "unknown_product"), (1, 10, 0, 7, "bad_amount"),
        (1, 10, None, None, "bad_amount"), (1, 10, 2, 7, "unknown_coupon"), (1, 10, 2, 5, None),
        (1, 10, 2, 5, None), (1, 10, 1, None, None)], key=repr)
