"""Physical plans of the core tables, and properties that must not depend on layout."""

import contextlib
import io
import tempfile

from tallyhouse.plans import marts, orders
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.shop import ShopTables

from .conftest import folder, rows

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _core(shop):
    lines = orders.priced_lines(shop.orders, shop.order_items, shop.products, shop.coupons)
    values = orders.order_values(lines)
    counts = marts.customer_login_count(marts.successful_logins(shop.login_attempts), shop.customers)
    sellers = marts.best_sellers(lines)
    return {
        "finished_orders": orders.finished_orders(shop.orders),
        "successful_logins": marts.successful_logins(shop.login_attempts),
        "customer_login_count": counts,
        "finished_order_value": orders.finished_order_value(values),
        "best_sellers": sellers,
        "best_suppliers": marts.best_suppliers(shop.suppliers, shop.products, shop.product_categories, sellers),
    }


def test_core_tables_run_without_python_or_single_partition_moves(spark):
    for name, df in _core(ShopTables(spark, folder("sf0.001"))).items():
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), name
        assert "SinglePartition" not in plan, name


def test_status_filter_reaches_parquet(spark):
    plan = _plan(orders.finished_orders(ShopTables(spark, folder("sf0.001")).orders))
    assert "EqualTo(status,FINISHED)" in plan
    assert "ReadSchema: struct<id:bigint,customer_id:bigint,status:string,created_at:timestamp_ntz>" in plan


def test_values_do_not_depend_on_partitioning(spark):
    shop = ShopTables(spark, folder("sf0.001"))
    base = orders.finished_order_value(orders.order_values(
        orders.priced_lines(shop.orders, shop.order_items, shop.products, shop.coupons)))
    spread = orders.finished_order_value(orders.order_values(orders.priced_lines(
        shop.orders.repartition(7), shop.order_items.repartition(11, "product_id"),
        shop.products.repartition(3), shop.coupons)))
    assert rows(base.collect()) == rows(spread.collect())


def test_replacing_twice_leaves_one_copy(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    shop = ShopTables(spark, folder("sf0.001"))
    first = warehouse.replace("finished_orders", orders.finished_orders(shop.orders)).count()
    second = warehouse.replace("finished_orders", orders.finished_orders(shop.orders)).count()
    assert first == second == orders.finished_orders(shop.orders).count()


def test_a_plan_may_not_replace_its_own_input(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    shop = ShopTables(spark, folder("sf0.001"))
    stored = warehouse.replace("orders", shop.orders)
    try:
        warehouse.replace("orders", stored.where("status = 'FINISHED'"))
    except ValueError:
        return
    raise AssertionError("overwriting an input table was allowed")


def test_net_is_gross_minus_discount_when_every_coupon_resolves(spark):
    from pyspark.sql import functions as F

    shop = ShopTables(spark, folder("odd"))
    lines = orders.priced_lines(shop.orders, shop.order_items, shop.products, shop.coupons)
    unresolved = lines.where(F.col("discount_units").isNull() | F.col("total_units").isNull()).select("order_id")
    values = orders.order_values(lines).join(unresolved, "order_id", "left_anti")
    mismatched = values.where(F.col("total_units") - F.col("discount_units") != F.col("final_units"))
    assert values.count() > 0 and mismatched.count() == 0


def test_warehouse_sql_reads_stored_tables(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    shop = ShopTables(spark, folder("sf0.001"))
    warehouse.replace("finished_orders", orders.finished_orders(shop.orders))
    got = warehouse.sql("SELECT count(*) AS n FROM finished_orders WHERE customer_id IS NOT NULL",
                        "finished_orders").first()["n"]
    assert got == orders.finished_orders(shop.orders).where("customer_id IS NOT NULL").count()


def test_order_values_need_one_shuffle_of_lines_by_order(spark):
    shop = ShopTables(spark, folder("sf0.001"))
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(orders.order_values(orders.priced_lines(
            shop.orders, shop.order_items, shop.products, shop.coupons)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # Lines and orders meet by order id; the aggregate finds them in place.
    assert plan.count("Arguments: hashpartitioning(order_id#") + plan.count("Arguments: hashpartitioning(id#") <= 4
    assert plan.count("Arguments: hashpartitioning(order_id#") == 2
