"""Rebuilding the whole warehouse: eight loads, then seven derived tables in dependency order.

Every derived table is computed from the stored tables it depends on, never from the one it
replaces. Each finished step leaves a marker under the run's id, so a run restarted with the
same id skips what it already stored; a new id rebuilds everything. Either way every table is
replaced whole, so re-running never doubles rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans import marts, orders
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.files import list_files

LOADS = ("customers", "login_attempts", "orders", "order_items", "coupons", "products",
         "product_categories", "suppliers")


# Intermediate tables a refresh stores for its own later steps; they are not reported.
STAGING = ("_priced_lines",)
# Derived tables that hold customer ids or details.
NAMING_CUSTOMERS = ("finished_orders", "successful_logins", "customer_login_count", "_priced_lines", "best_customers")


def derived_steps(table: Callable[[str], DataFrame]) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The derived tables in an order where every input is stored before it is read by ``table``.

    The priced order lines feed the order values, the best customers and the best sellers; they
    are stored once, so the largest join of the refresh runs once.
    """
    return [
        ("finished_orders", lambda: orders.finished_orders(table("orders"))),
        ("successful_logins", lambda: marts.successful_logins(table("login_attempts"))),
        ("customer_login_count", lambda: marts.customer_login_count(
            table("successful_logins"), table("customers"))),
        ("_priced_lines", lambda: orders.priced_lines(table("finished_orders"), table("order_items"),
                                                      table("products"), table("coupons"), to_store=True)),
        ("finished_order_value", lambda: orders.finished_order_value(
            orders.order_values(table("_priced_lines")))),
        ("best_customers", lambda: marts.best_customers(
            table("customer_login_count"), table("customers"), table("_priced_lines"))),
        ("best_sellers", lambda: marts.best_sellers(table("_priced_lines"))),
        ("best_suppliers", lambda: marts.best_suppliers(
            table("suppliers"), table("products"), table("product_categories"),
            table("best_sellers"))),
    ]


def refresh_all_tables(spark: SparkSession, loaders: dict[str, Callable[[], DataFrame]],
                       warehouse: Warehouse, run_id: str) -> DataFrame:
    """Run every load and derived step not yet done in ``run_id``; report the stored row counts."""
    steps = [(name, loaders[name]) for name in LOADS] + derived_steps(warehouse.table)
    log = f"{warehouse.root}/_refresh/{run_id}"
    done = {path.rstrip("/").split("/")[-2] for path in list_files(spark, f"{log}/*/part-*")}
    for name, build in steps:
        if name in done:
            continue
        stored = warehouse.replace(name, build())
        spark.createDataFrame([(name,)], "table_name string").coalesce(1).write.mode("overwrite") \
            .json(f"{log}/{name}")
        del stored
    counts = [warehouse.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name, _ in steps
              if name not in STAGING]
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    return report


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"


# Reference SQL (DuckDB): the row count each table must hold after a refresh.
REFRESH_ALL_TABLES_SQL = " UNION ALL ".join(
    [_count(name, f"SELECT * FROM {'shop_orders' if name == 'orders' else name}") for name in LOADS]
    + [_count("finished_orders", orders.FINISHED_ORDERS_SQL),
       _count("successful_logins", marts.SUCCESSFUL_LOGINS_SQL),
       _count("customer_login_count", marts.CUSTOMER_LOGIN_COUNT_SQL),
       _count("finished_order_value", orders.FINISHED_ORDER_VALUE_SQL),
       _count("best_customers", marts.BEST_CUSTOMERS_SQL),
       _count("best_sellers", marts.BEST_SELLERS_SQL),
       _count("best_suppliers", marts.BEST_SUPPLIERS_SQL)])
