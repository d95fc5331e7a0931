"""Sales reports over the priced lines and order values of finished orders.

Every report aggregates before it joins to a dimension, so the shuffle carries one partial
row per key and input partition, and a hot product, supplier or buyer cannot flood a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import pricing
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.plans.marts import supplier_units
from tallyhouse.plans.orders import ORDER_VALUES_CTE, finished_orders




def _money_sum(name: str) -> F.Column:
    return pricing.to_money(F.coalesce(pricing.money_sum(name), F.lit(0)))


def coupon_usage(lines: DataFrame) -> DataFrame:
    """Per coupon id used on priced lines: lines, orders, units, gross and discount granted."""
    return (lines.where(F.col("coupon_id").isNotNull())
            .groupBy("coupon_id").agg(
                F.count(F.lit(1)).alias("line_count"),
                F.count_distinct("order_id").alias("order_count"),
                F.sum("amount").alias("units"),
                _money_sum("total_units").alias("gross_value"),
                _money_sum("discount_units").alias("discount_value"))
            .select("coupon_id", pricing.coupon_discounts(F.col("coupon_id")).alias("discounting"),
                    "line_count", "order_count", "units", "gross_value", "discount_value"))


def supplier_revenue(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Gross, discount and net per supplier id on the lines; NULL supplier is its own row."""
    totals = lines.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("amount").alias("units"),
        _money_sum("total_units").alias("gross_value"), _money_sum("discount_units").alias("discount"),
        _money_sum("net_units").alias("net_value"))
    names = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    return totals.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "line_count", "units", "gross_value", "discount", "net_value")


def category_sales(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Units, orders and net value per category id on the lines; NULL category is its own row."""
    totals = lines.groupBy("category_id").agg(
        F.count_distinct("order_id").alias("order_count"), F.sum("amount").alias("units"),
        _money_sum("net_units").alias("net_value"))
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return totals.join(names, "category_id", "left").select(
        "category_id", "category_name", "order_count", "units", "net_value")


def supplier_category_units(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Units and net value per (supplier, category) pair; lines missing either are left out."""
    totals = (lines.where(F.col("supplier_id").isNotNull() & F.col("category_id").isNotNull())
              .groupBy("supplier_id", "category_id").agg(
                  F.sum("amount").alias("units"), _money_sum("net_units").alias("net_value")))
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    return totals.join(names, "category_id", "left").select(
        "supplier_id", "category_id", "category_name", "units", "net_value")


def top_products_by_revenue(lines: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` products with the highest net value (ties by product id), numbered.

    ``orderBy().limit()`` runs as a per-partition top-k merged once, so only ``limit`` rows
    per partition move; the numbering window then sees at most ``limit`` rows.
    """
    totals = lines.groupBy("product_id", "product_name").agg(
        F.coalesce(pricing.money_sum("net_units"), F.lit(0)).alias("net"), F.sum("amount").alias("units"))
    top = totals.orderBy(F.col("net").desc(), F.col("product_id").asc()).limit(limit)
    window = Window.orderBy(F.col("net").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(window).cast("int").alias("position"), "product_id",
                      "product_name", "units", pricing.to_money(F.col("net")).alias("net_value"))


def top_suppliers_per_country(suppliers: DataFrame, products: DataFrame, sellers: DataFrame,
                              per_country: int = 3) -> DataFrame:
    """The best-selling suppliers of each country text, suppliers without sales counting 0."""
    units = supplier_units(sellers, products)
    ranked = (suppliers.where(F.col("country").isNotNull())
              .select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"), "country")
              .join(units, "supplier_id", "left")
              .withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("bigint")))
    top = top_n_per_group(ranked, ["country"], [F.col("units").desc(), F.col("supplier_id").asc()],
                          per_country)
    return top.select("country", F.col("position").cast("int"), "supplier_id", "supplier_name", "units")


def customer_order_summary(orders: DataFrame, values: DataFrame) -> DataFrame:
    """Per buyer of finished orders: counts, first and last order, spend, average order value."""
    valued = values.select("order_id", "final_units", F.lit(1).alias("valued"))
    per_order = (finished_orders(orders).where(F.col("customer_id").isNotNull())
                 .select(F.col("id").alias("order_id"), "customer_id", "created_at")
                 .join(valued, "order_id", "left"))
    summary = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("finished_orders"), F.count("valued").alias("valued_orders"),
        F.min("created_at").alias("first_order_at"), F.max("created_at").alias("last_order_at"),
        F.coalesce(pricing.money_sum("final_units"), F.lit(0)).alias("spend"))
    spend = pricing.to_money(F.col("spend"))
    return summary.select(
        "customer_id", "finished_orders", "valued_orders", "first_order_at", "last_order_at",
        spend.alias("spend"),
        F.when(F.col("valued_orders") > 0, spend / F.col("valued_orders")).alias("average_order_value"))


def monthly_revenue(values: DataFrame) -> DataFrame:
    """Orders and money of valued finished orders per 'YYYY-MM' month of placement."""
    return (values.groupBy(F.date_format("created_at", "yyyy-MM").alias("month")).agg(
                F.count(F.lit(1)).alias("orders"),
                *[pricing.to_money(pricing.money_sum(f"{c}_units")).alias(name) for c, name in
                  (("total", "total_value"), ("discount", "discount"), ("final", "final_value"))]))


def daily_revenue_running_total(values: DataFrame) -> DataFrame:
    """Daily net value with a running total; the window sees one row per calendar day."""
    days = (values.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), pricing.money_sum("final_units").alias("net")))
    running = F.sum("net").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.select("day", "orders", pricing.to_money(F.col("net")).alias("final_value"),
                       pricing.to_money(running).alias("running_final_value"))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many valued orders have each number of priced lines (repeats counted)."""
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return sizes.groupBy("line_count").agg(F.count(F.lit(1)).alias("orders"))


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per raw status text, exposing casing and spacing variants; NULL is its own row."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def unresolved_coupon_lines(lines: DataFrame) -> DataFrame:
    """Lines whose discounting coupon has no row or no percent, so they drop out of net value."""
    return (lines.where(pricing.coupon_discounts(F.col("coupon_id")) & F.col("discount_percent").isNull())
            .groupBy("coupon_id").agg(
                F.count(F.lit(1)).alias("line_count"), F.count_distinct("order_id").alias("order_count"),
                _money_sum("total_units").alias("gross_value")))


def finished_orders_without_value(orders: DataFrame, order_items: DataFrame,
                                  values: DataFrame) -> DataFrame:
    """Finished orders with no value row: no lines at all, or only lines of unknown products."""
    with_lines = order_items.select("order_id").distinct().withColumn("has_lines", F.lit(True))
    return (finished_orders(orders)
            .select(F.col("id").alias("order_id"), "customer_id", "created_at")
            .join(values.select("order_id"), "order_id", "left_anti")
            .join(with_lines, "order_id", "left")
            .select("order_id", "customer_id", "created_at",
                    F.when(F.col("has_lines"), F.lit("no_known_product")).otherwise(F.lit("no_lines"))
                    .alias("reason")))


def coupon_effectiveness(lines: DataFrame) -> DataFrame:
    """Basket size and value of valued orders per coupon used, against orders without one.

    An order counts once under every coupon id on its priced lines; orders whose lines carry
    no coupon form the NULL row. Per row: orders, and the mean number of priced lines, net
    value and discount per order.
    """
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(pricing.money_sum("net_units"), F.lit(0)).alias("net"),
        F.coalesce(pricing.money_sum("discount_units"), F.lit(0)).alias("off"),
        F.collect_set("coupon_id").alias("coupons"))
    tagged = per_order.select(
        "order_id", "lines", "net", "off",
        F.explode_outer(F.when(F.size("coupons") > 0, F.col("coupons"))).alias("coupon_id"))
    grouped = tagged.groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
        pricing.money_sum("net").alias("net"), pricing.money_sum("off").alias("off"))
    return grouped.select(
        "coupon_id", "orders", (F.col("lines") / F.col("orders")).alias("avg_lines"),
        (pricing.to_money(F.col("net")) / F.col("orders")).alias("avg_final_value"),
        (pricing.to_money(F.col("off")) / F.col("orders")).alias("avg_discount"))


# Reference SQL (DuckDB) for the reports.
COUPON_USAGE_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT coupon_id, coupon_id BETWEEN 1 AND 10 AS discounting, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, sum(amount) AS units,
       CAST(coalesce(sum(total_value), 0) AS DOUBLE) AS gross_value,
       CAST(coalesce(sum(discount), 0) AS DOUBLE) AS discount_value
FROM priced WHERE coupon_id IS NOT NULL GROUP BY coupon_id"""

SUPPLIER_REVENUE_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT l.supplier_id, s.name AS supplier_name, l.line_count, l.units, l.gross_value, l.discount, l.net_value
FROM (SELECT supplier_id, count(*) AS line_count, sum(amount) AS units,
             CAST(coalesce(sum(total_value), 0) AS DOUBLE) AS gross_value,
             CAST(coalesce(sum(discount), 0) AS DOUBLE) AS discount,
             CAST(coalesce(sum(net_value), 0) AS DOUBLE) AS net_value
      FROM priced GROUP BY supplier_id) l
LEFT JOIN suppliers s ON s.id = l.supplier_id"""

CATEGORY_SALES_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT l.category_id, k.name AS category_name, l.order_count, l.units, l.net_value
FROM (SELECT category_id, count(DISTINCT order_id) AS order_count, sum(amount) AS units,
             CAST(coalesce(sum(net_value), 0) AS DOUBLE) AS net_value
      FROM priced GROUP BY category_id) l
LEFT JOIN product_categories k ON k.id = l.category_id"""

SUPPLIER_CATEGORY_UNITS_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT l.supplier_id, l.category_id, k.name AS category_name, l.units, l.net_value
FROM (SELECT supplier_id, category_id, sum(amount) AS units,
             CAST(coalesce(sum(net_value), 0) AS DOUBLE) AS net_value
      FROM priced WHERE supplier_id IS NOT NULL AND category_id IS NOT NULL
      GROUP BY supplier_id, category_id) l
LEFT JOIN product_categories k ON k.id = l.category_id"""

TOP_PRODUCTS_BY_REVENUE_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY net DESC, product_id) AS INTEGER) AS position,
       product_id, product_name, units, CAST(net AS DOUBLE) AS net_value
FROM (SELECT product_id, product_name, coalesce(sum(net_value), 0) AS net, sum(amount) AS units
      FROM priced GROUP BY product_id, product_name)
ORDER BY net DESC, product_id LIMIT 100"""

TOP_SUPPLIERS_PER_COUNTRY_SQL = "WITH " + ORDER_VALUES_CTE + """,
sold AS (SELECT product_id, sum(amount) AS units FROM priced GROUP BY product_id),
per_supplier AS (
  SELECT p.supplier_id, sum(s.units) AS units FROM sold s JOIN products p ON p.id = s.product_id
  GROUP BY p.supplier_id),
ranked AS (
  SELECT s.country, s.id AS supplier_id, s.name AS supplier_name,
         CAST(coalesce(u.units, 0) AS BIGINT) AS units,
         row_number() OVER (PARTITION BY s.country ORDER BY coalesce(u.units, 0) DESC, s.id) AS position
  FROM suppliers s LEFT JOIN per_supplier u ON u.supplier_id = s.id WHERE s.country IS NOT NULL)
SELECT country, CAST(position AS INTEGER) AS position, supplier_id, supplier_name, units
FROM ranked WHERE position <= 3"""

CUSTOMER_ORDER_SUMMARY_SQL = "WITH " + ORDER_VALUES_CTE + """,
per_buyer AS (
  SELECT o.customer_id, count(*) AS finished_orders, count(v.order_id) AS valued_orders,
         min(o.created_at) AS first_order_at, max(o.created_at) AS last_order_at,
         CAST(coalesce(sum(v.final_value), 0) AS DOUBLE) AS spend
  FROM shop_orders o LEFT JOIN order_values v ON v.order_id = o.id
  WHERE o.status = 'FINISHED' AND o.customer_id IS NOT NULL GROUP BY o.customer_id)
SELECT *, CASE WHEN valued_orders > 0 THEN spend / valued_orders END AS average_order_value
FROM per_buyer"""

MONTHLY_REVENUE_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT strftime(o.created_at, '%Y-%m') AS month, count(*) AS orders,
       CAST(sum(v.total_value) AS DOUBLE) AS total_value, CAST(sum(v.discount) AS DOUBLE) AS discount,
       CAST(sum(v.final_value) AS DOUBLE) AS final_value
FROM order_values v JOIN shop_orders o ON o.id = v.order_id GROUP BY 1"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = "WITH " + ORDER_VALUES_CTE + """,
days AS (SELECT CAST(o.created_at AS DATE) AS day, count(*) AS orders, sum(v.final_value) AS net
         FROM order_values v JOIN shop_orders o ON o.id = v.order_id GROUP BY 1)
SELECT day, orders, CAST(net AS DOUBLE) AS final_value,
       CAST(sum(net) OVER (ORDER BY day) AS DOUBLE) AS running_final_value
FROM days"""

BASKET_SIZE_DISTRIBUTION_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT line_count, count(*) AS orders
FROM (SELECT order_id, count(*) AS line_count FROM priced GROUP BY order_id) GROUP BY line_count"""

ORDER_STATUS_COUNTS_SQL = "SELECT status, count(*) AS orders FROM shop_orders GROUP BY status"

UNRESOLVED_COUPON_LINES_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT coupon_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(coalesce(sum(total_value), 0) AS DOUBLE) AS gross_value
FROM priced WHERE coupon_id BETWEEN 1 AND 10 AND discount_percent IS NULL GROUP BY coupon_id"""

FINISHED_ORDERS_WITHOUT_VALUE_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT o.id AS order_id, o.customer_id, o.created_at,
       CASE WHEN o.id IN (SELECT order_id FROM order_items) THEN 'no_known_product'
            ELSE 'no_lines' END AS reason
FROM shop_orders o
WHERE o.status = 'FINISHED' AND o.id NOT IN (SELECT order_id FROM order_values)"""

COUPON_EFFECTIVENESS_SQL = "WITH " + ORDER_VALUES_CTE + """,
per_order AS (SELECT order_id, count(*) AS lines, coalesce(sum(net_value), 0) AS net,
                     coalesce(sum(discount), 0) AS off FROM priced GROUP BY order_id),
tags AS (SELECT DISTINCT order_id, coupon_id FROM priced WHERE coupon_id IS NOT NULL
         UNION ALL
         SELECT order_id, NULL FROM per_order
         WHERE order_id NOT IN (SELECT order_id FROM priced WHERE coupon_id IS NOT NULL))
SELECT t.coupon_id, count(*) AS orders, sum(p.lines) / count(*) AS avg_lines,
       CAST(sum(p.net) AS DOUBLE) / count(*) AS avg_final_value,
       CAST(sum(p.off) AS DOUBLE) / count(*) AS avg_discount
FROM tags t JOIN per_order p ON p.order_id = t.order_id GROUP BY t.coupon_id"""
