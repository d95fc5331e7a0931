"""Finished orders, their priced lines and their values after coupons.

A line belongs to a finished order (status exactly ``FINISHED``) and names a known product.
Per line: gross = amount x price; discount = percent x 0.01 x gross when the coupon id is one
that discounts (1 to 10), else 0; net = gross - discount. A discounting id without a coupon
row or percent gives a NULL discount and net, so that line counts in the gross total of its
order but not in the net total. Money is exact, in integer money units (see ``pricing``),
until it is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import pricing
from tallyhouse.operators.partitions import partitioned_by

FINISHED = "FINISHED"


def finished_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``FINISHED`` (case and spaces matter), all columns."""
    return orders.where(F.col("status") == F.lit(FINISHED))


def priced_lines(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                 coupons: DataFrame, bounds: tuple[int, int] = pricing.DISCOUNTING_COUPONS,
                 to_store: bool = False) -> DataFrame:
    """Every line of a finished order with a known product, priced in exact decimals.

    Columns: order_id, customer_id and created_at of the order, product_id, product_name,
    category_id, supplier_id, label, amount, price (as stored), coupon_id, discount_percent,
    and the money columns total_units, discount_units and net_units. Repeated lines stay
    repeated. Order ids are unique.

    The join to orders comes last. It leaves the lines clustered by order, so an aggregate per
    order needs no further shuffle, and it brings the buyer and the time along, so reports need
    not join the orders again. Coupons are a small master table; Spark broadcasts it when its
    size estimate allows.

    A stored table does not keep the clustering. With ``to_store`` the orders are joined first, so
    lines meet them without product details, and lines of other orders get none.
    """
    placed = finished_orders(orders).select(F.col("id").alias("order_id"), "customer_id", "created_at")
    catalogue = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                                "price", pricing.price_cents(F.col("price")).alias("cents"),
                                "category_id", "supplier_id")
    percents = coupons.select(F.col("id").alias("coupon_id"), "discount_percent")
    lines = order_items.select("order_id", "product_id", "amount", "coupon_id")
    if to_store:
        lines = partitioned_by(lines, "order_id").join(placed, "order_id")
    lines = lines.join(catalogue, "product_id").join(percents, "coupon_id", "left")
    if not to_store:
        lines = partitioned_by(lines, "order_id").join(placed, "order_id")
    total = pricing.line_total(F.col("amount"), F.col("cents"))
    discount = pricing.line_discount(F.col("amount"), F.col("cents"), F.col("coupon_id"),
                                     F.col("discount_percent"), bounds)
    return lines.select(
        "order_id", "customer_id", "created_at", "product_id", "product_name", "category_id", "supplier_id",
        pricing.line_label(F.col("product_name"), F.col("amount")).alias("label"),
        "amount", "price", "coupon_id", "discount_percent",
        total.alias("total_units"), discount.alias("discount_units"),
        (total - discount).alias("net_units"))


def order_lines_priced(lines: DataFrame) -> DataFrame:
    """Published form of the priced lines: money as double."""
    return lines.select(
        "order_id", "product_id", "label", "amount", "price", "coupon_id", "discount_percent",
        pricing.to_money(F.col("total_units")).alias("total_value"),
        pricing.to_money(F.col("discount_units")).alias("discount"),
        pricing.to_money(F.col("net_units")).alias("net_value"))


def order_values(lines: DataFrame) -> DataFrame:
    """One row per finished order with at least one priced line, money in exact units.

    ``products_ordered`` lists ``name(amount)`` labels ordered by product id then label;
    totals sum the non-NULL line values (0 when none). ``final_units`` sums line nets and is
    therefore not gross minus discount when a line's discount is NULL. ``customer_id`` and
    ``created_at`` are those of the order.
    """
    zero = F.lit(0).cast("bigint")
    items = F.array_sort(F.collect_list(F.struct("product_id", "label")))
    return lines.groupBy("order_id").agg(
        F.any_value("customer_id").alias("customer_id"), F.any_value("created_at").alias("created_at"),
        F.array_join(F.transform(items, lambda item: item["label"]), ", ").alias("products_ordered"),
        F.coalesce(pricing.money_sum("total_units"), zero).alias("total_units"),
        F.coalesce(pricing.money_sum("discount_units"), zero).alias("discount_units"),
        F.coalesce(pricing.money_sum("net_units"), zero).alias("final_units"))


def finished_order_value(values: DataFrame) -> DataFrame:
    """Published form of the order values: money as double."""
    return values.select("order_id", "products_ordered",
                         pricing.to_money(F.col("total_units")).alias("total_value"),
                         pricing.to_money(F.col("discount_units")).alias("discount"),
                         pricing.to_money(F.col("final_units")).alias("final_value"))


# Reference SQL (DuckDB) for the priced lines, as a CTE over the raw tables.
ORDER_LINES_CTE = """
order_lines AS (
  SELECT i.order_id, i.product_id, p.name AS product_name, p.category_id, p.supplier_id,
         coalesce(p.name, '?') || '(' || coalesce(CAST(i.amount AS VARCHAR), '?') || ')' AS label,
         i.amount, p.price, i.coupon_id, c.discount_percent,
         CAST(i.amount AS DECIMAL(20,0)) * CAST(p.price AS DECIMAL(18,2)) AS total_value,
         CASE WHEN i.coupon_id BETWEEN 1 AND 10
              THEN CAST(c.discount_percent AS DECIMAL(20,0)) * 0.01
                   * (CAST(i.amount AS DECIMAL(20,0)) * CAST(p.price AS DECIMAL(18,2)))
              ELSE 0 END AS discount
  FROM order_items i
  JOIN products p ON p.id = i.product_id
  LEFT JOIN coupons c ON c.id = i.coupon_id
  WHERE i.order_id IN (SELECT id FROM shop_orders WHERE status = 'FINISHED')),
priced AS (SELECT *, total_value - discount AS net_value FROM order_lines)"""

ORDER_VALUES_CTE = ORDER_LINES_CTE + """,
order_values AS (
  SELECT order_id, string_agg(label, ', ' ORDER BY product_id, label) AS products_ordered,
         coalesce(sum(total_value), 0) AS total_value, coalesce(sum(discount), 0) AS discount,
         coalesce(sum(net_value), 0) AS final_value
  FROM priced GROUP BY order_id)"""

FINISHED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE status = 'FINISHED'"

ORDER_LINES_PRICED_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT order_id, product_id, label, amount, price, coupon_id, discount_percent,
       CAST(total_value AS DOUBLE) AS total_value, CAST(discount AS DOUBLE) AS discount,
       CAST(net_value AS DOUBLE) AS net_value
FROM priced"""

FINISHED_ORDER_VALUE_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT order_id, products_ordered, CAST(total_value AS DOUBLE) AS total_value,
       CAST(discount AS DOUBLE) AS discount, CAST(final_value AS DOUBLE) AS final_value
FROM order_values"""
