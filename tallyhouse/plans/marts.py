"""The shop's derived tables: logins, customer ranking, best sellers and supplier profiles.

Two chains feed each other: successful logins -> login counts -> customer ranking, and
finished orders -> order values -> best sellers -> supplier profiles; order values also give
the ranking its spend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import pricing
from tallyhouse.operators.ranking import global_row_number, top_n_per_group
from tallyhouse.plans.orders import ORDER_VALUES_CTE

# Ranking keys: logins, then spend, then id; names only order rows that are otherwise equal.
SPEND_ORDER = ("login_count DESC", "total_purchase DESC", "customer_id ASC")
# The ranking the original jobs produce in effect: spend never breaks a tie.
LOGIN_ORDER = ("login_count DESC", "customer_id ASC")
_NAME_ORDER = ("first_name ASC NULLS FIRST", "last_name ASC NULLS FIRST")


def successful_logins(login_attempts: DataFrame) -> DataFrame:
    """Attempts whose outcome is true; NULL and false outcomes are dropped, re-sends kept."""
    return login_attempts.where(F.col("login_successful"))


def customer_login_count(successful: DataFrame, customers: DataFrame) -> DataFrame:
    """Successful logins per customer id, joined to every customers row with that id.

    The count is aggregated before the join (partially, on the map side), so an account that
    holds a large share of the attempts costs one row per partition in the shuffle.
    """
    counts = (successful.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("login_count")))
    details = customers.select(F.col("id").alias("customer_id"), "first_name", "last_name",
                               "gender", "address", "zip_code")
    return counts.join(details, "customer_id").select(
        "customer_id", "login_count", "first_name", "last_name", "gender", "address", "zip_code")


def customer_spend(lines: DataFrame) -> DataFrame:
    """Exact net spend per buyer, in money units, over the priced lines of finished orders."""
    return lines.groupBy("customer_id").agg(pricing.money_sum("net_units").alias("spend"))


def _sort_columns(keys: tuple[str, ...]) -> list[Column]:
    columns = []
    for key in keys + _NAME_ORDER:
        name, *direction = key.split(" ", 1)
        spec = (direction[0] if direction else "ASC").upper()
        column = F.col(name)
        columns.append({"ASC": column.asc_nulls_first(), "DESC": column.desc_nulls_last(),
                        "ASC NULLS FIRST": column.asc_nulls_first()}[spec])
    return columns


def best_customers(login_counts: DataFrame, customers: DataFrame, lines: DataFrame,
                   order: tuple[str, ...] = SPEND_ORDER) -> DataFrame:
    """Customers who logged in, ranked 1..N without gaps by ``order``.

    Each login-count row is paired with every customers row of its id (k rows give k x k);
    names come from the paired row. Spend is 0 for customers without valued orders; buyers
    who never logged in are absent. The rank is computed without a single-task window.
    """
    names = customers.select(F.col("id").alias("customer_id"), "first_name", "last_name")
    rows = (login_counts.select("customer_id", "login_count").join(names, "customer_id")
            .join(customer_spend(lines), "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "login_count",
                    F.coalesce(F.col("spend"), F.lit(0).cast("bigint")).alias("total_purchase")))
    ranked = global_row_number(rows, _sort_columns(order), "rank")
    return ranked.select("customer_id", "first_name", "last_name", "login_count",
                         pricing.to_money(F.col("total_purchase")).alias("total_purchase"),
                         "rank")


def best_sellers(lines: DataFrame) -> DataFrame:
    """Units sold per product over the priced lines of finished orders.

    A priced line always belongs to a valued order, so no join back to the order values is
    needed. NULL amounts are skipped; a product whose amounts are all NULL gets NULL.
    """
    return (lines.groupBy("product_id", "product_name")
            .agg(F.sum("amount").cast("bigint").alias("product_purchased"))
            .select("product_id", "product_name", "product_purchased"))


def supplier_forte(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each supplier's category with the most catalogue products; ties go to the lowest id.

    Only products with a supplier and a category that has a name count.
    """
    named = categories.where(F.col("name").isNotNull()).select(
        F.col("id").alias("category_id"), F.col("name").alias("forte"))
    counts = (products.where(F.col("supplier_id").isNotNull())
              .select("supplier_id", "category_id").join(named, "category_id")
              .groupBy("supplier_id", "category_id", "forte").agg(F.count(F.lit(1)).alias("n")))
    top = top_n_per_group(counts, ["supplier_id"], [F.col("n").desc(), F.col("category_id").asc()], 1)
    return top.select("supplier_id", "forte")


def supplier_units(sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per supplier over all its products, categorised or not."""
    owners = products.select(F.col("id").alias("product_id"), "supplier_id")
    return (sellers.select("product_id", "product_purchased").join(owners, "product_id")
            .groupBy("supplier_id").agg(F.sum("product_purchased").alias("units")))


def best_suppliers(suppliers: DataFrame, products: DataFrame, categories: DataFrame,
                   sellers: DataFrame) -> DataFrame:
    """Supplier profiles: name, country, forte category and total units sold (0 without sales).

    A supplier without a categorised product is absent even when it has sales.
    """
    return (suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"),
                             F.col("country").alias("supplier_country"))
            .join(supplier_forte(products, categories), "supplier_id")
            .join(supplier_units(sellers, products), "supplier_id", "left")
            .select("supplier_id", "supplier_name", "supplier_country", "forte",
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
                    .alias("total_product_purchased")))


# Reference SQL (DuckDB) for the derived tables.
SUCCESSFUL_LOGINS_SQL = "SELECT * FROM login_attempts WHERE login_successful"

LOGIN_COUNT_CTE = """
login_count AS (
  SELECT l.customer_id, l.login_count, c.first_name, c.last_name, c.gender, c.address, c.zip_code
  FROM (SELECT customer_id, count(*) AS login_count FROM login_attempts
        WHERE login_successful AND customer_id IS NOT NULL GROUP BY customer_id) l
  JOIN customers c ON c.id = l.customer_id)"""

CUSTOMER_LOGIN_COUNT_SQL = "WITH " + LOGIN_COUNT_CTE + " SELECT * FROM login_count"

_BEST_CUSTOMERS_TEMPLATE = "WITH " + ORDER_VALUES_CTE + "," + LOGIN_COUNT_CTE + """,
spend AS (
  SELECT o.customer_id, sum(v.final_value) AS spend
  FROM order_values v JOIN shop_orders o ON o.id = v.order_id GROUP BY o.customer_id),
ranked AS (
  SELECT l.customer_id, c.first_name, c.last_name, l.login_count,
         coalesce(s.spend, 0) AS total_purchase
  FROM login_count l JOIN customers c ON c.id = l.customer_id
  LEFT JOIN spend s ON s.customer_id = l.customer_id)
SELECT customer_id, first_name, last_name, login_count, CAST(total_purchase AS DOUBLE) AS total_purchase,
       row_number() OVER (ORDER BY {order}, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST) AS rank
FROM ranked"""

BEST_CUSTOMERS_SQL = _BEST_CUSTOMERS_TEMPLATE.format(
    order="login_count DESC, total_purchase DESC, customer_id ASC")
BEST_CUSTOMERS_LOGIN_ORDER_SQL = _BEST_CUSTOMERS_TEMPLATE.format(
    order="login_count DESC, customer_id ASC")

BEST_SELLERS_CTE = ORDER_VALUES_CTE + """,
best_sellers AS (
  SELECT product_id, product_name, CAST(sum(amount) AS BIGINT) AS product_purchased
  FROM priced GROUP BY product_id, product_name)"""

BEST_SELLERS_SQL = "WITH " + BEST_SELLERS_CTE + " SELECT * FROM best_sellers"

BEST_SUPPLIERS_SQL = "WITH " + BEST_SELLERS_CTE + """,
forte AS (
  SELECT p.supplier_id, k.name AS forte,
         row_number() OVER (PARTITION BY p.supplier_id ORDER BY count(*) DESC, k.id) AS pos
  FROM products p JOIN product_categories k ON k.id = p.category_id
  WHERE p.supplier_id IS NOT NULL AND k.name IS NOT NULL
  GROUP BY p.supplier_id, k.id, k.name),
units AS (
  SELECT p.supplier_id, sum(b.product_purchased) AS units
  FROM products p JOIN best_sellers b ON b.product_id = p.id GROUP BY p.supplier_id)
SELECT s.id AS supplier_id, s.name AS supplier_name, s.country AS supplier_country, f.forte,
       CAST(coalesce(u.units, 0) AS BIGINT) AS total_product_purchased
FROM suppliers s JOIN forte f ON f.supplier_id = s.id AND f.pos = 1
LEFT JOIN units u ON u.supplier_id = s.id"""
