"""The reporting model: one sales fact table with customer, product and coupon dimensions.

Each dimension holds one row per id, and facts keep their lines whether or not a reference is known.
Joining facts and dimensions therefore never loses or repeats a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import pricing
from tallyhouse.plans.customers import CUSTOMERS_LATEST_SQL, customers_latest
from tallyhouse.plans.orders import ORDER_LINES_CTE


def sales_facts(lines: DataFrame) -> DataFrame:
    """Every priced line with its buyer and time; repeated lines stay repeated."""
    return lines.select(
        "order_id", F.col("created_at").alias("ordered_at"), "customer_id", "product_id", "coupon_id", "amount",
        pricing.to_money(F.col("total_units")).alias("total_value"),
        pricing.to_money(F.col("discount_units")).alias("discount"),
        pricing.to_money(F.col("net_units")).alias("net_value"))


def customer_dimension(customers: DataFrame) -> DataFrame:
    """The latest row of each customer."""
    return customers_latest(customers).withColumnRenamed("id", "customer_id")


def product_dimension(products: DataFrame, categories: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each product with its category's name and its supplier's name and country, NULL if unknown."""
    named = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "price", "category_id", "supplier_id")
    category = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    supplier = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"),
                                F.col("country").alias("supplier_country"))
    return named.join(category, "category_id", "left").join(supplier, "supplier_id", "left")


def coupon_dimension(coupons: DataFrame) -> DataFrame:
    """Each coupon with its code and percent."""
    return coupons.select(F.col("id").alias("coupon_id"), F.col("code").alias("coupon_code"), "discount_percent")


def sales_report(facts: DataFrame, customers: DataFrame, products: DataFrame, coupons: DataFrame) -> DataFrame:
    """The facts with the columns that dashboards use, one row per sale."""
    return (facts.join(products.drop("price"), "product_id", "left").join(coupons.drop("discount_percent"), "coupon_id", "left")
            .join(customers.select("customer_id", "gender", "zip_code"), "customer_id", "left")
            .select("order_id", "ordered_at", "customer_id", "gender", "zip_code", "product_id", "product_name", "category_name",
                    "supplier_name", "supplier_country", "coupon_code", "amount", "total_value", "discount", "net_value"))


# Reference SQL (DuckDB).
SALES_STAR_SCHEMA_SQL = "WITH " + ORDER_LINES_CTE + ", latest AS (" + CUSTOMERS_LATEST_SQL + """)
SELECT l.order_id, o.created_at AS ordered_at, o.customer_id, c.gender, c.zip_code, l.product_id, l.product_name,
       g.name AS category_name, s.name AS supplier_name, s.country AS supplier_country, k.code AS coupon_code, l.amount,
       CAST(l.total_value AS DOUBLE) AS total_value, CAST(l.discount AS DOUBLE) AS discount, CAST(l.net_value AS DOUBLE) AS net_value
FROM priced l JOIN shop_orders o ON o.id = l.order_id
LEFT JOIN latest c ON c.id = o.customer_id LEFT JOIN product_categories g ON g.id = l.category_id
LEFT JOIN suppliers s ON s.id = l.supplier_id LEFT JOIN coupons k ON k.id = l.coupon_id"""
