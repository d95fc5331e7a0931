"""Basket analysis of finished orders: products bought together, and clusters of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.pairs import shared_group_counts
from tallyhouse.plans.orders import ORDER_VALUES_CTE


def product_pair_copurchase(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of distinct products found together in at least ``min_orders`` baskets."""
    pairs = shared_group_counts(lines.select("product_id", "order_id"), "product_id", "order_id", min_orders)
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                        F.col("groups").alias("orders"))


def copurchase_product_components(lines: DataFrame) -> DataFrame:
    """Clusters of products linked, directly or through others, by sharing a basket."""
    return connected_components(lines.select("product_id", "order_id"), "product_id", "order_id")


# Reference SQL (DuckDB).
PRODUCT_PAIR_COPURCHASE_SQL = "WITH " + ORDER_VALUES_CTE + """,
basket AS (SELECT DISTINCT order_id, product_id FROM priced)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 5"""

COPURCHASE_PRODUCT_COMPONENTS_SQL = "WITH RECURSIVE " + ORDER_VALUES_CTE + """,
basket AS (SELECT DISTINCT order_id, product_id FROM priced),
links AS (SELECT DISTINCT a.product_id AS src, b.product_id AS dst
          FROM basket a JOIN basket b ON a.order_id = b.order_id),
reach(src, dst) AS (SELECT src, dst FROM links
                    UNION SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst),
comp AS (SELECT src AS product_id, min(dst) AS component_id FROM reach GROUP BY src)
SELECT product_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""
