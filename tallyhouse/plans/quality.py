"""Data-quality checks: order-line validation and orphaned foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.partitions import partitioned_by

# Order-line rejection reasons, in the order they are tested.
UNKNOWN_ORDER, UNKNOWN_PRODUCT, BAD_AMOUNT, UNKNOWN_COUPON = (
    "unknown_order", "unknown_product", "bad_amount", "unknown_coupon")


def _flag_ids(parent: DataFrame, key: str, flag: str) -> DataFrame:
    return parent.select(F.col("id").alias(key)).distinct().withColumn(flag, F.lit(True))


def classify_order_items(order_items: DataFrame, orders: DataFrame, products: DataFrame,
                         coupons: DataFrame) -> DataFrame:
    """Every order line once, with the first reason it is rejected, or NULL when clean."""
    checked = (partitioned_by(order_items, "order_id")
               .join(_flag_ids(orders, "order_id", "_order_ok"), "order_id", "left")
               .join(_flag_ids(products, "product_id", "_product_ok"), "product_id", "left")
               .join(_flag_ids(coupons, "coupon_id", "_coupon_ok"), "coupon_id", "left"))
    amount = F.col("amount")
    reason = (F.when(F.col("_order_ok").isNull(), F.lit(UNKNOWN_ORDER))
              .when(F.col("_product_ok").isNull(), F.lit(UNKNOWN_PRODUCT))
              .when(amount.isNull() | (amount <= 0), F.lit(BAD_AMOUNT))
              .when(F.col("coupon_id").isNotNull() & F.col("_coupon_ok").isNull(), F.lit(UNKNOWN_COUPON)))
    return checked.select("order_id", "product_id", "amount", "coupon_id", reason.alias("reason"))


# Foreign keys of the shop tables: (child table, child column, parent table).
RELATIONS = (
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "coupon_id", "coupons"),
    ("orders", "customer_id", "customers"),
    ("login_attempts", "customer_id", "customers"),
    ("products", "category_id", "product_categories"),
    ("products", "supplier_id", "suppliers"),
)
# How a relation is named in the report, by the stored table names.
STORED_NAMES = {"orders": "shop_orders"}


def orphan_reference_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: checked, NULL, orphaned rows and distinct orphaned values.

    Child values are counted per distinct value before the join, so the join carries one row
    per value rather than one per child row.
    """
    parts = []
    for child, column, parent in RELATIONS:
        name = f"{STORED_NAMES.get(child, child)}.{column}->{STORED_NAMES.get(parent, parent)}.id"
        values = (tables[child].groupBy(F.col(column).alias("v"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        known = tables[parent].select(F.col("id").alias("v")).distinct().withColumn("known", F.lit(True))
        orphan = F.col("v").isNotNull() & F.col("known").isNull()
        parts.append(values.join(known, "v", "left").agg(
            F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("rows"))), F.lit(0)).alias("checked_rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("rows"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_values"))
            .select(F.lit(name).alias("relation"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("relation", *[F.col(c).cast("bigint") for c in
                                    ("checked_rows", "null_rows", "orphan_rows", "orphan_values")])


# Reference SQL (DuckDB).
ORDER_ITEMS_QUARANTINE_SQL = """
SELECT i.order_id, i.product_id, i.amount, i.coupon_id,
       CASE WHEN i.order_id NOT IN (SELECT id FROM shop_orders) THEN 'unknown_order'
            WHEN i.product_id NOT IN (SELECT id FROM products) THEN 'unknown_product'
            WHEN i.amount IS NULL OR i.amount <= 0 THEN 'bad_amount'
            WHEN i.coupon_id IS NOT NULL AND i.coupon_id NOT IN (SELECT id FROM coupons) THEN 'unknown_coupon'
       END AS reason
FROM order_items i"""


def _orphan_sql(child: str, column: str, parent: str) -> str:
    c, p = STORED_NAMES.get(child, child), STORED_NAMES.get(parent, parent)
    return f"""
SELECT '{c}.{column}->{p}.id' AS relation, count({column}) AS checked_rows,
       count(*) - count({column}) AS null_rows,
       count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)) AS orphan_values
FROM {c}"""


ORPHAN_REFERENCE_AUDIT_SQL = " UNION ALL ".join(_orphan_sql(*r) for r in RELATIONS)
