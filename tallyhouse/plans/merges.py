"""Incremental maintenance: upserting customer exports and merging order-value batches.

Both merges are idempotent (applying a batch twice gives the same table) and ordered by a
batch key, so a job can resume after a stop at the first batch its log does not show.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyhouse import schemas
from tallyhouse.plans.customers import customers_latest
from tallyhouse.plans.orders import finished_order_value, order_values, priced_lines
from tallyhouse.sinks.partitioned import SLICE, PartitionedTable

ORDER_VALUE = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("products_ordered", T.StringType()),
    T.StructField("total_value", T.DoubleType()), T.StructField("discount", T.DoubleType()),
    T.StructField("final_value", T.DoubleType())])


def upsert_customers(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new ids and replace a stored row when the batch's row for that id is newer.

    Within a batch the latest export per id counts; rows sharing id and export time are
    identical, so the newest row per id over stored and incoming rows is the result.
    """
    incoming = batch.select(*schemas.CUSTOMERS.fieldNames())
    return customers_latest(current.unionByName(incoming))


def merge_order_values(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the stored rows of every order in ``updates`` and insert the new ones."""
    return current.join(updates.select("order_id"), "order_id", "left_anti").unionByName(updates)


def batch_order_values(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                       coupons: DataFrame) -> DataFrame:
    """Values of the finished orders in one batch; every line travels with its order."""
    return finished_order_value(order_values(priced_lines(orders, order_items, products, coupons)))


def apply_customer_batch(table: PartitionedTable, key: str, batch: DataFrame) -> DataFrame:
    return table.merge(key, batch.select(*schemas.CUSTOMERS.fieldNames()), upsert_customers)


def apply_order_batch(table: PartitionedTable, key: str, orders: DataFrame, order_items: DataFrame,
                      products: DataFrame, coupons: DataFrame) -> DataFrame:
    return table.merge(key, batch_order_values(orders, order_items, products, coupons), merge_order_values)


def pending(table: PartitionedTable, keys: Iterable[str]) -> list[str]:
    """The batch keys that the table's log does not show, in order."""
    done = set(table.applied())
    return [key for key in keys if key not in done]


def customer_table(spark, root: str, ids_per_slice: int = SLICE) -> PartitionedTable:
    return PartitionedTable(spark, root, schemas.CUSTOMERS, "id", ids_per_slice)


def order_value_table(spark, root: str, ids_per_slice: int = SLICE) -> PartitionedTable:
    return PartitionedTable(spark, root, ORDER_VALUE, "order_id", ids_per_slice)
