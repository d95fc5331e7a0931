"""Removing customers who have been inactive for long, while every sale stays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INACTIVE_DAYS = 180


def inactive_customers(customers: DataFrame, login_attempts: DataFrame, orders: DataFrame,
                       as_of: datetime | None = None, days: int = INACTIVE_DAYS) -> DataFrame:
    """Every known customer id without a successful login or an order in the ``days`` before ``as_of``.

    Ids come from all three tables. ``last_active_at`` is NULL for an id that was never active; the
    counts say how many stored rows name it. By default ``as_of`` is the first midnight after the
    newest order, and without any order nobody is inactive. Each table is counted per id before the
    counts meet, so an id with many rows costs one row per task.
    """
    never = F.lit(None).cast("timestamp_ntz")
    one, none = F.lit(1), F.lit(0)
    login_at = F.when(F.col("login_successful"), F.col("attempted_at"))
    traces = [customers.select(F.col("id").alias("customer_id"), never.alias("at"), one.alias("c"), none.alias("l"), none.alias("o")),
              login_attempts.select("customer_id", login_at.alias("at"), none.alias("c"), one.alias("l"), none.alias("o")),
              orders.select("customer_id", F.col("created_at").alias("at"), none.alias("c"), none.alias("l"), one.alias("o"))]
    seen = traces[0].unionByName(traces[1]).unionByName(traces[2]).where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.max("at").alias("last_active_at"), F.sum("c").alias("customer_rows"), F.sum("l").alias("login_rows"),
        F.sum("o").alias("unlinked_orders"))
    if as_of is None:
        until = orders.agg((F.date_add(F.to_date(F.max("created_at")), 1 - days)).cast("timestamp_ntz").alias("active_from"))
    else:
        until = orders.sparkSession.range(1).select(
            (F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))).alias("active_from"))
    inactive = F.col("active_from").isNotNull() & (F.col("last_active_at").isNull() | (F.col("last_active_at") < F.col("active_from")))
    return seen.crossJoin(F.broadcast(until)).where(inactive).drop("active_from")


def without_customers(rows: DataFrame, column: str, purged: DataFrame) -> DataFrame:
    """Leave out the rows whose ``column`` names a purged customer; rows that name nobody stay."""
    return rows.join(purged.select(F.col("customer_id").alias(column)), column, "left_anti").select(*rows.columns)


def unlink_orders(orders: DataFrame, purged: DataFrame) -> DataFrame:
    """All orders, those of purged customers without their buyer."""
    gone = purged.select("customer_id", F.lit(True).alias("_gone"))
    buyer = F.when(F.col("_gone").isNull(), F.col("customer_id")).alias("customer_id")
    return orders.join(gone, "customer_id", "left").select(*[buyer if c == "customer_id" else F.col(c) for c in orders.columns])


# Reference SQL (DuckDB).
PURGE_INACTIVE_CUSTOMERS_SQL = """
WITH traces AS (
  SELECT id AS customer_id, CAST(NULL AS TIMESTAMP) AS active_at, 'customer' AS kind FROM customers
  UNION ALL SELECT customer_id, CASE WHEN login_successful THEN attempted_at END, 'login' FROM login_attempts
  UNION ALL SELECT customer_id, created_at, 'order' FROM shop_orders)
SELECT customer_id, max(active_at) AS last_active_at, count(*) FILTER (kind = 'customer') AS customer_rows,
       count(*) FILTER (kind = 'login') AS login_rows, count(*) FILTER (kind = 'order') AS unlinked_orders
FROM traces WHERE customer_id IS NOT NULL AND EXISTS (FROM shop_orders)
GROUP BY customer_id
HAVING coalesce(max(active_at) < (SELECT date_trunc('day', max(created_at)) - INTERVAL 179 DAY FROM shop_orders), true)"""
