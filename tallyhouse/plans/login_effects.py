"""What follows a login: sales by login channel, and orders after an account was broken into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import pricing
from tallyhouse.operators.timeline import count_between, latest_before, micros
from tallyhouse.plans.logins import login_attempts_deduplicated
from tallyhouse.plans.orders import ORDER_VALUES_CTE, finished_orders

MINUTE = 60_000_000  # in microseconds
DAY = 24 * 60 * MINUTE


def login_channel_sales(login_attempts: DataFrame, orders: DataFrame, values: DataFrame) -> DataFrame:
    """Per login channel: its logins, how many of them led to orders, and those orders' value.

    A finished order is credited to its buyer's last successful login at or before it, however long
    before; a tie goes to the greater attempt id. Orders without one are credited to no channel.
    Channels are taken as stored, NULL being its own.
    """
    logins = login_attempts_deduplicated(login_attempts.where(F.col("login_successful") & F.col("customer_id").isNotNull()))
    logins = logins.select("customer_id", "attempted_at", F.col("id").alias("attempt_id"), "channel")
    placed = (finished_orders(orders).where(F.col("customer_id").isNotNull())
              .select(F.col("id").alias("order_id"), "customer_id", "created_at"))
    credited = latest_before(placed, logins, "customer_id", "created_at", "attempted_at", "login").where("login IS NOT NULL")
    # One row per login, then one per channel, so that few rows move for a busy channel.
    selling = (credited.join(values.select("order_id", "final_units"), "order_id", "left")
               .groupBy("login.channel", "login.attempt_id")
               .agg(F.count("*").alias("orders"), pricing.money_sum("final_units").alias("units")))
    rows = logins.select("channel", F.lit(1).alias("logins"), F.lit(0).alias("selling"), F.lit(0).cast("long").alias("orders"),
                         F.lit(None).cast("decimal(38,0)").alias("units"))
    rows = rows.unionByName(selling.select("channel", F.lit(0).alias("logins"), F.lit(1).alias("selling"), "orders",
                                           F.col("units").cast("decimal(38,0)").alias("units")))
    return rows.groupBy("channel").agg(
        F.sum("logins").alias("logins"), F.sum("selling").alias("selling_logins"), F.sum("orders").alias("orders"),
        pricing.to_money(F.coalesce(pricing.money_sum("units"), F.lit(0))).alias("net_value"))


def account_takeovers(login_attempts: DataFrame, failures: int = 20, minutes: int = 10) -> DataFrame:
    """Successful logins that follow at least ``failures`` failed ones within ``minutes``.

    Failures of the very same moment do not count, and other successes in between change nothing.
    Each success has its own row. An attacked account is handled in slots of ``minutes``.
    """
    attempts = login_attempts_deduplicated(login_attempts.where("customer_id IS NOT NULL AND login_successful IS NOT NULL"))
    successes = attempts.where("login_successful").select(F.col("id").alias("attempt_id"), "customer_id", "attempted_at")
    at = micros("attempted_at")
    failed = count_between(successes, attempts.where("NOT login_successful"), "customer_id", "attempt_id",
                           at - minutes * MINUTE, at, "attempted_at", minutes * MINUTE)
    return successes.join(failed.where(F.col("events") >= failures), "attempt_id").select(
        "attempt_id", "customer_id", "attempted_at", F.col("events").alias("failures"))


def orders_per_takeover(takeovers: DataFrame, orders: DataFrame, hours: int = 24) -> DataFrame:
    """Each takeover with the number of orders, of any status, that its account placed soon after."""
    at = micros("attempted_at")
    width = hours * 60 * MINUTE
    after = count_between(takeovers, orders.where("customer_id IS NOT NULL"), "customer_id", "attempt_id",
                          at + 1, at + width + 1, "created_at", width)
    return takeovers.join(after, "attempt_id", "left").select(
        *takeovers.columns, F.coalesce("events", F.lit(0)).cast("long").alias("orders_next_day"))


def orders_to_review(takeovers: DataFrame, orders: DataFrame, hours: int = 24) -> DataFrame:
    """The orders placed soon after any takeover of their account, each once, all columns."""
    at = micros("created_at")
    width = hours * 60 * MINUTE
    buyers = orders.join(takeovers.select("customer_id"), "customer_id", "left_semi")
    doubtful = count_between(buyers, takeovers, "customer_id", "id", at - width, at, "attempted_at", width)
    return orders.join(doubtful.select("id"), "id", "left_semi")


# Reference SQL (DuckDB).
LOGIN_CHANNEL_SALES_SQL = "WITH " + ORDER_VALUES_CTE + """,
logins AS (SELECT DISTINCT id, customer_id, attempted_at, channel FROM login_attempts
           WHERE login_successful AND customer_id IS NOT NULL),
credited AS (
  SELECT o.id AS order_id, l.id AS attempt_id, l.channel,
         row_number() OVER (PARTITION BY o.id ORDER BY l.attempted_at DESC, l.id DESC) AS place
  FROM shop_orders o JOIN logins l ON l.customer_id = o.customer_id AND l.attempted_at <= o.created_at
  WHERE o.status = 'FINISHED'),
last AS (SELECT c.*, v.final_value FROM credited c LEFT JOIN order_values v ON v.order_id = c.order_id WHERE place = 1)
SELECT l.channel, count(DISTINCT l.id) AS logins, count(DISTINCT c.attempt_id) AS selling_logins,
       count(c.order_id) AS orders, CAST(coalesce(sum(c.final_value), 0) AS DOUBLE) AS net_value
FROM logins l LEFT JOIN last c ON c.attempt_id = l.id GROUP BY l.channel"""

ACCOUNT_TAKEOVERS_SQL = """
WITH attempts AS (SELECT DISTINCT id, customer_id, attempted_at, login_successful FROM login_attempts
                  WHERE customer_id IS NOT NULL),
found AS (
  SELECT s.id AS attempt_id, s.customer_id, s.attempted_at, count(*) AS failures
  FROM attempts s JOIN attempts f ON f.customer_id = s.customer_id AND NOT f.login_successful
   AND f.attempted_at < s.attempted_at AND f.attempted_at >= s.attempted_at - INTERVAL 10 MINUTE
  WHERE s.login_successful GROUP BY ALL HAVING count(*) >= 20)
SELECT f.*, (SELECT count(*) FROM shop_orders o WHERE o.customer_id = f.customer_id
             AND o.created_at > f.attempted_at AND o.created_at <= f.attempted_at + INTERVAL 24 HOUR) AS orders_next_day
FROM found f"""
