"""Days on which a product sold far more or far less than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.orders import ORDER_LINES_CTE
from tallyhouse.session import checkpoint_root

DAYS_BEFORE = 28
FACTOR = 5
LEAST_SPREAD = 2


def _median(values: Column) -> Column:
    """The mean of the middle two of ``DAYS_BEFORE`` values."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit(DAYS_BEFORE // 2 - 1)) + F.get(ordered, F.lit(DAYS_BEFORE // 2))) / F.lit(2.0)


def daily_units(lines: DataFrame) -> DataFrame:
    """Units of every sold product on every day from the first to the last sale of any product.

    Lines are summed per product and day first, so what follows has one row per product and day
    however well a product sells.
    """
    checkpoint_root(lines.sparkSession)
    sold = lines.groupBy("product_id", F.to_date("created_at").alias("day")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("sold")).checkpoint()
    span = sold.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = sold.select("product_id").distinct().crossJoin(F.broadcast(span)).select("product_id", F.explode("days").alias("day"))
    return calendar.join(sold, ["product_id", "day"], "left").select(
        "product_id", "day", F.coalesce("sold", F.lit(0)).cast("bigint").alias("units"))


def sales_anomalies(lines: DataFrame) -> DataFrame:
    """Days whose units are far from the median of the product's ``DAYS_BEFORE`` days before.

    Far is more than ``FACTOR`` times the median distance of those days from their median, which
    counts as ``LEAST_SPREAD`` at least. Medians keep one earlier peak from hiding the next. Days
    without a sale count as zero and can be anomalies; the first days have too little history.
    """
    before = Window.partitionBy("product_id").orderBy("day").rowsBetween(-DAYS_BEFORE, -1)
    history = daily_units(lines).withColumn("before", F.collect_list("units").over(before)).where(F.size("before") == DAYS_BEFORE)
    # As the output of ``explode`` the median is computed once a row, not again for each of the days compared with it.
    usual = history.select("*", F.explode(F.array(_median(F.col("before")))).alias("usual"))
    # Few days are far enough for any spread to matter.
    usual = usual.where(F.abs(F.col("units") - F.col("usual")) > FACTOR * LEAST_SPREAD)
    spread = usual.withColumn("spread", _median(F.transform("before", lambda units: F.abs(units - F.col("usual")))))
    far = F.abs(F.col("units") - F.col("usual")) > FACTOR * F.greatest(F.col("spread"), F.lit(float(LEAST_SPREAD)))
    return spread.where(far).select("product_id", "day", "units", "usual", "spread")


# Reference SQL (DuckDB).
SALES_ANOMALIES_SQL = "WITH " + ORDER_LINES_CTE + """,
sold AS (SELECT l.product_id, CAST(o.created_at AS DATE) AS day, coalesce(sum(l.amount), 0) AS units
         FROM order_lines l JOIN shop_orders o ON o.id = l.order_id GROUP BY ALL),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sold),
daily AS (SELECT p.product_id, c.day, coalesce(s.units, 0) AS units
          FROM (SELECT DISTINCT product_id FROM sold) p CROSS JOIN calendar c
          LEFT JOIN sold s ON s.product_id = p.product_id AND s.day = c.day),
history AS (SELECT *, list(units) OVER (PARTITION BY product_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS before
            FROM daily),
usual AS (SELECT *, list_aggregate(before, 'median') AS usual FROM history WHERE len(before) = 28),
spread AS (SELECT *, list_aggregate(list_transform(before, lambda x: abs(x - usual)), 'median') AS spread FROM usual)
SELECT product_id, day, CAST(units AS BIGINT) AS units, CAST(usual AS DOUBLE) AS usual, CAST(spread AS DOUBLE) AS spread
FROM spread WHERE abs(units - usual) > 5 * greatest(spread, 2)"""
