"""As-of lookups and range counts between two timed tables, per key.

Both stay parallel when one key holds much of the data. A key's time is cut into slots, each slot is
handled on its own, and what reaches over a slot's edge is carried separately: the last event of
earlier slots for the as-of lookup, and a copy of the neighbouring slot's events for the counts.
No rows are paired up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def micros(time: str) -> Column:
    """A zoneless timestamp column as whole microseconds since 1970."""
    return F.expr(f"cast(cast(cast({time} - TIMESTAMP_NTZ'1970-01-01 00:00:00' as interval second)"
                  " as decimal(20, 6)) * 1000000 as bigint)")


def latest_before(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str, name: str) -> DataFrame:
    """Add ``name``: the latest of the key's events at or before each row's time, or NULL.

    ``name`` is a struct of the event's columns other than ``key``, ``event_time`` first. Among
    events of one time the greatest by the remaining columns, in their order, is taken.
    """
    others = [c for c in events.columns if c not in (key, event_time)]
    event = F.struct(event_time, *others)
    own = F.struct(*rows.columns)
    both = (events.select(key, F.col(event_time).alias("_time"), event.alias("_event"), F.lit(None).cast(
                rows.select(own.alias("r")).schema["r"].dataType).alias("_row"))
            .unionByName(rows.select(key, F.col(row_time).alias("_time"), F.lit(None).cast(
                events.select(event.alias("e")).schema["e"].dataType).alias("_event"), own.alias("_row")))
            .withColumn("_slot", F.to_date("_time")))
    # An event of a row's own time comes first.
    so_far = Window.partitionBy(key, "_slot").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("_near", F.max("_event").over(so_far)).where(F.col("_row").isNotNull())
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = both.groupBy(key, "_slot").agg(F.max("_event").alias("_last")).select(
        key, "_slot", F.max("_last").over(earlier).alias("_far"))
    return within.join(slots, [key, "_slot"], "left").select("_row.*", F.coalesce("_near", "_far").alias(name))


def count_between(rows: DataFrame, events: DataFrame, key: str, row_id: str, low: Column, high: Column,
                  event_time: str, width: int) -> DataFrame:
    """``row_id`` and ``events``: how many of the key's events lie from ``low`` up to, not at, ``high``.

    ``low`` and ``high`` are microseconds per row, at most ``width`` apart. ``row_id`` is unique.
    Rows without such events are left out.
    """
    slot = F.floor(F.col("_at") / width)
    # A row looks into its own slot and the next, so every event is also listed one slot earlier.
    listed = (events.select(key, micros(event_time).alias("_at"))
              .select(key, F.explode(F.array(slot, slot - 1)).alias("_slot"), "_at", F.lit(1).alias("_event"),
                      F.lit(0).alias("_sign"), F.lit(None).cast(rows.schema[row_id].dataType).alias(row_id)))
    bounds = rows.select(key, row_id, low.alias("_at"), high.alias("_high")).withColumn("_slot", slot)
    marks = bounds.select(key, row_id, "_slot", F.explode(F.array(
        F.struct(F.col("_at"), F.lit(-1).alias("_sign")), F.struct(F.col("_high").alias("_at"), F.lit(1).alias("_sign")))).alias("m"))
    marks = marks.select(key, "_slot", "m._at", F.lit(0).alias("_event"), "m._sign", row_id)
    # Slots without rows of ours need no count.
    used = listed.join(bounds.select(key, "_slot").distinct(), [key, "_slot"], "left_semi")
    so_far = Window.partitionBy(key, "_slot").orderBy("_at", "_event").rowsBetween(Window.unboundedPreceding, 0)
    counted = used.unionByName(marks).withColumn("_before", F.sum("_event").over(so_far)).where("_sign != 0")
    return counted.groupBy(row_id).agg(F.sum(F.col("_sign") * F.col("_before")).alias("events")).where("events > 0")
