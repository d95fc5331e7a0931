"""Neighbour lookups per key that stay parallel when one key holds much of the data.

A plain ``lag`` or ``lead`` over ``Window.partitionBy(key)`` sorts and scans each key's rows in
one task. Here rows are first split into (key, time bucket) groups: the window inside a bucket
finds the neighbour for all rows but the bucket's edge row, and the edge row takes the last
(or first) row of the key's nearest bucket before (or after) it, found on a table of one
summary row per (key, bucket). Buckets bound the size of every window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.partitions import partitioned_by


def _neighbour(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str], bucket: Column,
               prefix: str, forward: bool) -> DataFrame:
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"c{i}") for i, c in enumerate(carry)])
    shift = F.lead if forward else F.lag
    staged = partitioned_by(df.withColumn("_th_bucket", bucket).withColumn("_th_row", packed), key, "_th_bucket")
    local = Window.partitionBy(key, "_th_bucket").orderBy(*order)
    staged = staged.withColumn("_th_near", shift("_th_row").over(local))
    edge = F.min("_th_row") if forward else F.max("_th_row")
    edges = staged.groupBy(key, "_th_bucket").agg(edge.alias("_th_edge"))
    buckets = Window.partitionBy(key).orderBy("_th_bucket")
    edges = edges.select(key, "_th_bucket", shift("_th_edge").over(buckets).alias("_th_far"))
    joined = staged.join(edges, [key, "_th_bucket"])
    found = F.coalesce(F.col("_th_near"), F.col("_th_far"))
    return joined.select(*df.columns, *[found[f"c{i}"].alias(prefix + c) for i, c in enumerate(carry)])


def previous_in_sequence(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                         bucket: Column, prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the row before, per key.

    Rows are sequenced by ``order`` (ascending, a total order within a key); ``bucket`` must
    be non-decreasing along that order, for instance the day of a timestamp. The first row
    of each key gets NULLs.
    """
    return _neighbour(df, key, order, carry, bucket, prefix, forward=False)


def next_in_sequence(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                     bucket: Column, prefix: str = "next_") -> DataFrame:
    """Like ``previous_in_sequence``, for the row after; the last row of each key gets NULLs."""
    return _neighbour(df, key, order, carry, bucket, prefix, forward=True)
