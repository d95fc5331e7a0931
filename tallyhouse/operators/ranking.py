"""Ranking without funnelling rows through one task.

An unpartitioned ``row_number()`` window moves every row to a single task. ``global_row_number``
instead range-partitions on the sort keys, numbers rows inside each partition, and adds the
row count of all earlier partitions, which is a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` (sort-order columns), with no shared values.

    Rows equal on every key land in the same range partition, so ties are numbered
    consecutively. The range bounds are sampled, so the partitioned rows are checkpointed
    before counting; otherwise a recomputation could move rows between partitions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    positioned = (df.repartitionByRange(n, *order)
                  .sortWithinPartitions(*order)
                  .withColumn("_th_pos", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    part = F.shiftright(F.col("_th_pos"), _POSITION_BITS)
    sizes = positioned.groupBy(part.alias("_th_part")).agg(F.count(F.lit(1)).alias("_th_rows"))
    # One row per partition: a proven bound, so this side is broadcast.
    before = Window.orderBy("_th_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_th_part", F.coalesce(F.sum("_th_rows").over(before), F.lit(0))
                           .alias("_th_offset"))
    local = F.col("_th_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (positioned.join(F.broadcast(offsets), part == F.col("_th_part"))
            .withColumn(name, (F.col("_th_offset") + local + 1).cast("bigint"))
            .drop("_th_pos", "_th_part", "_th_offset"))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    name: str = "position") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    Spark plans this with a partial group limit before the shuffle, so a large group sends
    at most ``n`` rows per input partition.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= n)
