"""Tasks of bounded size for joins and aggregates of whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def partitioned_by(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` into as many partitions as ``spark.sql.shuffle.partitions`` says.

    Left to itself, Spark merges the partitions of a shuffle until there is about one per core, so what
    a task must sort or group grows with the table. A number that is asked for is kept. Joins and
    aggregates by ``keys`` that follow use these partitions as they are.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
