"""Reading a warehouse table or query over JDBC in parallel slices of a numeric key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def partitioned_read_options(url: str, query: str, key: str, lower: int, upper: int, slices: int,
                             properties: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``slices`` parallel reads of ``query``, split on ``key`` between the bounds.

    The query (with its filter) runs inside the database as a derived table, so only matching
    rows travel. The bounds only set the slice width: rows below ``lower`` fall in the first
    slice and rows above ``upper`` in the last, so every row is read exactly once.
    """
    return {"url": url, "dbtable": f"({query}) sliced", "partitionColumn": key,
            "lowerBound": str(lower), "upperBound": str(upper), "numPartitions": str(slices),
            "fetchsize": "10000", **(properties or {})}


def read_partitioned(spark: SparkSession, url: str, query: str, key: str, lower: int, upper: int,
                     slices: int, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.format("jdbc").options(
        **partitioned_read_options(url, query, key, lower, upper, slices, properties)).load()


def finished_orders_query(table: str = '"orders"') -> str:
    """The warehouse query for finished orders; the status filter runs in the database."""
    return f"SELECT * FROM {table} WHERE status = 'FINISHED'"
