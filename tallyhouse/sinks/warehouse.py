"""Parquet-backed warehouse tables, each replaced whole on every write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import warehouse_root


class Warehouse:
    """Named tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the stored table.

        A plan that reads the table it replaces would delete its own input, so that is
        refused. Re-running a replacement leaves one copy.
        """
        target = self.path(name)
        inside = _local(target) + "/"
        if any(_local(f).startswith(inside) for f in df.inputFiles()):
            raise ValueError(f"table {name} is an input of the plan that would replace it")
        df.write.mode("overwrite").parquet(target)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def sql(self, query: str, *names: str) -> DataFrame:
        """Run ``query`` with the named stored tables visible to it as views of the same names.

        The views only wrap the Parquet scans, so filters and column choices in the query still
        reach the files.
        """
        for name in names:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(query)


def _local(path: str) -> str:
    """A path without a ``file:`` scheme, for comparing local and qualified spellings."""
    for prefix in ("file:///", "file://", "file:"):
        if path.startswith(prefix):
            return "/" + path[len(prefix):].lstrip("/")
    return path
