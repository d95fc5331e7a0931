"""A table that is kept current by merging batches, each of which rewrites only what it touches.

Rows are partitioned by slices of their id. A merge reads and rewrites the slices that hold ids of the
batch, with Spark's dynamic partition overwrite; ids are handed out in order, so new rows fall into
few slices. The merged slices are written to a folder of their own first. If a job stops while
Spark replaces partitions, the next one replaces them again from there before it does anything else. A
log names the batches applied and tells a restarted job where to resume.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.session import checkpoint_root
from tallyhouse.sources.files import exists, list_files, read_small_text, remove_own_folder, write_small_text

SLICE = 1_000_000  # ids in a partition; some hundred megabytes for narrow rows


class PartitionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, ids_per_slice: int = SLICE):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._slice = F.floor(F.col(key) / ids_per_slice)
        self._stored = T.StructType([*schema.fields, T.StructField("_slice", T.LongType())])
        self._log = sorted((json.loads(read_small_text(spark, path)) for path in list_files(spark, f"{self.root}/_commits/*.json")),
                           key=lambda record: record["seq"])
        for done in list_files(spark, f"{self._merged('*')}/_SUCCESS")[:1]:  # stopped between merging and recording
            self._publish(bytes.fromhex(done.split("/")[-2].split("-")[-1]).decode())

    def _merged(self, batch: str) -> str:
        """Where the next merge keeps its slices; the folder's name tells the batch, in hexadecimal."""
        return f"{self.root}/_merges/{len(self._log):06d}-{batch if batch == '*' else batch.encode().hex()}"

    def _publish(self, batch: str) -> None:
        self.spark.read.schema(self._stored).parquet(self._merged(batch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("_slice").parquet(f"{self.root}/data")
        record = {"seq": len(self._log), "batch": batch}
        write_small_text(self.spark, f"{self.root}/_commits/{len(self._log):06d}.json", json.dumps(record))
        self._log.append(record)

    def applied(self) -> list[str]:
        """Batch keys in the order they were applied (a re-applied key appears again)."""
        return [record["batch"] for record in self._log]

    def _rows(self) -> DataFrame:
        if not exists(self.spark, f"{self.root}/data"):
            return self.spark.createDataFrame([], self._stored)
        return self.spark.read.schema(self._stored).parquet(f"{self.root}/data")

    def current(self) -> DataFrame:
        return self._rows().drop("_slice")

    def merge(self, batch: str, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """Replace the slices that ``updates`` touches with ``combine(their rows, updates)``; returns the table.

        ``combine`` must keep every id of the stored rows.
        """
        checkpoint_root(self.spark)
        # Read three times below, and written as one file for each slice.
        updates = updates.repartition(self._slice).checkpoint()
        # One number per slice, which also names the only folders that Spark then reads.
        touched = [row[0] for row in updates.select(self._slice).distinct().collect()]
        stored = self._rows().where(F.col("_slice").isin(touched)).drop("_slice")
        merged, folder = combine(stored, updates).select(*self.schema.fieldNames()), self._merged(batch)
        merged.withColumn("_slice", self._slice).write.mode("overwrite").partitionBy("_slice").parquet(folder)
        self._publish(batch)
        remove_own_folder(self.spark, folder)
        return self.current()
