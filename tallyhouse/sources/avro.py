"""Avro container files through Spark's built-in Avro source."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The short name is registered only when the Avro module's service entry is on the class
# path; the implementing class can always be named directly.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def avro_format(spark: SparkSession) -> str:
    """The first Avro source name this session can resolve."""
    for name in AVRO_FORMATS:
        try:
            spark.read.format(name).schema("x long").load(spark.conf.get("spark.sql.warehouse.dir"))
            return name
        except AnalysisException as error:
            if "DATA_SOURCE_NOT_FOUND" in str(error) or "Failed to find data source" in str(error):
                continue
            return name
    raise RuntimeError("no Avro data source is available in this session")


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Records of the Avro files at ``path``; any block codec the files declare is read."""
    return spark.read.format(avro_format(spark)).load(path)


def write_avro(df: DataFrame, path: str, codec: str = "snappy") -> None:
    """Write ``df`` as Avro container files with the given block codec."""
    df.write.mode("overwrite").format(avro_format(df.sparkSession)).option("compression", codec).save(path)
