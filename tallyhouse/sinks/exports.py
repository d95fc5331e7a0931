"""File exports that read back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhouse import schemas
from tallyhouse.sources.csv_shards import read_csv_shards, write_csv_folder

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def export_customers_csv(customers: DataFrame, folder: str) -> DataFrame:
    """Write customers as headed CSV files (replacing earlier output) and read them back."""
    write_csv_folder(customers, folder)
    return read_csv_shards(customers.sparkSession, f"{folder}/*.csv", schemas.CUSTOMERS)


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write one JSON object per row, NULLs kept, timestamps as ISO-8601 with microseconds."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines files; each file splits across tasks."""
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(folder)


def export_login_attempts_json(login_attempts: DataFrame, folder: str) -> DataFrame:
    """Write the login feed as JSON Lines (replacing earlier output) and read it back."""
    write_json_lines(login_attempts, folder)
    return read_json_lines(login_attempts.sparkSession, folder, schemas.LOGIN_ATTEMPTS)


# Reference SQL (DuckDB): an export reads back to exactly the rows written.
EXPORT_CUSTOMERS_CSV_SQL = "SELECT * FROM customers"
EXPORT_LOGIN_ATTEMPTS_JSON_SQL = "SELECT * FROM login_attempts"
