"""A profile of every column of many tables, to catch broken exports after a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = r"(?U)\A\s*\z"  # empty, or white space of any kind


def _measures(name: str, table: DataFrame) -> DataFrame:
    """Counts and extremes of all columns, in one pass that moves one row per task."""
    parts, columns = [F.count("*").alias("rows")], []
    for i, field in enumerate(table.schema):
        value = F.col(f"`{field.name}`")
        text = isinstance(field.dataType, T.StringType)
        parts += [F.count(value).alias(f"filled_{i}"), F.min(value).cast("string").alias(f"least_{i}"),
                  F.max(value).cast("string").alias(f"greatest_{i}")]
        if text:
            parts.append(F.count_if(value.rlike(BLANK)).alias(f"blank_{i}"))
        columns.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"filled_{i}")).alias("null_count"),
            (F.col(f"blank_{i}") if text else F.lit(None).cast("long")).alias("blank_count"),
            F.col(f"least_{i}").alias("least_value"), F.col(f"greatest_{i}").alias("greatest_value")))
    return table.agg(*parts).select(F.lit(name).alias("table_name"), F.explode(F.array(*columns)).alias("c")).select("table_name", "c.*")


def _values(name: str, table: DataFrame) -> DataFrame:
    """One row per column and value. Equal numbers are written alike: -0.0 counts as 0.0."""
    def written(field: T.StructField) -> F.Column:
        value = F.col(f"`{field.name}`")
        return (value + 0.0 if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else value).cast("string")

    listed = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), written(f).alias("value")) for f in table.schema]))
    return table.select(F.lit(name).alias("table_name"), listed.alias("v")).select("table_name", "v.*").where("value IS NOT NULL")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: rows, nulls, blanks, exact distinct values and extremes.

    Numbers and times compare by value, text by code point. ``blank_count`` is NULL for columns that
    hold no text. Distinct values of all columns and tables are counted in one shuffle, after each
    task has dropped its repeats, so a frequent value costs one row per task.
    """
    measures = reduce(DataFrame.unionByName, [_measures(name, table) for name, table in tables.items()])
    values = reduce(DataFrame.unionByName, [_values(name, table) for name, table in tables.items()])
    distinct = values.distinct().groupBy("table_name", "column_name").agg(F.count("*").alias("distinct_count"))
    return measures.join(distinct, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "data_type", "row_count", "null_count", "blank_count",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"), "least_value", "greatest_value")
