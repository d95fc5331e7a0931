"""Typing raw columns to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType, keep_extra: bool = True) -> DataFrame:
    """Cast the schema's columns to their declared types, in the declared order.

    A declared column missing from ``df`` becomes a typed NULL. Columns the schema does not
    name follow unchanged when ``keep_extra`` is set. Text timestamps are parsed as ISO-8601
    wall-clock values, never shifted by the session time zone.
    """
    present = {name.lower(): name for name in df.columns}
    declared = {field.name.lower() for field in schema.fields}
    columns: list[Column] = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            columns.append(cast_value(df, source, field.dataType).alias(field.name))
    if keep_extra:
        columns += [F.col(f"`{name}`") for name in df.columns if name.lower() not in declared]
    return df.select(*columns)


def cast_value(df: DataFrame, name: str, target: T.DataType) -> Column:
    """Cast one column, reading whole-number floats as integers and text as timestamps."""
    column = F.col(f"`{name}`")
    source = df.schema[name].dataType
    if source == target:
        return column
    if isinstance(target, T.TimestampNTZType) and isinstance(source, T.StringType):
        # ISO-8601 text, or whole milliseconds since 1970 as some exporters write them.
        millis = F.when(column.rlike(r"^\s*-?[0-9]+\s*$"), column.cast(T.LongType()))
        return F.when(millis.isNotNull(), _from_epoch_millis(millis)).otherwise(F.to_timestamp_ntz(column))
    if isinstance(target, T.TimestampNTZType) and isinstance(source, (T.LongType, T.IntegerType)):
        return _from_epoch_millis(column)
    if isinstance(target, T.LongType) and isinstance(source, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(column), None).otherwise(column).cast(T.LongType())
    if isinstance(target, T.LongType) and isinstance(source, T.StringType):
        # Whole numbers written as floats (``2000001.0``) load as integers.
        value = column.cast(T.DoubleType())
        return (F.when(column.rlike(r"^\s*-?[0-9]+\s*$"), column.cast(T.LongType()))
                .when(value.isNotNull() & (value != F.floor(value)), _reject(name, column).cast(T.LongType()))
                .otherwise(value.cast(T.LongType())))
    if isinstance(target, T.BooleanType) and isinstance(source, T.StringType):
        word = F.lower(F.trim(column))
        return (F.when(word.isin("true", "t", "1", "yes"), F.lit(True))
                .when(word.isin("false", "f", "0", "no"), F.lit(False))
                .when(word != "", _reject(name, column).cast(T.BooleanType())))
    return column.cast(target)


def _reject(name: str, value: Column) -> Column:
    """An error that names the column and the text that its type cannot hold."""
    return F.raise_error(F.concat(F.lit(f"column {name} cannot hold: "), value))


def _from_epoch_millis(millis: Column) -> Column:
    """Milliseconds since 1970 as a wall-clock timestamp, independent of the session time zone."""
    return F.timestamp_add("MILLISECOND", millis, F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()))
