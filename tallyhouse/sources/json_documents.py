"""JSON documents in either layout: an array of records, or one object laid out by column.

A column-laid document looks like ``{column: {row_label: value}}``. Values are matched by row
label, never by position; labels restart in every file, so the file is part of the row key.
Each document is parsed by Spark's JSON functions into (file, label, column, value) cells,
and one aggregation per (file, label) turns the cells back into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.conform import conform

_CELLS = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))
_RECORDS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType,
                        name_pattern: str | None = None) -> DataFrame:
    """Rows of every JSON document under ``path`` (file, folder or glob), typed by ``schema``.

    ``name_pattern`` (a glob on file names) skips other files in the folder. A document must
    fit in one task; parallelism comes from the number of files. Nothing is de-duplicated. A
    document that cannot be parsed, or has neither layout, is an error that names its file.
    """
    reader = spark.read.option("wholetext", "true")
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    text = F.trim("value")
    unreadable = F.raise_error(F.concat(F.lit("not a JSON document in either layout: "), F.col("_metadata.file_path")))
    cells, records = F.from_json(text, _CELLS), F.from_json(text, _RECORDS)
    docs = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"), text.alias("doc"),
        F.when((text.startswith("{") & cells.isNotNull()) | (text.startswith("[") & records.isNotNull()), True)
        .otherwise(unreadable.cast("boolean")).alias("readable")).where("readable")
    by_column = docs.where(F.col("doc").startswith("{"))
    cells = (by_column.select("file", F.explode(F.from_json("doc", _CELLS)).alias("column", "values"))
             .select("file", "column", F.explode("values").alias("label", "value")))
    names = [f.name for f in schema.fields]
    from_columns = (cells.groupBy("file", "label")
                    .pivot("column", names).agg(F.first("value"))
                    .select(*names))
    from_records = (docs.where(F.col("doc").startswith("["))
                    .select(F.explode(F.from_json("doc", _RECORDS)).alias("record"))
                    .select(*[F.col("record")[n].alias(n) for n in names]))
    return conform(from_columns.unionByName(from_records), schema)
