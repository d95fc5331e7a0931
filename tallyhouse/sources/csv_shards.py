"""Stacked, headed CSV exports whose shards may order or omit columns differently.

Spark's CSV reader maps columns by position, so shards with different header orders would
silently swap values. Shards are therefore grouped by their header line; each group is read
with a schema naming its own columns in file order, and the groups are stacked by name.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhouse.functions.conform import conform
from tallyhouse.sources.files import list_files, read_first_line

# Dialect of the exports: quoted fields use doubled quotes, an unquoted empty field is NULL,
# a quoted empty field ("") is empty text, and spaces around values are data.
_DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# The parser hands an unquoted empty field over as the null marker and a quoted one as
# empty text; a marker that cannot occur in text keeps the two apart.
READ_OPTIONS = {**_DIALECT, "multiLine": "true", "mode": "FAILFAST",
                "nullValue": "\u0000", "emptyValue": ""}
WRITE_OPTIONS = {**_DIALECT, "nullValue": "", "emptyValue": '""'}


def header_columns(line: str) -> list[str]:
    """Column names of a CSV header line, which may start with a byte-order mark."""
    return next(csv.reader(io.StringIO(line.removeprefix("\ufeff"))))


def read_csv_shards(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """Every data row of every file matching ``pattern``, aligned to ``schema`` by header name.

    Text is kept byte for byte (no trimming, leading zeros kept); a column a shard lacks is
    NULL. Fails when no file matches. Each header group is one scan; files are not split,
    because quoted fields may hold line breaks, so parallelism comes from the file count.
    """
    files = list_files(spark, pattern)
    if not files:
        raise FileNotFoundError(f"no CSV file matches {pattern}")
    # Only each file's first line is read; the reads overlap so that many small requests to
    # object storage do not queue one after another.
    with ThreadPoolExecutor(max_workers=min(64, len(files))) as pool:
        headers = list(pool.map(lambda path: header_columns(read_first_line(spark, path)), files))
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, header in zip(files, headers):
        groups[tuple(header)].append(path)
    parts = []
    for columns, paths in groups.items():
        raw = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        frame = spark.read.options(**READ_OPTIONS).schema(raw).csv(paths)
        parts.append(conform(frame, schema))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of headed CSV files, replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
