"""Publishing a table to a relational warehouse over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def quote_identifier(name: str, quote: str = '"') -> str:
    """A table name as a quoted SQL identifier, so names with spaces or reserved words work."""
    return quote + name.replace(quote, quote * 2) + quote


def publish_options(url: str, table: str, properties: dict[str, str] | None = None,
                    quote: str = '"', batch_size: int = 10_000) -> dict[str, str]:
    """Writer options that replace ``table`` whole: it is dropped and recreated, so a new schema
    replaces an old one; rows are inserted in batches from every partition in parallel."""
    return {"url": url, "dbtable": quote_identifier(table, quote), "truncate": "false",
            "batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED", **(properties or {})}


def publish_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                  quote: str = '"', writers: int | None = None) -> None:
    """Replace ``table`` in the warehouse with ``df``; publishing twice leaves one copy.

    ``writers`` bounds the number of concurrent connections the database sees.
    """
    out = df.coalesce(writers) if writers else df
    out.write.format("jdbc").mode("overwrite").options(**publish_options(url, table, properties, quote)).save()
