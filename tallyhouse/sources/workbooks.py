"""Spreadsheet workbooks (.xlsx) read as a Spark job over many files.

Workbooks are listed with the ``binaryFile`` source and decoded on the executors by
``mapInPandas``: an .xlsx file is a zip of XML parts, and only the first sheet is read, its
first row giving the column names. Binary .xls files cannot be decoded without an extra
library and are reported, not skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.conform import conform


def sheet_decoder():
    """A self-contained decoder of an .xlsx file's first sheet, shipped to executors by value."""

    def decode_first_sheet(content: bytes, path: str) -> list[list[str | None]]:
        """Rows of the first sheet as text (numbers in their stored form), header row first."""
        import io
        import re
        import zipfile
        from xml.etree import ElementTree

        if content[:4] == b"\xd0\xcf\x11\xe0":
            raise ValueError(f"{path}: binary .xls workbooks are unreadable here; save as .xlsx")
        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        rel = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
        with zipfile.ZipFile(io.BytesIO(content)) as book:
            workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
            first = workbook.find(f"{main}sheets/{main}sheet")
            rid = first.get(f"{rel}id")
            links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
            target = next(r.get("Target") for r in links if r.get("Id") == rid)
            target = target.lstrip("/") if target.startswith("/") else "xl/" + target
            shared: list[str] = []
            if "xl/sharedStrings.xml" in book.namelist():
                for item in ElementTree.fromstring(book.read("xl/sharedStrings.xml")).iter(f"{main}si"):
                    shared.append("".join(t.text or "" for t in item.iter(f"{main}t")))
            sheet = ElementTree.fromstring(book.read(target))
        rows: list[list[str | None]] = []
        for row in sheet.iter(f"{main}row"):
            values: dict[int, str | None] = {}
            for cell in row.iter(f"{main}c"):
                letters = re.match(r"[A-Z]+", cell.get("r")).group(0)
                index = 0
                for ch in letters:
                    index = index * 26 + ord(ch) - 64
                kind = cell.get("t", "n")
                if kind == "inlineStr":
                    value = "".join(t.text or "" for t in cell.iter(f"{main}t"))
                else:
                    v = cell.find(f"{main}v")
                    value = None if v is None else v.text
                    if value is not None and kind == "s":
                        value = shared[int(value)]
                    elif value is not None and kind == "b":
                        value = "true" if value == "1" else "false"
                values[index - 1] = value
            width = max(values) + 1 if values else 0
            rows.append([values.get(i) for i in range(width)])
        return rows

    return decode_first_sheet


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Data rows of the first sheet of every workbook at ``path``, typed by ``schema``.

    A blank cell is NULL; whole numbers stored as floats become integers where the schema
    says so; header names select the columns, whatever their order.
    """
    names = [f.name for f in schema.fields]
    raw = T.StructType([T.StructField(n, T.StringType()) for n in names])

    decode_first_sheet = sheet_decoder()

    def decode(batches):
        import pandas as pd

        for batch in batches:
            out = []
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = decode_first_sheet(bytes(content), file_path)
                if not rows:
                    continue
                header = [str(h).strip() if h is not None else "" for h in rows[0]]
                where = {h: i for i, h in enumerate(header)}
                for row in rows[1:]:
                    if all(v is None for v in row):
                        continue
                    out.append([row[where[n]] if n in where and where[n] < len(row) else None
                                for n in names])
            yield pd.DataFrame(out, columns=names, dtype=object)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    cells = files.mapInPandas(decode, raw)
    typed = cells.select(*[
        F.col(f.name).cast("double").cast(f.dataType).alias(f.name)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)) else F.col(f.name)
        for f in schema.fields])
    return conform(typed, schema)
