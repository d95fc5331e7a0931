"""Readers and exports: round trips and layout cases, on rows built here."""

import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.sinks import exports
from tallyhouse.sources.avro import read_avro, write_avro
from tallyhouse.sources.csv_shards import read_csv_shards, write_csv_folder
from tallyhouse.sources.json_documents import read_json_documents
from tallyhouse.sources.workbooks import read_workbooks

# Made-up customer rows with the text a real export can hold.
CUSTOMERS = [
    (1, "Ana", " Lee", "F", '1 Elm, "Block A"\nFloor 2', "00123", "2026-07-01 10:00:00.123456"),
    (2, "", None, None, "2 Oak", " 0456", "2026-07-02 11:00:00"),
    (3, "Çelik", "Ng ", "m", "3,Ash", "10001", None),
]


def _customers(spark):
    return (spark.createDataFrame(CUSTOMERS, "id long, first_name string, last_name string, gender string, "
                                  "address string, zip_code string, exported_at string")
            .withColumn("exported_at", F.to_timestamp_ntz("exported_at")))


def test_csv_shards_align_by_header_and_keep_text(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    df = _customers(spark)
    write_csv_folder(df.where("id = 1"), f"{root}/a")
    write_csv_folder(df.where("id = 2").select("zip_code", "id", "address", "first_name", "last_name", "gender",
                                               "exported_at"), f"{root}/b")
    write_csv_folder(df.where("id = 3").drop("exported_at"), f"{root}/c")
    with open(f"{root}/skip.txt", "w") as handle:
        handle.write("not,an,export\n")
    got = read_csv_shards(spark, f"{root}/*/*.csv", schemas.CUSTOMERS)
    want = df.withColumn("exported_at", F.when(F.col("id") == 3, None).otherwise(F.col("exported_at")))
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_csv_no_match_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_csv_shards(spark, tempfile.mkdtemp() + "/*.csv", schemas.CUSTOMERS)


def test_export_csv_twice_leaves_one_copy(spark):
    folder = tempfile.mkdtemp(prefix="export-") + "/customers"
    df = _customers(spark)
    exports.export_customers_csv(df, folder)
    back = exports.export_customers_csv(df, folder)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_json_both_layouts_match_by_label_per_file(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    by_column = {"id": {"1": 11, "0": 10}, "customer_id": {"0": 5, "1": None},
                 "login_successful": {"0": True, "1": False}, "attempted_at": {"0": "2026-01-01T00:00:00.000001"},
                 "received_at": {"0": "2026-01-01T00:00:01", "1": "2026-01-01T00:00:02"}, "channel": {"1": "web"}}
    records = [{"id": 10, "customer_id": 7, "login_successful": None, "attempted_at": "2026-01-02T00:00:00",
                "received_at": "2026-01-02T00:00:00", "channel": "WEB"}]
    for name, doc in (("login_attempts_0.json", by_column), ("login_attempts_1.json", records),
                      ("other.json", records)):
        with open(os.path.join(folder, name), "w") as handle:
            json.dump(doc, handle)
    got = read_json_documents(spark, folder, schemas.LOGIN_ATTEMPTS, "login_attempts_[0-9]*.json")
    rows = sorted((r["id"], r["customer_id"], r["login_successful"], str(r["attempted_at"]), r["channel"])
                  for r in got.collect())
    assert rows == [(10, 5, True, "2026-01-01 00:00:00.000001", None), (10, 7, None, "2026-01-02 00:00:00", "WEB"),
                    (11, None, False, "None", "web")]


def test_avro_codecs_round_trip(spark):
    root = tempfile.mkdtemp(prefix="avro-")
    df = spark.createDataFrame([(1, 2, 3, None), (1, 2, None, 4), (1, 2, None, 4)],
                               "order_id long, product_id long, amount long, coupon_id long")
    write_avro(df.where("amount = 3"), f"{root}/snappy", "snappy")
    write_avro(df.where("amount IS NULL"), f"{root}/deflate", "deflate")
    back = read_avro(spark, f"{root}/*/*.avro")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def _xlsx(rows, second=(("x",),)) -> bytes:
    """A minimal workbook built for the test: inline strings, numbers, blanks."""
    def sheet(data):
        out = []
        for r, values in enumerate(data, start=1):
            cells = []
            for c, v in enumerate(values):
                ref = f"{chr(65 + c)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            out.append(f'<row r="{r}">{"".join(cells)}</row>')
        return ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                + "".join(out) + "</sheetData></worksheet>")
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="a" sheetId="1" r:id="rId1"/><sheet name="b" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="w"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="w"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet(rows))
        z.writestr("xl/worksheets/sheet2.xml", sheet(second))
    return buffer.getvalue()


def test_workbooks_first_sheet_only(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    with open(f"{folder}/a.xlsx", "wb") as handle:
        handle.write(_xlsx([("id", "name", "price", "category_id", "supplier_id"),
                            (2000001.0, "Pen ", 1.5, 3, None), (7, None, 2, None, 4)]))
    with open(f"{folder}/b.xlsx", "wb") as handle:
        handle.write(_xlsx([("name", "id"), ("garden ", 8)]))
    got = read_workbooks(spark, folder, schemas.PRODUCTS)
    assert sorted(got.collect(), key=lambda r: r["id"]) == [
        (7, None, 2.0, None, 4), (8, "garden ", None, None, None), (2000001, "Pen ", 1.5, 3, None)]


def test_binary_xls_is_reported(spark):
    folder = tempfile.mkdtemp(prefix="xls-")
    with open(f"{folder}/old.xls", "wb") as handle:
        handle.write(b"\xd0\xcf\x11\xe0" + b"\x00" * 60)
    with pytest.raises(Exception, match="binary .xls"):
        read_workbooks(spark, folder, schemas.SUPPLIERS).collect()


def test_json_lines_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="jsonl-") + "/logins"
    df = spark.createDataFrame([(1, None, None, "2026-01-01 00:00:00.5", "2026-01-01 01:00:00", None)] * 2,
                               "id long, customer_id long, login_successful boolean, attempted_at string, "
                               "received_at string, channel string") \
        .withColumn("attempted_at", F.to_timestamp_ntz("attempted_at")) \
        .withColumn("received_at", F.to_timestamp_ntz("received_at"))
    exports.export_login_attempts_json(df, folder)
    back = exports.export_login_attempts_json(df, folder)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_conform_reads_epoch_milliseconds_and_iso_text(spark):
    from tallyhouse.functions.conform import conform

    df = spark.createDataFrame([("1751328000123", "5"), ("2025-07-01T00:00:00.123456", "6"), (None, None)],
                               "attempted_at string, id string")
    got = [(r["id"], str(r["attempted_at"])) for r in conform(df, schemas.LOGIN_ATTEMPTS).collect()]
    assert got == [(5, "2025-07-01 00:00:00.123000"), (6, "2025-07-01 00:00:00.123456"), (None, "None")]
