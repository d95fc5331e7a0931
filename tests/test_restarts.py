"""Re-runnable jobs: a refresh stopped part-way, and batch merges re-applied and resumed."""

import glob
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyhouse import refresh, schemas
from tallyhouse.functions.conform import conform
from tallyhouse.plans import merges
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.shop import ShopTables

from .conftest import folder


def test_refresh_resumes_after_a_stop(spark):
    shop = ShopTables(spark, folder("sf0.001"))
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="warehouse-"))
    loaders = {n: (lambda n=n: conform(shop.table(n), schemas.BY_TABLE[n])) for n in refresh.LOADS}

    def broken_products():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        refresh.refresh_all_tables(spark, {**loaders, "products": broken_products}, warehouse, "run-1")
    resumed = {r["table_name"]: r["row_count"] for r in
               refresh.refresh_all_tables(spark, loaders, warehouse, "run-1").collect()}
    again = {r["table_name"]: r["row_count"] for r in
             refresh.refresh_all_tables(spark, loaders, warehouse, "run-2").collect()}
    assert resumed == again
    assert len(resumed) == 15 and resumed["customers"] == shop.customers.count()


def test_customer_merges_are_idempotent_and_resume(spark):
    # Made-up customer exports over three days; id 1 changes address on day 2.
    rows = [(1, "a", "old", "2026-07-01 09:00:00"), (2, "b", "x", "2026-07-01 10:00:00"),
            (1, "a", "new", "2026-07-02 09:00:00"), (3, "c", "y", "2026-07-03 08:00:00")]
    exports = (spark.createDataFrame(rows, "id long, first_name string, address string, exported_at string")
               .withColumn("exported_at", F.to_timestamp_ntz("exported_at")))
    exports = conform(exports, schemas.CUSTOMERS)
    day = F.date_format("exported_at", "yyyy-MM-dd")
    keys = ["2026-07-01", "2026-07-02", "2026-07-03"]
    root = tempfile.mkdtemp(prefix="merge-")
    table = merges.customer_table(spark, root)
    merges.apply_customer_batch(table, keys[0], exports.where(day == keys[0]))
    merges.apply_customer_batch(table, keys[1], exports.where(day == keys[1]))
    merges.apply_customer_batch(table, keys[1], exports.where(day == keys[1]))
    resumed = merges.customer_table(spark, root)
    assert merges.pending(resumed, keys) == [keys[2]]
    merges.apply_customer_batch(resumed, keys[2], exports.where(day == keys[2]))
    final = merges.apply_customer_batch(resumed, keys[0], exports.where(day == keys[0]))
    assert sorted((r["id"], r["address"]) for r in final.collect()) == [(1, "new"), (2, "x"), (3, "y")]


def _export(spark, *rows):
    frame = spark.createDataFrame(list(rows), "id long, address string, exported_at string")
    return conform(frame.withColumn("exported_at", F.to_timestamp_ntz("exported_at")), schemas.CUSTOMERS)


def test_merges_rewrite_only_touched_slices(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    table = merges.customer_table(spark, root, ids_per_slice=10)
    # Made-up customers in three slices.
    merges.apply_customer_batch(table, "a", _export(spark, *[(i, "old", "2026-07-01 09:00:00") for i in range(30)]))
    before = {n: set(glob.glob(f"{root}/data/_slice={n}/*")) for n in range(4)}
    final = merges.apply_customer_batch(table, "b", _export(spark, (12, "new", "2026-07-02 09:00:00"), (31, "x", "2026-07-02 09:00:00")))
    after = {n: set(glob.glob(f"{root}/data/_slice={n}/*")) for n in range(4)}
    assert [before[n] == after[n] for n in range(4)] == [True, False, True, False]
    rows = {r.id: r.address for r in final.collect()}
    assert rows == {**dict.fromkeys(range(30), "old"), 12: "new", 31: "x"}


def test_merge_stopped_while_replacing_is_finished_by_the_next_job(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="merge-")
    table = merges.customer_table(spark, root, ids_per_slice=10)
    merges.apply_customer_batch(table, "a", _export(spark, (1, "old", "2026-07-01 09:00:00"), (11, "old", "2026-07-01 09:00:00")))

    def stop(batch):
        shutil.rmtree(f"{root}/data/_slice=0")  # a replacement that got halfway
        raise RuntimeError("stopped")

    monkeypatch.setattr(table, "_publish", stop)
    with pytest.raises(RuntimeError):
        merges.apply_customer_batch(table, "b", _export(spark, (1, "new", "2026-07-02 09:00:00")))
    resumed = merges.customer_table(spark, root, ids_per_slice=10)
    assert merges.pending(resumed, ["a", "b", "c"]) == ["c"]
    assert sorted((r.id, r.address) for r in resumed.current().collect()) == [(1, "new"), (11, "old")]


def test_a_merge_computes_its_batch_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(row):
        seen.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize([(i, "Mug(1)", 1.0, 0.0, 1.0) for i in range(5)]).map(counted), merges.ORDER_VALUE)
    table = merges.order_value_table(spark, str(tmp_path / "values"), ids_per_slice=2)
    assert table.merge("2026-01", batch, merges.merge_order_values).count() == 5
    assert seen.value == 5
