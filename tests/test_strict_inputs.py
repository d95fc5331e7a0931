"""Inputs that cannot be read are errors, and batches and clusters settle whatever their order."""

import pytest
from pyspark.sql import types as T

from tallyhouse import schemas
from tallyhouse.functions.conform import conform
from tallyhouse.operators.components import connected_components
from tallyhouse.plans import merges
from tallyhouse.sources.csv_shards import read_csv_shards
from tallyhouse.sources.json_documents import read_json_documents

# The documents below are deliberately damaged for the tests.
NUMBERS = T.StructType([T.StructField("id", T.LongType())])


@pytest.mark.parametrize("damaged", ['[{"id": 1}, {"id"', '{"id": 1}\n{"id": 2}', "id,1", "  "])
def test_unreadable_json_names_its_file(spark, tmp_path, damaged):
    (tmp_path / "good.json").write_text('[{"id": 7}]')
    assert [r.id for r in read_json_documents(spark, str(tmp_path), NUMBERS).collect()] == [7]
    (tmp_path / "bad.json").write_text(damaged)
    with pytest.raises(Exception, match="bad.json"):
        read_json_documents(spark, str(tmp_path), NUMBERS).collect()


def test_byte_order_mark_is_not_part_of_the_first_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffid\n5\n", encoding="utf-8")
    got = read_csv_shards(spark, str(tmp_path / "*.csv"), NUMBERS)
    assert got.columns == ["id"] and [r.id for r in got.collect()] == [5]


@pytest.mark.parametrize(("text", "kind"), [("12.7", T.LongType()), ("maybe", T.BooleanType())])
def test_text_that_a_column_cannot_hold_is_an_error(spark, text, kind):
    with pytest.raises(Exception, match="cannot hold"):
        conform(spark.createDataFrame([(text,)], "v string"), T.StructType([T.StructField("v", kind)])).collect()


def test_a_batch_that_comes_late_is_still_pending(spark, tmp_path):
    table = merges.customer_table(spark, str(tmp_path / "t"))
    empty = spark.createDataFrame([], schemas.CUSTOMERS)
    for key in ("1", "3", "1"):
        merges.apply_customer_batch(table, key, empty)
    assert merges.pending(table, ["1", "2", "3", "4"]) == ["2", "4"]


def test_long_chain_with_falling_ids_settles(spark, monkeypatch):
    rounds = []
    original = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda self, *a, **k: rounds.append(1) or original(self, *a, **k))
    order = [*range(399, 0, -2), *range(0, 400, 2)]
    order = order[len(order) // 2:][::-1] + order[:len(order) // 2][::-1]
    links = [(a, i) for i, pair in enumerate(zip(order, order[1:])) for a in pair]
    got = connected_components(spark.createDataFrame(links, "item long, link long"), "item", "link").collect()
    assert {r.component_id for r in got} == {0} and len(rounds) <= 22
