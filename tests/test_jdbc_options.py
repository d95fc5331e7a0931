"""JDBC publication and partitioned reads: the options handed to Spark's JDBC source."""

from tallyhouse.sinks.jdbc import publish_options, quote_identifier
from tallyhouse.sources.jdbc import finished_orders_query, partitioned_read_options


def test_quoted_table_names():
    assert quote_identifier("finished order value") == '"finished order value"'
    assert quote_identifier('odd"name') == '"odd""name"'


def test_publish_replaces_whole_table():
    options = publish_options("jdbc:example://warehouse", "finished order value", {"user": "etl"})
    assert options["dbtable"] == '"finished order value"'
    assert options["truncate"] == "false" and options["user"] == "etl"


def test_partitioned_read_filters_in_database():
    options = partitioned_read_options("jdbc:example://warehouse", finished_orders_query(), "id", 1, 1000, 4)
    assert options["dbtable"] == """(SELECT * FROM "orders" WHERE status = 'FINISHED') sliced"""
    assert (options["partitionColumn"], options["lowerBound"], options["upperBound"], options["numPartitions"]) == (
        "id", "1", "1000", "4")
