"""Readers for the shop's raw inputs: Parquet, CSV shards, column-laid JSON, Avro, workbooks, JDBC."""
