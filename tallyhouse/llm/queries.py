"""Each corpus job over a folder of tables: ``(spark, source_dir)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (fingerprints, licenses, mixing, near_duplicates, packing, personal_data, quality_model,
                            quality_rules, repeats, vector_packing)


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is cut from each document because it repeats elsewhere."""
    return repeats.repeats_removed(_documents(spark, source_dir))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixing.mix_sources(_documents(spark, source_dir))


def near_duplicates_by_ngrams(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(_documents(spark, source_dir))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return packing.packed_pieces(_documents(spark, source_dir))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences with several limits."""
    return vector_packing.packed_documents(_documents(spark, source_dir))


def quality_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    return quality_rules.judge_quality(_documents(spark, source_dir))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A learned quality score for each document."""
    return quality_model.score_quality(_documents(spark, source_dir))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_report(_documents(spark, source_dir))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices in each document."""
    return licenses.scan_licenses(_documents(spark, source_dir))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint, and how it compares with an edited copy and another document."""
    return fingerprints.edited_likeness(_documents(spark, source_dir))
