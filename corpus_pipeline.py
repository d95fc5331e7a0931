"""Turn raw documents into packed training sequences, stage by stage.

Every stage reads what the one before kept. Stages take ``(spark, docs, source_dir)``; all but the
last return the columns of ``documents``. ``run`` stores each stage's result as Parquet under
``spark.checkpoint.dir``, so that a stage starts from files instead of a long lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import mixing, near_duplicates, packing, personal_data, quality_rules
from tallyhouse.session import scratch_path


def drop_outliers(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    kept = quality_rules.judge_quality(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    first = near_duplicates.near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Blank out personal data in the texts."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take from each source what its weight allows; a document taken twice comes twice."""
    return mixing.take_mix(docs, mixing.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the texts and place them in training sequences."""
    return packing.pack_sequences(docs)


STAGES = [
    ("quality rules", drop_outliers),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
