import corpus_pipeline

from ..conftest import folder


def test_stages_keep_clean_documents_and_their_columns(spark):
    source = folder("sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet").cache()
    labels = spark.read.parquet(f"{source}/labels.parquet")
    kept = {"input": docs.count()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, source).cache()
        assert after.columns == docs.columns
        kept[name] = after.count()
        assert 0 < kept[name]
        docs = after
    assert kept["near duplicates"] < kept["quality rules"] < kept["input"]
    assert kept["personal data"] == kept["near duplicates"]
    assert docs.where("text rlike '[a-z0-9]@mail'").count() == 0
    assert docs.join(labels.where("quality = 0"), "doc_id").count() <= 0.1 * docs.count()
    assert corpus_pipeline.pack_sequences(spark, docs, source).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_an_empty_table(spark):
    source = folder("sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source).count() == 0
