"""The pipeline from documents to sequences."""

import corpus_pipeline


def test_stages_keep_columns_and_shrink(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf001), "test")
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == before


def test_odd_documents(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
