"""The corpus pipeline from documents to token files."""

import os

import corpus_pipeline


def test_stages_keep_the_documents_columns_and_drop_what_they_find(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = corpus_pipeline.store(stage(spark, docs, sf001), name)
        assert after.columns == docs.columns and after.count() <= docs.count()
        docs = after
    assert 0.7 * before < docs.count() < before


def test_tokens_follow_each_other(spark, sf001):
    rows = corpus_pipeline.run(spark, sf001).orderBy("start").collect()
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
