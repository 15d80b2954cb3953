"""The corpus pipeline over the small documents table, stage by stage and as a whole."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    named = corpus_pipeline.identify_languages(spark, docs, odd)
    assert named.columns == docs.columns
    assert named.count() == docs.filter(docs["text"].rlike(r"\p{L}")).count()


def test_whole_pipeline(spark, odd):
    found = corpus_pipeline.run(spark, odd)
    assert found.count() > 0
    assert found.filter("size(ids) != n_tokens").count() == 0
