"""Toxicity and language models: held-out accuracy, odd texts, empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fibreline.llm import language, toxicity

#: Made-up rows: a null, an empty text, one without letters, a repeated id and a clashing column.
ODD = [(1, None, "x"), (2, "", "x"), (3, "123 !?", "x"), (4, "the end of the thing", "x"), (4, "the end of the thing", "x"), (None, "the", "x")]


@pytest.fixture(scope="module")
def documents(data_root):
    return os.path.join(data_root, "sf0.1")


def test_toxicity_on_documents_never_seen(spark, documents):
    labels = spark.read.parquet(f"{documents}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.toxicity_scores(spark, documents).filter("held_out").join(labels, "doc_id")
    rates = {r["toxic"]: r["rate"] for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.6 and rates[0] < 0.05


def test_misspelt_insult_scores_like_the_insult(spark):
    rows = [(i, f"you {'idiot' if i % 2 else 'friend'} of number{i} and more words") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    insult, misspelt, clean = model.scores(["you idiot", "you idiott", "you friend"])
    assert insult > 0.5 and misspelt > 0.5 > clean


def test_languages_of_documents_never_seen(spark, documents):
    truth = spark.read.parquet(f"{documents}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, documents).filter("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_rare_language_is_learned(spark):
    words = {"en": "the thing with which they were", "de": "und nicht aber auch der über", "eu": "eta zuen baina ere dute izan"}
    names = ["eu" if i % 2000 == 7 else "de" if i % 3 else "en" for i in range(8000)]
    rows = [(i, f"{words[name]} {i}", name) for i, name in enumerate(names)]
    model = language.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), 300)
    assert model.predict([text for _, text, _ in rows])[0] == names


def test_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string, score string")
    model = language.fit(docs.withColumn("lang", F.lit("en")))
    names = [r["lang_pred"] for r in language.identify(docs, model).collect()]
    assert names == ["und", "und", "und", "en", "en", "en"]
    assert language.drop_unidentified(docs, model).collect() == docs.collect()[3:]
    toxic = toxicity.fit(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    scores = [r["score"] for r in toxicity.score(docs, toxic).collect()]
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores)
    assert toxicity.drop_toxic(docs, toxic).collect() == docs.collect()


def test_texts_stay_when_no_document_has_a_language(spark):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string, score string")
    model = language.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert [r["lang_pred"] for r in language.identify(docs, model).collect()] == ["und"] * 6
    assert language.drop_unidentified(docs, model).collect() == docs.collect()[3:]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert language.identify(docs, language.fit(docs)).count() == 0
    model = toxicity.fit(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert model.scores(["anything"])[0] < 0.01
    assert toxicity.score(docs, model).count() == 0
