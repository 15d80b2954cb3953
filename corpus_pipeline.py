"""A training corpus from raw documents: five stages, each a Spark job over all that the one before it kept.

``run`` applies the stages of ``STAGES`` to the table ``documents`` of a folder. Every stage's
result is written as Parquet below the session's checkpoint folder and read again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibreline.llm import language, mixing, pieces, simhash, toxicity
from fibreline.session import scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letter, and no others.

    The score decides nothing: clean texts score as low as 0.34, while a single letter among
    digits can score 1, so no minimum would part them.
    """
    return language.drop_unidentified(docs, language.fit(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier, trained on the labelled ones, finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents until each source has its share of the words."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, ready for training."""
    return pieces.encode_documents(docs, pieces.read_model(pieces.default_model()))


STAGES = [
    ("language identification", identify_languages),
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``: doc_id, ids, n_tokens, decoded."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
