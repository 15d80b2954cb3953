"""Toxicity scores from embeddings of character n-grams.

A text's hidden vector is the mean embedding of its n-grams, and a linear softmax on it
gives the score; embeddings and softmax are trained together. As a word is the sum of its
n-grams, a misspelling that was never seen still shares most of its vectors with the word.

The softmax is linear in the mean, so after training every n-gram's embedding is reduced to
its part in the difference of the two logits, and scoring is one table look-up per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline.llm.ngrams import weight_means
from fibreline.llm.samples import fold, labelled_frequencies

ORDERS, BITS = range(3, 7), 17
#: Mean vectors of long texts are short; this brings them to a length at which training moves.
_SCALE = 30.0


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: part of each n-gram bucket in the logit, then a 0; ``bias``: the logit of a text without n-grams."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        logits = weight_means(texts, ORDERS, BITS, [self.weights])[:, 0] + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def train(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    dim: int = 8,
    epochs: int = 12,
    rate: float = 0.3,
    batch: int = 64,
) -> ToxicityModel:
    """Embeddings and softmax by mini-batch AdaGrad; without any row, every text scores next to 0."""
    kept = [i for i, (buckets, _) in enumerate(rows) if len(buckets)]
    if not kept:
        return ToxicityModel(np.zeros((1 << BITS) + 1, np.float32), -50.0)
    rng = np.random.default_rng(7)
    embed = rng.normal(0, 0.05, (1 << BITS, dim)).astype(np.float32)
    out = rng.normal(0, 0.5, (dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    embed_sq, out_sq, bias_sq = np.full_like(embed, 1e-8), np.full_like(out, 1e-8), np.full_like(bias, 1e-8)
    truth = np.eye(2, dtype=np.float32)[np.asarray(labels, int)]
    for _ in range(epochs):
        order = rng.permutation(kept)
        for chosen in np.split(order, range(batch, len(order), batch)):
            sizes = [len(rows[i][0]) for i in chosen]
            buckets = np.concatenate([rows[i][0] for i in chosen])
            shares = np.concatenate([rows[i][1] for i in chosen])[:, None] * np.float32(_SCALE)
            hidden = np.add.reduceat(embed[buckets] * shares, np.cumsum([0, *sizes[:-1]]))
            logits = hidden @ out + bias
            likely = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (likely / likely.sum(axis=1, keepdims=True) - truth[chosen]) / len(chosen)
            pull = np.repeat(error @ out.T, sizes, axis=0) * shares
            slope = np.column_stack([np.bincount(buckets, pull[:, k], 1 << BITS) for k in range(dim)])
            touched = np.unique(buckets)
            embed_sq[touched] += slope[touched] ** 2
            embed[touched] -= rate * slope[touched] / np.sqrt(embed_sq[touched])
            for value, change, squares in ((out, hidden.T @ error, out_sq), (bias, error.sum(axis=0), bias_sq)):
                squares += change**2
                value -= rate * change / np.sqrt(squares)
    weights = _SCALE * (embed @ (out[:, 1] - out[:, 0]))
    return ToxicityModel(np.append(weights, 0).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 4500, miss_cost: float = 2.0) -> ToxicityModel:
    """Model from at most ``max_rows`` documents (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) covers.

    Toxic documents are rare, so as many of them are taken as of others, if there are enough. The
    bias is then set back to how common they are, with a toxic document that is missed weighing
    ``miss_cost`` times as much as a clean one that is flagged.
    Where a document has several labels, the greater counts.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).filter("label in (0, 1)")
    rows, taken = labelled_frequencies(docs, marked, ORDERS, BITS, max_rows, even=True)
    model = train(rows, taken)
    if not 0 < sum(taken) < len(taken):
        return model
    common = marked.join(docs.select("doc_id"), "doc_id", "left_semi").agg(F.avg("label")).first()[0]
    odds = lambda share: np.log(share / (1 - share))
    return replace(model, bias=float(model.bias + odds(common) - odds(sum(taken) / len(taken)) + np.log(miss_cost)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of each document's whole text; a null text scores as an empty one."""

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text").fill_null("").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text").fill_null("").to_pylist())
            yield batch.filter(pc.less(pa.array(scores), threshold))

    return docs.mapInArrow(clean, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted for every document.

    The model learns from ``labels`` of four in five documents; ``held_out`` marks the fifth
    that it never saw, on which its accuracy can be measured.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit(docs.filter(fold("doc_id", 5) != 0), labels)
    return score(docs, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
