"""Language identification by sparse logistic regression on character n-grams.

A text is a vector of TF-IDF weights: the share of each n-gram among the text's n-grams,
times the n-gram's rarity in the training sample. One weight vector per language is learned
by follow-the-regularised-leader, whose L1 penalty leaves most weights at zero. A temperature
fitted on rows kept out of training then makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline.llm.ngrams import weight_means
from fibreline.llm.samples import fold, labelled_frequencies

ORDERS, BITS = range(1, 4), 16
UNKNOWN = "und"
_SCALE = 20.0
_LETTER = regex.compile(r"\p{L}")


def _have_letters(texts: list[str | None]) -> np.ndarray:
    return np.array([bool(text and _LETTER.search(text)) for text in texts], bool)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: for each language, a weight per n-gram bucket and a 0; ``biases``: one per language."""

    languages: list[str]
    weights: list[np.ndarray]
    biases: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Most probable language and its probability; ``und`` and 0 for texts without a letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        logits = weight_means([text or "" for text in texts], ORDERS, BITS, self.weights) + self.biases
        likely = np.exp(logits - logits.max(axis=1, keepdims=True))
        known = _have_letters(texts)
        best = logits.argmax(axis=1)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
        return names, np.where(known, 1 / likely.sum(axis=1), 0.0)


def _softmax(logits: np.ndarray) -> np.ndarray:
    likely = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return likely / likely.sum(axis=-1, keepdims=True)


def train(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: list[str],
    epochs: int = 4,
    alpha: float = 0.5,
    l1: float = 0.02,
    l2: float = 0.1,
) -> LanguageModel:
    """Weights from four in five rows of each language, the temperature from the rest; no languages without rows."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], [], np.zeros(0))
    truth = np.eye(len(languages))[[languages.index(label) for label in labels]]
    seen = np.zeros(1 << BITS)
    for buckets, _ in rows:
        seen[buckets] += 1
    rarity = np.append(_SCALE * np.log((1 + len(rows)) / (1 + seen)) + _SCALE, 1.0)
    bias = 1 << BITS
    vectors = [(np.append(b, bias), np.append(s, np.float32(1)) * rarity[np.append(b, bias)]) for b, s in rows]
    pulls, squares = np.zeros((bias + 1, len(languages))), np.zeros((bias + 1, len(languages)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = pulls[at]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[at])) / alpha + l2)

    place = (np.cumsum(truth, axis=0) * truth).sum(axis=1)
    aside, learned = np.flatnonzero(place % 5 == 0), np.flatnonzero(place % 5)
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(learned):
            at, x = vectors[i]
            now = weights(at)
            slope = x[:, None] * (_softmax(x @ now) - truth[i])
            grown = squares[at] + slope**2
            pulls[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * now
            squares[at] = grown
    final = weights(slice(None))
    temperature = 1.0
    if len(aside):
        logits = np.array([vectors[i][1] @ final[vectors[i][0]] for i in aside])
        loss = lambda t: -np.log(np.maximum((_softmax(logits / t) * truth[aside]).sum(axis=1), 1e-12)).mean()
        temperature = min(np.geomspace(0.1, 10, 81), key=loss)
    final /= temperature
    columns = [np.append(rarity[:-1] * final[:-1, k], 0).astype(np.float32) for k in range(len(languages))]
    return LanguageModel(languages, columns, final[-1])


def fit(docs: DataFrame, max_rows: int = 3000) -> LanguageModel:
    """Model from at most ``max_rows`` of the documents (doc_id, text, lang) that have a language.

    Each language gets as many rows as the others while it has any, so that rare ones are learned
    too. The biases are then set back to how common the languages are.
    """
    marked = docs.select("doc_id", F.col("lang").alias("label"))
    rows, taken = labelled_frequencies(docs, marked, ORDERS, BITS, max_rows, even=True)
    model = train(rows, taken)
    if not model.languages:
        return model
    common = dict(marked.filter(F.col("label").isin(model.languages)).groupBy("label").count().collect())
    shift = [np.log(common[name] / taken.count(name)) for name in model.languages]
    return replace(model, biases=model.biases + shift)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each document's whole text."""

    def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = model.predict(batch.column("text").to_pylist())
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(named, "doc_id bigint, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is in a language the model can name.

    A model that learned no language, as from documents without any label, can't tell texts
    apart; then every text with a letter stays.
    """

    def identified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            if model.languages:
                yield batch.filter(pc.not_equal(pa.array(model.predict(texts)[0], pa.string()), UNKNOWN))
            else:
                yield batch.filter(pa.array(_have_letters(texts)))

    return docs.mapInArrow(identified, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score for every document.

    The model learns from two in three documents; ``held_out`` marks the third that it never saw.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs.filter(fold("doc_id", 3) != 1))
    return identify(docs, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )
