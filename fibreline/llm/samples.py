"""Bounded samples of labelled documents, as n-gram frequencies on the driver, to fit classifiers on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreline.llm.ngrams import frequencies


def fold(doc_id: str | Column, folds: int) -> Column:
    """Which of ``folds`` equal parts a document is in, by the CRC-32 of its id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % folds


def labelled_frequencies(
    docs: DataFrame, labels: DataFrame, orders: range, bits: int, max_rows: int, even: bool = False
) -> tuple[list[tuple[np.ndarray, np.ndarray]], list]:
    """N-gram frequencies and labels of at most ``max_rows`` documents, the same ones on every run.

    ``docs`` has doc_id and text, ``labels`` doc_id and label. Documents are taken in the
    order of a hash of their ids; with ``even``, so that each label gets as many rows as the others
    while it has any. Null ids, texts and labels are left out; of repeated ids
    the greatest text and label count.
    """
    marked = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    place = F.xxhash64("doc_id")
    if even:
        # Places from 0 to the number of rows with the label, so rare labels come as early as common ones.
        marked = marked.join(marked.groupBy("label").agg(F.count("*").alias("rows")), "label")
        place = F.pmod(place, F.lit(1 << 40)) * F.col("rows").cast("double")
    picked = marked.orderBy(place, "doc_id").limit(max_rows).select("doc_id", "label")
    texts = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(picked), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.max("label").alias("label"))
    )
    kind = texts.schema["label"].dataType.simpleString()

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [frequencies(text, orders, bits) for text in batch.column("text").to_pylist()]
            columns = [
                batch.column("doc_id"),
                pa.array([i for i, _ in found], pa.list_(pa.int32())),
                pa.array([x for _, x in found], pa.list_(pa.float32())),
                batch.column("label"),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "buckets", "shares", "label"])

    schema = f"doc_id bigint, buckets array<int>, shares array<float>, label {kind}"
    table = texts.mapInArrow(features, schema).toArrow()
    rows = [
        (np.asarray(b.values), np.asarray(s.values))
        for b, s in zip(table.column("buckets"), table.column("shares"), strict=True)
    ]
    order = np.argsort(table.column("doc_id").to_numpy())
    labels = table.column("label").to_pylist()
    return [rows[i] for i in order], [labels[i] for i in order]
