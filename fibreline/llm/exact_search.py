"""Exact top-k search by inner product, accumulated term by term.

A vector's components are its terms, and a block keeps a posting list per term: the vectors
with a non-zero weight there, and the weights. A query walks over its own terms and adds each
one's weighted postings to an array with a score per vector of the block; the best scores are
then selected without sorting the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline.llm.vectors import best, finite_vectors, search

_LONG = (1 << 63) - 1


def _postings(matrix: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For each term the vectors that have it, all of them as a slice, and their weights."""
    lists = []
    for weights in matrix.T:
        at = np.flatnonzero(weights)
        lists.append((slice(None), weights.copy()) if len(at) == len(weights) else (at, weights[at]))
    return lists


def top_products(ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query, positions and integer scores of the ``k`` vectors of a block with the largest inner products.

    Scores beyond the range of a 64-bit number are cut to it.
    """
    largest = lambda m: float(np.abs(m).max(initial=0))
    wide = largest(matrix) * largest(queries) * matrix.shape[1] >= _LONG
    whole = (lambda m: np.array([[int(x) for x in row] for row in m], object)) if wide else lambda m: m.astype(np.int64)
    postings, found = _postings(whole(matrix)), []
    for query_id, query in zip(query_ids, whole(queries), strict=True):
        scores = np.zeros(len(ids), object if wide else np.int64)
        for term in np.flatnonzero(query):
            at, weights = postings[term]
            scores[at] += query[term] * weights
        others = np.flatnonzero(ids != query_id)
        scores = np.clip(scores, -_LONG - 1, _LONG).astype(np.int64)[others]
        chosen = best(scores, k)
        found.append((others[chosen], scores[chosen]))
    return found


def nearest_by_product(rows: DataFrame, vec_id: str, vector: str, every: int = 100, scale: int = 1024, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` largest inner products of every ``every``-th id with all others.

    Components count as ``floor(scale * x)``. Rows without an id, or whose vector is null or holds
    a null or a number that isn't finite, take no part; of repeated ids the greatest vector does.
    A vector shorter than another counts as if it ended in zeros.
    """
    vectors = finite_vectors(rows, vec_id, vector)
    block = lambda ids, m, query_ids, q: top_products(ids, np.floor(m * scale), query_ids, np.floor(q * scale), k)
    return search(vectors, F.col("vec_id") % every == 0, block, "bigint", k)


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest inner products for one in a hundred embeddings."""
    return nearest_by_product(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
