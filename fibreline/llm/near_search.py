"""Approximate nearest neighbours by cosine, by counting collisions.

Every block of vectors is projected on many random directions, and each projection is kept as a
sorted array. A query opens a window around its own value in every array. A vector that lies in
the windows of enough arrays is close to the query with high probability; only such vectors are
compared with it. If they are too few, all windows widen together, which counts just the newly
covered positions, until enough vectors were compared or the windows cover the block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline.llm.vectors import best, finite_vectors, search

#: Least number of projections; directions come in whole sets that are orthogonal to each other.
PROJECTIONS = 64
#: Share of the projections in whose windows a vector must lie.
COLLISIONS = 0.6
#: Half the first window's width, in units of a unit vector's typical projection, and its growth.
FIRST, GROWTH = 0.6, 1.25
#: A query is done once so large a share of the block was compared.
COMPARED = 0.06


def _directions(width: int) -> np.ndarray:
    """Orthonormal sets of directions, as columns, scaled so that a unit vector's projections vary by 1."""
    rng = np.random.default_rng(7)
    sets = [np.linalg.qr(rng.normal(size=(width, width)))[0] for _ in range(-(-PROJECTIONS // width))]
    return np.sqrt(width) * np.hstack(sets)


def _scaled(matrix: np.ndarray) -> np.ndarray:
    """Each vector times a power of two that brings its largest component near 1, so that squares are in range."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]) if matrix.size else matrix


def cosines(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with ``query``, summed alike for every row wherever it stands."""
    lengths = np.sqrt((matrix * matrix).sum(axis=1)) * np.sqrt((query * query).sum())
    return (matrix * query).sum(axis=1) / lengths


def near_cosines(ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query, positions and cosines of the ``k`` nearest vectors found in a block."""
    matrix, queries = _scaled(matrix), _scaled(queries)
    directions = _directions(matrix.shape[1])
    project = lambda m: (m / np.sqrt((m * m).sum(axis=1, keepdims=True)) @ directions).T
    values = project(matrix)
    order = np.argsort(values, axis=1).astype(np.int32)
    values = np.take_along_axis(values, order, axis=1)
    centres = project(queries)
    needed = COLLISIONS * len(values)
    enough = min(len(ids), k + 1 + COMPARED * len(ids))
    half, open_ = FIRST, np.arange(len(query_ids))
    ends = lambda half: [np.searchsorted(row, c + half).tolist() for row, c in zip(values, centres, strict=True)]
    counts = np.zeros((len(query_ids), len(ids)), np.uint8 if len(values) < 256 else np.int16)
    low = high = ends(0.0)
    while len(open_):
        lower, upper = ends(-half), ends(half)
        for row, *bounds in zip(order, lower, low, high, upper, strict=True):
            for at in open_:
                a, b, c, d = (bound[at] for bound in bounds)
                counts[at, row[a:b]] += 1
                counts[at, row[c:d]] += 1
        compared = np.count_nonzero(counts[open_] >= needed, axis=1)
        low, high = lower, upper
        widest = half > 2 * np.sqrt(matrix.shape[1])
        open_ = open_[(compared < enough) & (not widest)]
        half *= GROWTH
    found = []
    for at, query_id in enumerate(query_ids):
        near = np.flatnonzero(counts[at] >= needed)
        near = near[ids[near] != query_id]
        scores = cosines(matrix[near], queries[at])
        chosen = best(scores, k)
        found.append((near[chosen], scores[chosen]))
    return found


def nearest_by_cosine(rows: DataFrame, vec_id: str, vector: str, every: int = 50, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id, score: about the ``k`` nearest vectors of every ``every``-th id, nearest first.

    Scores are exact. Rows without an id, or whose vector is null, zero, or holds a null or a
    number that isn't finite, take no part; of repeated ids the greatest vector does. A vector
    shorter than another counts as if it ended in zeros.
    """
    vectors = finite_vectors(rows, vec_id, vector).filter(F.exists("vector", lambda x: x != 0))
    return search(vectors, F.col("vec_id") % every == 0, lambda *block: near_cosines(*block, k), "double", k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours of one in fifty embeddings."""
    return nearest_by_cosine(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
