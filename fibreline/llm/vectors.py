"""Searching a table of vectors in blocks.

A set of queries is compared with all vectors as a grid: both are dealt into blocks of bounded
size, each pair of blocks meets in one task, and each query's best rows of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors and most queries in a block, and least blocks of vectors.
_VECTORS, _QUERIES, _BLOCKS = 16_384, 4_096, 16

#: Given ids and vectors of a block, and ids and vectors of queries: for each query, positions and scores.
BlockSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]


def finite_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """vec_id and vector (doubles) of rows with an id and a vector whose components are all finite.

    Of repeated ids the greatest vector stays.
    """
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.select(F.col(vec_id).cast("bigint").alias("vec_id"), values.alias("vector")).filter(finite)
    return kept.filter("vec_id is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors in ascending order of ids; short vectors end in zeros."""
    table = table.sort_by("vec_id").combine_chunks()
    lists = table.column("vector").combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.float64()))
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), max(lengths, default=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return table.column("vec_id").to_numpy(), matrix


def search(vectors: DataFrame, is_query: Column, block_search: BlockSearch, score_type: str, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: for each query its ``k`` best other vectors, ties to smaller ids."""
    counts = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, packs = max(_BLOCKS, -(-counts[0] // _VECTORS)), max(1, -(-counts[1] // _QUERIES))
    spread = lambda seed, parts: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    base = vectors.withColumn("block", spread(1, blocks)).withColumn("pack", each(packs))
    queries = vectors.filter(is_query).withColumn("pack", spread(2, packs)).withColumn("block", each(blocks))

    def compare(base: pa.Table, queries: pa.Table) -> pa.Table:
        ids, matrix = _matrix(base)
        query_ids, wanted = _matrix(queries)
        width = max(matrix.shape[1], wanted.shape[1])
        padded = [np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (matrix, wanted)]
        found = block_search(ids, padded[0], query_ids, padded[1]) if len(ids) and len(query_ids) else []
        at = np.concatenate([at for at, _ in found]) if found else np.zeros(0, int)
        scores = np.concatenate([s for _, s in found]) if found else np.zeros(0)
        owners = np.repeat(query_ids[: len(found)], [len(at) for at, _ in found])
        kind = pa.int64() if score_type == "bigint" else pa.float64()
        return pa.table({"query_id": pa.array(owners, pa.int64()), "vec_id": pa.array(ids[at], pa.int64()), "score": pa.array(scores, kind)})

    grid = base.groupBy("block", "pack").cogroup(queries.groupBy("block", "pack"))
    found = grid.applyInArrow(compare, f"query_id bigint, vec_id bigint, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` greatest scores, greatest first, ties in order of position."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, ties = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        chosen = np.sort(np.append(above, ties[: k - len(above)]))
    else:
        chosen = np.arange(len(scores))
    return chosen[np.argsort(-scores[chosen], kind="stable")]
