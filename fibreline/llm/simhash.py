"""Near-duplicate documents by the SimHash of their word shingles.

Documents whose 64-bit fingerprints differ in few bits are linked, and linked documents form
components. Fingerprints, not documents, are compared, so any number of equal copies costs as
much as one. The comparison rests on pivot tables: every fingerprint carries its Hamming
distances to a set of reference fingerprints. By the triangle inequality two fingerprints are
at least as far apart as their distances to any one reference, so a pair whose distances differ
by more than the limit is discarded, and only the pairs that survive are compared bit by bit.

Pairs meet only if they can be close: of ``limit + 2`` blocks of bits, fingerprints within
``limit`` bits of each other agree on two at least, so they share one of the keys that two
blocks make. No link is lost by this.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline.operators.graph import connected_components, look_up
from fibreline.session import cut_lineage

PIVOTS = 12
_SEED = 42


def fingerprint(text: str, words: int = 3) -> int:
    """SimHash of a text's shingles of ``words`` words; 0 for a text without words.

    A-Z are lower-cased, ASCII white space parts words, repeated shingles count each time, and
    a text with fewer words is one shingle. A bit is set if over half of the hashes have it.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    last = ends[words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    hashed = xxhash.xxh64_intdigest
    ones, total = np.zeros(64, np.uint64), len(last)
    for at in range(0, total, 4096):
        spans = zip(first[at : at + 4096], last[at : at + 4096], strict=True)
        hashes = np.array([hashed(joined[a:b], _SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes())


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id, fingerprint as a signed 64-bit number, and two hashes that name the row by its id and text.

    A null text counts as empty.
    """
    named = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_hash"), _text_crc().alias("text_crc"))

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or "", words) for text in batch.column("text")]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            columns = [batch.column("doc_id"), signed, batch.column("row_hash"), batch.column("text_crc")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", "row_hash", "text_crc"])

    return named.mapInArrow(hashed, "doc_id bigint, fingerprint bigint, row_hash bigint, text_crc bigint")


def _text_crc() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))


def _references() -> list[int]:
    """Fixed pseudo-random fingerprints, as signed numbers."""
    drawn = np.random.default_rng(7).integers(0, 1 << 64, PIVOTS, np.uint64)
    return drawn.view(np.int64).tolist()


def _block_keys(limit: int) -> list[Column]:
    """One key for each pair of ``limit + 2`` blocks: the fingerprint with only these blocks' bits kept."""
    bounds = [round(64 * i / (limit + 2)) for i in range(limit + 3)]
    masks = [(1 << end) - (1 << start) for start, end in zip(bounds, bounds[1:], strict=False)]
    signed = [np.array([a | b], np.uint64).view(np.int64).item() for a, b in combinations(masks, 2)]
    return [F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed]


def close_pairs(distinct: DataFrame, limit: int = 2) -> DataFrame:
    """a < b: every pair among the distinct values of ``fingerprint`` that differ in at most ``limit`` bits."""
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*_block_keys(limit))).alias("blocks", "key"))
    shared = keyed.groupBy("blocks", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    met = keyed.join(shared, ["blocks", "key"]).select(
        "blocks", "key", "fingerprint", *(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(r))).alias(f"d{i}") for i, r in enumerate(_references()))
    )
    a, b = met.alias("a"), met.alias("b")
    near = [F.abs(F.col(f"a.d{i}") - F.col(f"b.d{i}")) <= limit for i in range(PIVOTS)]
    verified = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= limit
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("blocks", "key")]
    return a.join(b, reduce(Column.__and__, [*same, F.col("a.fingerprint") < F.col("b.fingerprint"), *near, verified])).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")
    )


def components(marked: DataFrame, limit: int = 2) -> DataFrame:
    """fingerprint, root and component_id of the distinct fingerprints in ``marked`` (doc_id, fingerprint).

    ``root`` is the component's least fingerprint, ``component_id`` the smallest id of its
    documents, null if none has an id.
    """
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    pairs = cut_lineage(close_pairs(distinct, limit))
    ends = pairs.select(F.col("a").alias("node"), F.col("a").alias("link")).unionAll(
        pairs.select(F.col("b").alias("node"), F.col("a").alias("link"))
    )
    groups = connected_components(ends.select("node").distinct(), ends)
    roots = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = roots.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return look_up(roots, smallest, "root", "fingerprint").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, words: int = 3, limit: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id: the smallest document id reachable over close fingerprints.

    Repeated rows come back as often as they are given. A component whose documents all lack an
    id has a null component_id.
    """
    marked = cut_lineage(fingerprints(docs, words))
    found = components(marked, limit).drop("root")
    return look_up(marked, found, "fingerprint", "doc_id").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3, limit: int = 2) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stand for their component: one row of each.

    That is the row with the smallest id, a row without id only where no other is; of several
    texts under one id the one with the smaller hash; of rows equal in id and text any one.
    """
    marked = cut_lineage(fingerprints(docs, words))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash", "text_crc")
    first = marked.groupBy("fingerprint").agg(F.min(order).alias("first")).join(components(marked, limit), "fingerprint")
    kept = first.groupBy("root").agg(F.min("first").alias("first")).select("first.row_hash", "first.text_crc")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_hash"), _text_crc().alias("text_crc"))
    return rows.join(kept, ["row_hash", "text_crc"], "left_semi").dropDuplicates(["row_hash", "text_crc"]).select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits), component_id of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
