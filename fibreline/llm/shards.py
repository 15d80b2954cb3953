"""Shards of nearly equal bytes, with equal texts kept together.

Texts are divided by largest differencing: a partial partition has a number of bytes for each
shard; again and again the two partial partitions whose shards differ most are combined, the
fullest shard of one with the emptiest of the other, until one partition is left.

Groups of equal texts are the units. The few heaviest units, a bounded number, are combined
first. All others are dealt out over tasks, and each task differences its units together with
its part of the heavy partition, so that light units fill what the heavy ones leave uneven. A
group larger than a whole shard is the one thing that is split.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibreline.session import cut_lineage

#: Units in one task's differencing.
_UNITS = 4000
#: Units above a shard's fair size divided by this are heavy; so there are at most shards times this.
_HEAVY = 1000
#: Pieces for each shard that a split group fills: small enough that differencing levels them.
_PIECES = 16
_KEYS = ["text_hash", "text_crc32", "size", "piece"]


def differencing(sizes: list[int], shards: int, start: list[float] | None = None) -> list[int]:
    """Shard of each unit, so that ``start`` (bytes already in the shards) plus the units' sizes is level."""
    # A partial partition: minus its spread, its age, and for each shard from the emptiest its
    # bytes, its latest unit and a tree of its units. Shards of ``start`` hold their own name as ~name.
    named = sorted((size, -1, ~shard) for shard, size in enumerate(start or [0] * shards))
    heap = [(named[0][0] - named[-1][0], -1, named)]
    heap += [(-size, i, [(0, -1, None)] * (shards - 1) + [(size, i, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    age = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        joined = []
        for (x, old, left), (y, young, right) in zip(a, reversed(b), strict=True):
            held = right if left is None else left if right is None else (left, right)
            joined.append((x + y, max(old, young), held))
        joined.sort(key=lambda shard: shard[:2])
        heapq.heappush(heap, (joined[0][0] - joined[-1][0], age, joined))
        age += 1
    found = [0] * len(sizes)
    for _, _, held in heap[0][2]:
        units, rest, name = [], [held], 0
        while rest:
            node = rest.pop()
            if isinstance(node, tuple):
                rest += node
            elif node is not None and node < 0:
                name = ~node
            elif node is not None:
                units.append(node)
        for unit in units:
            found[unit] = name
    return found


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    A row's size is its text's bytes in UTF-8 plus 8; a null text counts as empty and equals
    one. Slots number a shard's rows from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    rows = cut_lineage(rows)
    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("text_hash", "text_crc32", "size").agg((F.count("*") * F.col("size")).alias("bytes"))
    # Fewer groups than shards can each be larger than a shard.
    large = groups.filter(F.col("bytes") * shards > total).select(
        "text_hash", "text_crc32", "size", F.ceil(F.col("bytes") * shards * _PIECES / total).alias("pieces")
    )
    piece = F.pmod(F.xxhash64("doc_id", "text_hash"), F.coalesce("pieces", F.lit(1)))
    rows = rows.join(F.broadcast(large), ["text_hash", "text_crc32", "size"], "left").withColumn("piece", piece).drop("pieces")
    units = cut_lineage(rows.groupBy(*_KEYS).agg((F.count("*") * F.col("size")).alias("bytes")))
    spark = docs.sparkSession
    is_heavy = F.col("bytes") * shards * _HEAVY > total
    heavy = units.filter(is_heavy).toPandas().sort_values(["bytes", *_KEYS], ignore_index=True)
    heavy["shard"] = differencing(heavy["bytes"].tolist(), shards)
    filled = heavy.groupby("shard")["bytes"].sum().reindex(range(shards), fill_value=0).tolist()
    light = units.filter(~is_heavy)
    tasks = max(1, light.count() // _UNITS)

    def deal(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["bytes", *_KEYS], ignore_index=True)
        turn = int(group["task"][0]) % shards
        start = [filled[(s + turn) % shards] / tasks for s in range(shards)]
        group["shard"] = [(s + turn) % shards for s in differencing(group["bytes"].tolist(), shards, start)]
        return group[[*_KEYS, "shard"]]

    schema = "text_hash bigint, text_crc32 bigint, size bigint, piece bigint, shard int"
    dealt = light.withColumn("task", F.pmod(F.xxhash64(*_KEYS), F.lit(tasks))).groupBy("task").applyInPandas(deal, schema)
    placed = dealt.unionAll(spark.createDataFrame(heavy[[*_KEYS, "shard"]], schema)) if len(heavy) else dealt
    return number_slots(rows.join(placed, _KEYS).drop("piece"), "shard").drop("text_hash")


def number_slots(rows: DataFrame, shard: str, run: int = 20_000) -> DataFrame:
    """``rows`` with ``slot``: gapless numbers from 0 within each value of ``shard``.

    Rows are numbered in runs of about ``run`` that start where the run before them ends, so no
    task sorts a whole shard.
    """
    rows = cut_lineage(rows)
    runs = 1 + rows.count() // run
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(1)), F.lit(runs)))
    counts = rows.groupBy(shard, "run").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(shard).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(shard, "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy(shard, "run").orderBy("doc_id", "text_hash")) - 1
    return (
        rows.withColumn("within", within)
        .join(firsts, [shard, "run"])
        .withColumn("slot", (F.col("first") + F.col("within")).cast("bigint"))
        .drop("run", "first", "within")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 24, with the law that the division keeps: nearly equal bytes.

    ``grown_shard`` is null, as this division is made anew for another number of shards.
    """
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
