"""Phrases whose words come together more often than chance, mined from whole texts.

Mining is relational. An occurrence relation says which frequent phrase of k words begins at each place
of a text, in order, and it is stored before the next length is tried. Joining it with
itself on adjacent places gives the occurrences with k + 1 words, counting groups them, and only
those of frequent groups stay. Since a phrase is no more frequent than its parts, none is missed.

Pieces are parted by punctuation and line ends, so that no phrase spans them: a break takes a place of its
own, which no phrase holds. Occurrences stay with their text, so no length needs a shuffle of
them; only counts, added up per task before, are shuffled.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibreline.llm.counting import NumberTable, added_up
from fibreline.session import cut_lineage, scratch_path

_BREAK = b"\xff"  # no byte of UTF-8 text
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
#: Different words that a task counts before it passes them on.
_COUNTED = 500_000
#: Frequent groups sent to the executors at once; with more, the relation is gone through again.
GROUPS_AT_ONCE = 500_000
#: Texts that a task works on at once, so that its arrays stay small beside the groups.
TEXTS_AT_ONCE = 1_000


def words_and_breaks(text: bytes) -> list[bytes]:
    """The words of a text with A-Z lower-cased, and a break wherever a piece ends."""
    return text.translate(_FOLD).replace(_BREAK, b" \xff ").split()


def _few_at_once(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    return zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(_BREAK, None)
            columns = [pa.array([lang] * len(found)), pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "a"])
        counts.clear()

    for batch in _few_at_once(batches):
        for lang, text in _texts(batch):
            counts[lang].update(words_and_breaks(text))
        if sum(map(len, counts.values())) > _COUNTED:
            yield from counted()
    yield from counted()


def _adjacent(column: pa.ListArray) -> np.ndarray:
    """Both phrases at adjacent places as one number, for each place of the column's texts, 0 where one lacks."""
    ids, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
    pairs = np.zeros(len(ids), np.int64)
    pairs[:-1] = ids[:-1].astype(np.int64) << 32 | ids[1:]
    pairs[:-1][(ids[:-1] == 0) | (ids[1:] == 0)] = 0
    pairs[ends[ends > 0] - 1] = 0
    return pairs


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = (_adjacent(batch.column("ids")) for batch in _few_at_once(batches))
    for found in added_up(np.unique(some[some != 0], return_counts=True) for some in pairs):
        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["pair", "a"])


def _numbered(groups: DataFrame) -> DataFrame:
    """``groups``, computed once, with a gapless ``id`` from 1."""
    placed = cut_lineage(groups.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    # One row per partition, so the running sum over all of them stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
    offsets = sizes.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), part == F.col("part")).withColumn("id", (F.col("offset") + within + 1).cast("int")).drop("place", "part", "offset")


def _occurrences(rows: DataFrame, groups: DataFrame, finder: Callable[[pa.Table], Callable], at_once: int) -> DataFrame:
    """``ids``: the number of the group that begins at each place of each row, 0 where none does, stored in order.

    ``finder`` turns some of the groups into a function that finds them in a batch.
    """
    spark = rows.sparkSession
    passes = max(1, -(-groups.count() // at_once))
    rows = rows.withColumn("ids", F.lit(None).cast("array<int>"))
    for number in range(passes):
        some = spark.sparkContext.broadcast(groups.filter(F.col("id") % passes == number).toArrow())
        kept = [c for c in rows.columns if c != "ids"] if number + 1 < passes else []

        def label(batches: Iterable[pa.RecordBatch], some=some, kept=kept) -> Iterator[pa.RecordBatch]:
            find = finder(some.value)
            for batch in _few_at_once(batches):
                found, lengths = find(batch)
                if batch.column("ids").null_count < len(batch):
                    found = np.maximum(found, batch.column("ids").flatten().to_numpy())
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), ids], [*kept, "ids"])

        schema = ", ".join([*(f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept), "ids array<int>"])
        path = scratch_path(spark, "occurrences")
        rows.mapInArrow(label, schema).write.parquet(path)
        rows = spark.read.parquet(path)
        some.unpersist()
    return rows


def _word_finder(words: pa.Table) -> Callable:
    known = defaultdict(dict)
    for lang, word, number in zip(*(words.column(c).to_pylist() for c in ("lang", "phrase", "id")), strict=True):
        known[lang][word.encode()] = number

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, list[int]]:
        found = []
        for lang, text in _texts(batch):
            of, words = known[lang], words_and_breaks(text)
            found.append(np.fromiter((of.get(word, 0) for word in words), np.int32, len(words)))
        return np.concatenate(found) if found else np.zeros(0, np.int32), [len(ids) for ids in found]

    return find


def _pair_finder(groups: pa.Table) -> Callable:
    known = NumberTable(groups.column("pair").to_numpy(), groups.column("id").to_numpy())

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        column = batch.column("shorter")
        return known.find(_adjacent(column))[0].astype(np.int32), column.value_lengths().to_numpy()

    return find


def frequent_phrases(docs: DataFrame, longest: int, support: int, at_once: int = GROUPS_AT_ONCE) -> tuple[list[DataFrame], DataFrame]:
    """Phrases with at least ``support`` occurrences by number of words, and ``n``, all words, for each lang.

    Phrases have lang, phrase, a (occurrences) and id; those of several words also first and rest,
    the ids of the phrases without their last and without their first word.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, phrase binary, a bigint").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    # Rare words go on as one number for each lang.
    kept = F.when(F.col("a") >= support, F.col("phrase").cast("string"))
    words = cut_lineage(counted.groupBy("lang", kept.alias("phrase")).agg(F.sum("a").alias("a")))
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    levels = [_numbered(words.filter("phrase is not null"))]
    found = _occurrences(texts, levels[0].select("lang", "phrase", "id"), _word_finder, at_once)
    for size in range(2, longest + 1):
        pairs = found.mapInArrow(_count_pairs, "pair bigint, a bigint").groupBy("pair").agg(F.sum("a").alias("a")).filter(F.col("a") >= support)
        groups = _numbered(pairs)
        first = levels[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"))
        rest = levels[-1].select(F.col("id").alias("rest"), F.substring_index("phrase", " ", -1).alias("last"))
        halves = groups.withColumns({"first": F.shiftright("pair", 32).cast("int"), "rest": F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")})
        levels.append(
            cut_lineage(
                halves.join(first, "first").join(rest, "rest").select("lang", F.concat_ws(" ", "start", "last").alias("phrase"), "a", "id", "first", "rest")
            )
        )
        if size < longest:
            found = _occurrences(found.withColumnRenamed("ids", "shorter"), groups.select("pair", "id"), _pair_finder, at_once)
    return levels, totals


def collocations(docs: DataFrame, longest: int = 5, support: int = 100, top: int = 2000, at_once: int = GROUPS_AT_ONCE) -> DataFrame:
    """The ``top`` phrases of each lang in ``docs`` (lang, text) by how much more often they occur than chance.

    A phrase of ``a`` occurrences is cut in two where its score, 1000 a n / (l r) without fraction,
    is lowest; l and r count the parts, n all words of the lang. Phrases that occur only within one longer
    phrase are left out. Ties go to the more frequent phrase, then to the first in byte
    order. A null lang is ``und``; null and empty texts hold no words.
    """
    levels, totals = frequent_phrases(docs, longest, support, at_once)
    known = reduce(DataFrame.unionAll, [level.select("lang", "phrase", "a") for level in levels])
    alone = []
    for shorter, longer in zip(levels[1:], [*levels[2:], None], strict=True):
        if longer is not None:
            # A phrase within a longer one that is as frequent is also within one with just one more word.
            within = longer.select(F.explode(F.array("first", "rest")).alias("id"), "a").distinct()
            shorter = shorter.join(within, ["id", "a"], "left_anti")
        alone.append(shorter.select("lang", "phrase", "a"))
    size = F.size(F.split("phrase", " "))
    cuts = reduce(DataFrame.unionAll, alone).withColumns({"size": size, "k": F.explode(F.sequence(F.lit(1), size - 1))})
    parts = cuts.select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("start"), F.expr("substring_index(phrase, ' ', k - size)").alias("end")
    )
    part = lambda name, count: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    exact = lambda x, y: F.col(x).cast("decimal(19,0)") * F.col(y).cast("decimal(18,0)")
    scored = (
        parts.join(part("start", "l"), ["lang", "start"])
        .join(part("end", "r"), ["lang", "end"])
        .join(totals, "lang")
        .withColumns({"above": exact("a", "n") * F.lit(1000).cast("decimal(4,0)"), "below": exact("l", "r")})
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words for each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
