"""Mixing sources to target weights, by repeating and thinning documents.

Each source gets a share of the corpus by its weight, but no more than ``limit`` times its own
size, and what that cuts off goes to the others by weight. A source's rate is its target over
its size: a document is taken ``floor(rate)`` times, and once more with a probability equal to
the rate's fraction, decided by a hash of its id and text, so a rerun takes the same copies.

On a source with few documents, one long text more or less would miss the target. So the draw below which a
source's documents get their further copy is not the fraction itself but the step near it up to which their
sizes, added up in the order of their draws, come closest to what is still to be taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibreline.session import cut_lineage

#: Sources up to this number are sent to every executor; more are joined by a shuffle.
_BROADCAST_ROWS = 100_000
#: Steps in which draws from 0 to 1 are added up.
_STEPS = 4096


def word_count(text: Column) -> Column:
    """Number of words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def rising_weight(turn: Column) -> Column:
    """Weights 1, 2, 3 and again from 1, by a source's place in the order of names."""
    return turn % 3 + 1


def source_targets(sizes: DataFrame, weight=rising_weight, limit: int = 3) -> DataFrame:
    """source, source_size and target from one row per source (source, source_size).

    ``weight`` gives a source's weight from its place by code point, from 0, nulls last. Sources
    whose limit lies below their part by weight are filled to the limit, those that need it most
    first; the rest share what remains by weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.select(
        "source",
        "source_size",
        weight(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1).cast("double").alias("weight"),
        (limit * F.col("source_size")).cast("double").alias("most"),
        F.sum("source_size").over(everything).alias("total"),
    ).withColumn("need", F.row_number().over(Window.orderBy(F.col("most") / F.col("weight"), "source")))
    before = Window.orderBy("need").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("need").rowsBetween(0, Window.unboundedFollowing)
    # What one unit of weight gets if all sources before this one are filled and no other is.
    level = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = ranked.withColumn("level", level)
    unfilled = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.struct("need", "level"))
    shared = levelled.withColumn("first", F.min(unfilled).over(everything))
    part = F.when(F.col("need") >= F.col("first.need"), F.col("first.level") * F.col("weight"))
    return shared.select("source", "source_size", F.least("most", part).alias("target"))


def _planned(docs: DataFrame, weight, limit: int, seed: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, with size, source_size, target and copies."""
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col("source").alias("of"),
        word_count(F.col("text")).alias("size"),
        (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / (1 << 40)).alias("draw"),
    )
    step = F.floor(F.col("draw") * _STEPS).alias("step")
    steps = cut_lineage(sized.groupBy(F.col("of").alias("source"), step).agg(F.sum("size").alias("words")))
    sizes = steps.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = cut_lineage(_bounds(source_targets(sizes, weight, limit), steps))
    if targets.count() <= _BROADCAST_ROWS:
        targets = F.broadcast(targets)
    copies = F.col("whole") + (F.col("draw") < F.col("bound")).cast("int")
    return sized.join(targets, F.col("of").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def _bounds(targets: DataFrame, steps: DataFrame) -> DataFrame:
    """``targets`` with whole, the copies that each document gets, and bound, below which draw it gets one more."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rated = targets.withColumn("whole", F.floor(rate)).withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
    in_order = Window.partitionBy("of").orderBy("step")
    so_far = steps.withColumnRenamed("source", "of").withColumn("words", F.sum("words").over(in_order))
    missed = F.struct(F.abs(F.col("words") - F.col("wanted")).alias("missed"), ((F.col("step") + 1) / _STEPS).alias("bound"))
    none = F.struct(F.col("wanted").alias("missed"), F.lit(0.0).alias("bound"))
    return (
        rated.join(so_far, F.col("of").eqNullSafe(F.col("source")))
        .groupBy("source", "source_size", "target", "whole", "wanted")
        .agg(F.min(missed).alias("nearest"))
        .withColumn("bound", F.least("nearest", none)["bound"])
        .drop("wanted", "nearest")
    )


def mix(docs: DataFrame, weight=rising_weight, limit: int = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, with all their columns, as often as the mix takes them.

    Null sources are one source. Null and empty texts have size 0; where a whole source has no
    words, each of its rows is taken once. Rows equal in id and text are taken equally often.
    """
    planned = _planned(docs, weight, limit, seed).filter("copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_plan(docs: DataFrame, weight=rising_weight, limit: int = 3, seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target and taken (words, repeats counted) for every row of ``docs``."""
    return _planned(docs, weight, limit, seed).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, with sources weighing 1, 2, 3 in turn."""
    return mix_plan(spark.read.parquet(f"{data_dir}/documents.parquet"))
