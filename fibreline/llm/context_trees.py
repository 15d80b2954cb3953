"""Log-probabilities of texts by context-tree weighting over bytes.

A byte is coded as eight binary decisions. Every decision has a tree of contexts, the bytes before
it, up to ``depth`` of them, and every node of a tree estimates the decision from what it
counted in the training texts (Krichevsky and Trofimov's estimate). A node's weighted probability is
half its own estimate's and half the product of the nodes one byte deeper, which mixes
all depths by how well they foretold the training texts. Where a context was never seen, the
deepest one that was decides.

The trees are built level by level as Spark aggregates, since all that a text needs of them is the probability
of each of its n-grams of ``depth`` + 1 bytes. Frequent n-grams and words reach the tasks that score
texts as tables of bounded size; what these lack is looked up in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline.llm.counting import NumberTable, added_up
from fibreline.llm.samples import fold
from fibreline.session import scratch_path

DEPTH = 5
#: Words and n-grams sent to the executors; the rest is joined.
MOST_WORDS, MOST_GRAMS = 300_000, 1_000_000
#: Rarer ones are always joined: they are many, and each is of use to few texts.
_COMMON = 8
_END = b"\n"
_COUNTED_WORDS = 500_000
#: Bytes of text worked on at once.
_PART = 1 << 20


def tokens(text: bytes) -> list[bytes]:
    """Words of a text with A-Z lower-cased, then the end of the text."""
    return [*text.lower().split(), _END]


def _grams(words: list[bytes], depth: int) -> Iterator[np.ndarray]:
    """The last ``depth`` + 1 bytes at each byte of a text, as numbers; the text begins after line ends."""
    text = _END * depth + b" ".join(words[:-1]) + _END
    for start in range(0, len(text) - depth, _PART):
        part = np.frombuffer(text, np.uint8, min(_PART + depth, len(text) - start), start)
        size = len(part) - depth
        grams = np.zeros(size, np.int64)
        for before in range(depth + 1):
            grams <<= 8
            grams |= part[before : before + size]
        yield grams


def _counts(texts: DataFrame, depth: int) -> DataFrame:
    """word or gram, and n: how often it occurs in the texts to ``learn`` from; n-grams of other texts have 0."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()
        full = []

        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            waiting, size = {True: [], False: []}, 0
            for batch in batches:
                for learn, text in zip(batch.column("learn").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                    found = tokens(text)
                    if learn:
                        words.update(found)
                    for grams in _grams(found, depth):
                        waiting[learn].append(grams)
                        size += len(grams)
                    if size > 2 * _PART:
                        yield from uniques(waiting)
                        waiting, size = {True: [], False: []}, 0
                    if len(words) > _COUNTED_WORDS:
                        full.append(rows(words=words))
                        words.clear()
            yield from uniques(waiting)

        def uniques(waiting: dict[bool, list[np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for learn, grams in waiting.items():
                if grams:
                    keys, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield keys, n * learn

        def rows(words: dict | None = None, grams: tuple | None = None) -> pa.RecordBatch:
            if grams is None:
                columns = [pa.array(words.keys(), pa.binary()), pa.nulls(len(words), pa.int64()), pa.array(words.values(), pa.int64())]
            else:
                columns = [pa.nulls(len(grams[0]), pa.binary()), *map(pa.array, grams)]
            return pa.RecordBatch.from_arrays(columns, ["word", "gram", "n"])

        for found in added_up(parts()):
            yield rows(grams=found)
            yield from full
            full.clear()
        yield from full
        yield rows(words=words)

    return texts.mapInArrow(count, "word binary, gram bigint, n bigint").groupBy("word", "gram").agg(F.sum("n").alias("n"))


def _log_gamma(x: Column) -> Column:
    """ln of the gamma function above 0, by Stirling's series eight steps further up."""
    y = x + 8
    steps = x
    for step in range(1, 8):
        steps = steps * (x + step)
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, 3)) + 1 / (1260 * F.pow(y, 5))
    return (y - 0.5) * F.ln(y) - y + 0.5 * math.log(2 * math.pi) + series - F.ln(steps)


def _estimate() -> Column:
    """ln of the Krichevsky-Trofimov probability of ``n0`` zeros and ``n1`` ones."""
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    seen = _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - _log_gamma(n0 + n1 + 1) - math.log(math.pi)
    return F.when(F.col("n0") + F.col("n1") > 0, seen).otherwise(0.0)


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "trees")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _decisions(grams: DataFrame) -> DataFrame:
    """The eight decisions of each n-gram's last byte: ``at``, the context with the bits before as its last byte, and ``bit``."""
    bits = grams.withColumns({"byte": F.col("gram").bitwiseAND(F.lit(255)), "bit_at": F.explode(F.sequence(F.lit(0), F.lit(7)))})
    node = F.expr("shiftleft(1L, bit_at) | shiftright(byte, 8 - bit_at)")
    context = F.col("gram").bitwiseAND(F.lit(~255))
    return bits.select("gram", "n", context.bitwiseOR(node).alias("at"), F.expr("shiftright(byte, 7 - bit_at) & 1").alias("bit"))


def gram_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """gram and log10_p: the probability of each n-gram's last byte after the others, learnt from their counts ``n``."""
    ones = F.when(F.col("bit") == 1, F.col("n")).otherwise(0)
    leaves = _decisions(grams).groupBy("at").agg(F.sum(F.col("n") - ones).alias("n0"), F.sum(ones).alias("n1"))
    levels = [_stored(leaves.withColumns({"weighted": _estimate(), "stop": F.lit(1.0)}))]
    half = math.log(0.5)
    for size in range(depth, 0, -1):
        # The context without its oldest byte; ``at`` has ``size`` bytes then.
        shorter = F.col("at").bitwiseAND(F.lit((1 << 8 * size) - 1)).alias("at")
        joined = levels[0].groupBy(shorter).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("weighted").alias("deeper"))
        own, most = joined.withColumn("own", _estimate()), F.greatest("own", "deeper")
        weighted = half + most + F.ln(F.exp(F.col("own") - most) + F.exp(F.col("deeper") - most))
        stop = F.exp(half + F.col("own") - F.col("weighted"))
        levels.insert(0, _stored(own.withColumn("weighted", weighted).withColumn("stop", stop).drop("own", "deeper")))
    estimate = (F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1)
    # ``one``: what shallower nodes give to a decision for 1; ``left``: the weight not yet given away.
    path = levels[0].select("at", F.lit(0.0).alias("one"), F.lit(1.0).alias("left"), estimate.alias("estimate"), "stop")
    for size, level in enumerate(levels[1:], 1):
        above = path.select(F.col("at").alias("above"), "one", "left", F.col("estimate").alias("before"), F.col("stop").alias("stopped"))
        met = level.join(above, F.col("at").bitwiseAND(F.lit((1 << 8 * size) - 1)) == F.col("above"))
        seen = F.col("n0") + F.col("n1") > 0
        path = met.select(
            "at",
            F.when(seen, F.col("one") + F.col("left") * F.col("stopped") * F.col("before")).otherwise(F.col("one")).alias("one"),
            F.when(seen, F.col("left") * (1 - F.col("stopped"))).otherwise(F.col("left")).alias("left"),
            F.when(seen, estimate).otherwise(F.col("before")).alias("estimate"),
            F.when(seen, F.col("stop")).otherwise(F.col("stopped")).alias("stop"),
        )
    one = path.select("at", (F.col("one") + F.col("left") * F.col("estimate")).alias("one"))
    taken = F.when(F.col("bit") == 1, F.col("one")).otherwise(1 - F.col("one"))
    return _decisions(grams).join(one, "at").groupBy("gram").agg(F.sum(F.log10(taken)).alias("log10_p"))


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Common rows with the greatest ``n``, cut at a power of two so that there are ``most`` at the most."""
    sizes = counts.filter(F.col("n") >= _COMMON).groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    total, least = 0, 63
    for power, rows in sorted(sizes, reverse=True):
        total += rows
        if total > most:
            break
        least = power
    return counts.filter(F.col("n") >= (1 << least) - 0.5)


def score_texts(
    docs: DataFrame, learn: Column, depth: int = DEPTH, most_words: int = MOST_WORDS, most_grams: int = MOST_GRAMS
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its log10 probability, learnt from the rows for which ``learn`` holds.

    What is scored is the sequence of a text's words, A-Z lower-cased and parted by one space, and its end; a
    null text is empty. ``score`` is the context trees' value and ``bits_per_byte`` its code
    length; ``base_score`` is that of words drawn one by one by their frequency. n_tokens, n_known (tokens that occur in
    training) and train_tokens count words and ends.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = _stored(_counts(texts.select("text", "learn"), depth))
    words, grams = counts.filter("gram is null").select("word", "n"), counts.filter("word is null").select("gram", "n")
    learnt, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    chances = _stored(gram_probabilities(grams, depth).join(grams, "gram"))
    few_words = spark.sparkContext.broadcast(_most_frequent(words, most_words).toArrow())
    few_grams = spark.sparkContext.broadcast(_most_frequent(chances, most_grams).select("gram", "log10_p").toArrow())

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = few_words.value
        weights = dict(zip(common.column("word").to_pylist(), np.log10(common.column("n").to_numpy() + 0.1).tolist(), strict=True))
        chances = NumberTable(few_grams.value.column("gram").to_numpy(), few_grams.value.column("log10_p").to_numpy())
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                found = tokens(text)
                known = [weight for weight in map(weights.get, found) if weight is not None]
                rare = [word for word in found if word not in weights] if len(known) < len(found) else []
                total, size, rare_grams = 0.0, 0, []
                for part in _grams(found, depth):
                    values, hit = chances.find(part)
                    total += values.sum()
                    size += len(part)
                    rare_grams.append(part[~hit])
                rows.append((len(found), len(known), math.fsum(known), total, size, rare, np.concatenate(rare_grams)))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, base double, "
        "score double, n_bytes bigint, words array<binary>, grams array<bigint>"
    )
    names = [field.split()[0] for field in schema.split(", ")]
    # Rows are numbered where they are stored, so what is looked up finds its way back.
    scored = _stored(texts.select("doc_id", "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare_words = scored.select("row", F.explode("words").alias("word")).join(words, "word", "left").select(
        "row", F.when(F.col("n") > 0, 1).otherwise(0).alias("known"), F.log10(F.coalesce("n", F.lit(0)) + 0.1).alias("base"), F.lit(0.0).alias("score")
    )
    rare_grams = scored.select("row", F.explode("grams").alias("gram")).join(chances, "gram").select(
        "row", F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.col("log10_p").alias("score")
    )
    more = rare_words.unionAll(rare_grams).groupBy("row").agg(*(F.sum(c).alias(f"more_{c}") for c in ("known", "base", "score")))
    plus = lambda name, more: F.col(name) + F.coalesce(more, F.lit(0))
    score_all = plus("score", "more_score")
    return scored.join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        plus("n_known", "more_known").alias("n_known"),
        F.lit(learnt).cast("bigint").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_tokens") * math.log10(learnt + 0.1 * (different + 1))).alias("base_score"),
        score_all.alias("score"),
        (-score_all * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability, learnt from those outside the held-out tenth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = fold("doc_id", 10) == 0
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
