"""Context-tree scores against trees built in memory, one decision at a time."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fibreline.llm import context_trees

DOCS = "doc_id bigint, text string, learn boolean, score string"
DEPTH = 3


def _ln_kt(zeros: int, ones: int) -> float:
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)


def _decisions(text: str | None):
    data = b"\n" * DEPTH + b" ".join((text or "").encode().lower().split()) + b"\n"
    for at in range(DEPTH, len(data)):
        for bit in range(8):
            # Context, most recent byte last, and the bits decided before.
            yield data[at - DEPTH : at], (1 << bit) | data[at] >> (8 - bit), data[at] >> (7 - bit) & 1


def expected(rows: list[tuple]) -> list[tuple]:
    counts, deeper = defaultdict(lambda: [0, 0]), defaultdict(set)
    words = Counter()
    for _, text, learn, _ in rows:
        if learn:
            words.update([*(text or "").encode().lower().split(), None])
            for context, node, bit in _decisions(text):
                for size in range(DEPTH + 1):
                    key = context[DEPTH - size :], node
                    counts[key][bit] += 1
                    if size:
                        deeper[context[DEPTH - size + 1 :], node].add(key)
    weighted = {}
    for key in sorted(counts, key=lambda k: -len(k[0])):
        own = _ln_kt(*counts[key])
        below = sum(weighted[k] for k in deeper[key])
        weighted[key] = own if len(key[0]) == DEPTH else math.log((math.exp(own) + math.exp(below)) / 2)

    def chance(context: bytes, node: int, size: int = 0) -> float:
        """Of a 1 after ``context``, as seen by its last ``size`` bytes and deeper ones."""
        key = context[DEPTH - size :], node
        zeros, ones = counts.get(key, (0, 0))
        own = (ones + 0.5) / (zeros + ones + 1)
        if size == DEPTH or (context[DEPTH - size - 1 :], node) not in counts:
            return own
        stop = math.exp(_ln_kt(zeros, ones) - weighted[key]) / 2
        return stop * own + (1 - stop) * chance(context, node, size + 1)

    found, total = [], sum(words.values())
    for doc_id, text, _, _ in rows:
        tokens = [*(text or "").encode().lower().split(), None]
        base = sum(math.log10((words[t] + 0.1) / (total + 0.1 * (len(words) + 1))) for t in tokens)
        score = sum(math.log10(p if bit else 1 - p) for context, node, bit in _decisions(text) for p in [chance(context, node)])
        found.append((doc_id, len(tokens), sum(words[t] > 0 for t in tokens), total, pytest.approx(base), pytest.approx(score)))
    return found


@pytest.mark.parametrize("most", [100_000, 6])
def test_scores_equal_trees_in_memory(spark, most):
    draw = random.Random(1)
    words = ["the", "THE", "then", "a", "été", "x\ty", "zz", "word", "\x1c"]
    text = lambda: " ".join(draw.choices(words, range(9, 0, -1), k=draw.randint(0, 12)))
    rows = [(1, None, True, ""), (2, "", False, ""), (3, " new words Ω ", False, ""), (None, "a a", None, ""), *((i, text(), i % 4 > 0, "") for i in range(4, 30))]
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = context_trees.score_texts(docs, F.col("learn"), DEPTH, most, most).drop("bits_per_byte").collect()
    order = lambda r: (r[0] or 0)
    assert sorted(map(tuple, found), key=order) == sorted(expected(rows), key=order)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab", False, "")], DOCS)
    row = context_trees.score_texts(docs, F.col("learn")).first()
    assert (row["n_known"], row["train_tokens"]) == (0, 0)
    assert row["score"] == pytest.approx(3 * 8 * math.log10(0.5))  # every decision is even
    assert context_trees.score_texts(docs.limit(0), F.col("learn")).count() == 0
