"""Mined phrases against counting every phrase of every text in memory."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from fibreline.llm import phrases

DOCS = "doc_id bigint, lang string, text string, phrase string, n int"


def expected(rows: list[tuple], longest: int, support: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    wanted = {p: a for p, a in counts.items() if len(p) > 2 and a >= support}
    inside = lambda p, q: len(q) > len(p) and p[0] == q[0] and any(q[i : i + len(p) - 1] == p[1:] for i in range(1, len(q)))
    found = []
    for p, a in wanted.items():
        if not any(counts[q] >= a and inside(p, q) for q in wanted):
            cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min((1000 * a * totals[p[0]] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((p[0], -score, -a, " ".join(p[1:]).encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


@pytest.mark.parametrize("at_once", [1000, 7])
def test_phrases_equal_counting(spark, at_once):
    draw = random.Random(4)
    words = ["a", "B", "the", "été", "É", "x-y", "\x1c", "ﬀ", "of", "Zeit"]
    fixed = ["one two three four five six", "A a a a a a", "été of\tthe B"]
    rows = [(1, "en", None, "", 0), (2, None, "", "", 0), (3, "de", " . , ", "", 0), (None, "en", "a b" * 2000, "", 0)]
    for i in range(300):
        text = "".join(draw.choice([*words, *fixed]) + draw.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(draw.randint(1, 40)))
        rows.append((i, draw.choice(["en", "en", "de", None]), text, "", 1))
    docs = spark.createDataFrame([*rows, rows[-1]], DOCS).repartition(3)
    found = [tuple(r) for r in phrases.collocations(docs, 5, 6, 40, at_once).orderBy("lang", "rank").collect()]
    assert found == expected([*rows, rows[-1]], 5, 6, 40)


def test_a_large_batch_is_worked_on_in_parts():
    ids = pa.array([[1, 2, 0, 2, 1]] * 50_000, pa.list_(pa.int32()))
    whole = pa.RecordBatch.from_arrays([ids], ["ids"])
    tracemalloc.start()
    (found,) = phrases._count_pairs([whole] * 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pydict() == {"pair": [1 << 32 | 2, 2 << 32 | 1], "a": [100_000, 100_000]}
    assert peak < 8 * len(ids.flatten())


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, "en", "only once", "", 0)], DOCS)).count() == 0
