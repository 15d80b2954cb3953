"""Repair of conversations against a search over all edit sequences; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from fibreline.llm import turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROWS = "conv_id bigint, turn int, role string, text string, audit string"


def cheapest(letters: str, last: str = "") -> dict[str, tuple[int, str]]:
    """Best (cost, audit) for each final role initial, by exploring edits from the cheapest on."""
    heap, best, seen = [(0, "", 0, last)], {}, set()
    while heap:
        cost, audit, at, end = heapq.heappop(heap)
        if (at, end) in seen:
            continue
        seen.add((at, end))
        if at == len(letters):
            best[end] = (cost, audit)
        else:
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, end))
        for role in FOLLOWS[end]:
            if role != "s":
                heapq.heappush(heap, (cost + 3, audit + "I", at, role))
            if at < len(letters) and letters[at] != "-":
                more = 3 * letters[at].isupper()
                if letters[at].lower() == role:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, role))
                elif role != "s":
                    heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, role))
    return best


def test_alignment_is_the_cheapest():
    draw = random.Random(5)
    for _ in range(400):
        letters = "".join(draw.choice("suaxSUAX-uaua") for _ in range(draw.randint(0, 9)))
        for last in FOLLOWS:
            assert turns.repairs(letters, last) == cheapest(letters, last)


def expected(rows: list[tuple]) -> tuple:
    """The result for one conversation's rows, all of it in memory."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, _ in rows), key=lambda v: (v[0] is not None, *(v if v[0] is not None else (0, *v[1:]))))
    seen, letters, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        core = text.rstrip(" \t\n\x0b\f\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "truncated" if core[-1] not in ".!?" else None
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += letter if fault is None else letter.upper() if fault == "truncated" else "-"
        if fault:
            counts[fault] += 1
    cost, audit = min(best for end, best in cheapest(letters).items() if end in ("", "a"))
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    known = {t for t, *_ in rows if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    kept, left, size = [], iter(rows), sum(edit != "D" for edit in audit)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit != "D":
            place = len(kept) - size % 2
            kept.append(f"{role if edit == 'K' else ('user', 'assistant')[place % 2]}:{text}")
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_repair_of_short_long_and_odd_conversations(spark):
    draw = random.Random(2)
    texts = ["Yes.", "No", "Well?", " \n", "", None, "Fine! \t", "ééé.", "a b c."]
    roles = ["user", "assistant", "system", "tool", None, ""]
    rows = [
        (conv, draw.choice([None, *range(-2, size)]), draw.choices(roles, (9, 9, 2, 1, 1, 1))[0], draw.choice(texts) if draw.random() < 0.4 else f"Turn {draw.random()}.", "x")
        for conv, size in [*((c, draw.randint(1, 12)) for c in range(60)), (None, 5), (99, 300)]
        for _ in range(size)
    ]
    found = turns.repair(spark.createDataFrame(rows, ROWS).repartition(5), spark.createDataFrame([(7,), (1000,), (99,), (None,)], "conv_id int")).collect()
    assert {r["conv_id"] for r in found} == {7, 1000, 99, None}
    everything = {r["conv_id"]: tuple(r)[1:] for r in turns.repair(spark.createDataFrame(rows, ROWS)).collect()}
    assert everything == {conv: expected([r for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    for r in found:
        assert tuple(r)[1:] == everything.get(r["conv_id"], (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()))


def test_no_conversations(spark):
    none = spark.createDataFrame([], ROWS)
    assert turns.repair(none).count() == 0
    assert turns.repair(none, none).count() == 0
