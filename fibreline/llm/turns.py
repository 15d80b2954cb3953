"""Repair of the turn structure of conversations, with an audit of every edit.

A sound conversation is empty, or an optional system turn followed by user and assistant turns
in alternation. Edits make it so at the least cost: turns are kept, given another role, deleted,
or inserted without text. The turns are aligned to the grammar's string of each feasible length
by edit distance. The cheapest alignment found so far bounds the diagonals that the next ones
visit, and of equally cheap alignments the one whose audit is least in ASCII wins.

Turns come to a task sorted and are aligned a part at a time, with one best repair kept for each
place in the grammar where a part can end. So a conversation of any length needs little memory,
and its repair is the same as if it were aligned at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import cycle, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

ROLES = {"u": "user", "a": "assistant"}
_WHITE = " \t\n\x0b\f\r"
#: Turns aligned at once.
_PART = 8
_ROWS_OUT = 4096

SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)


def _targets(last: str, length: int) -> list[str]:
    """Strings of role initials of this length that may follow ``last``, itself empty at the beginning."""
    pairs = lambda first, n: "".join(islice(cycle("ua" if first == "u" else "au"), n))
    if last == "u":
        return [pairs("a", length)]
    system = ["s" + pairs("u", length - 1)] if not last and length else []
    return [pairs("u", length), *system]


def _align(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """Cost and least audit of the alignment of ``turns`` to ``target``, None if it costs more than ``most``."""
    rows, columns = len(turns), len(target)
    shift = columns - rows
    steps = lambda gap: INSERT_COST * gap if gap > 0 else -DELETE_COST * gap
    band = [d for d in range(-rows, columns + 1) if steps(d) + steps(shift - d) <= most]
    if not band:
        return None
    far = most + 1
    costs = {(rows, columns): 0}

    def edits(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        """Cost of the rest, edit and where it leads, in the order of the edits' letters."""
        insertable = j < columns and target[j] in ROLES
        if i < rows:
            yield DELETE_COST + costs.get((i + 1, j), far), DELETE, i + 1, j
        if insertable:
            yield INSERT_COST + costs.get((i, j + 1), far), INSERT, i, j + 1
        if i < rows and j < columns and turns[i] != "-":
            rest = costs.get((i + 1, j + 1), far) + TRUNCATED_COST * turns[i].isupper()
            if turns[i].lower() == target[j]:
                yield rest, KEEP, i + 1, j + 1
            elif insertable:
                yield REROLE_COST + rest, REROLE, i + 1, j + 1

    for i in range(rows, -1, -1):
        for j in range(min(columns, i + band[-1]), max(0, i + band[0]) - 1, -1):
            if (i, j) != (rows, columns):
                costs[i, j] = min((cost for cost, *_ in edits(i, j)), default=far)
    if costs.get((0, 0), far) > most:
        return None
    audit, i, j = [], 0, 0
    while (i, j) != (rows, columns):
        edit, i, j = next((edit, a, b) for cost, edit, a, b in edits(i, j) if cost == costs[i, j])
        audit.append(edit)
    return costs[0, 0], "".join(audit)


@lru_cache(maxsize=1 << 15)
def repairs(turns: str, last: str = "") -> dict[str, tuple[int, str]]:
    """The cheapest repair of a run of turns for each role initial that it can end with.

    ``turns`` has a letter for each turn: its role's initial (``x`` if it is no known one), upper-case
    if the text is cut off, and ``-`` for a turn that must go. ``last`` is the initial before
    the run. Values are the cost and the audit.
    """
    rows, found = len(turns), {}
    enough = DELETE_COST * rows + 2 * INSERT_COST
    lengths = range(rows + enough // INSERT_COST + 1)
    for length in sorted(lengths, key=lambda n: abs(n - rows)):
        for target in _targets(last, length):
            end = target[-1:] or last
            most = found[end][0] if end in found else enough
            new = _align(turns, target, most)
            if new and (end not in found or new < found[end]):
                found[end] = new
    return found


class _Repair:
    """One conversation while its turns arrive."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.distinct = self.illegal = 0
        self.first = self.latest = None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.before = None
        self.part: list[tuple[str, str, str]] = []
        self.audit: list[str] = []
        # By the last role's initial: cost, the audit's end, hash of the turns so far.
        self.best = {"": (0, "", hashlib.sha256())}

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if len(self.part) == _PART:
            self._align_part()
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest, self.distinct = turn, self.distinct + 1
        initial = role[:1]
        if self.turns and self.before + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.before, self.turns = initial, self.turns + 1
        letter = initial if initial in ("s", "u", "a") else "x"
        if fault:
            self.faults[fault] += 1
            letter = letter.upper() if fault == "truncated" else "-"
        self.part.append((letter, role, text))

    def _align_part(self) -> None:
        letters = "".join(letter for letter, _, _ in self.part)
        found = {}
        for last, (cost, audit, digest) in self.best.items():
            for end, (more, edits) in repairs(letters, last).items():
                new = (cost + more, audit + edits)
                if end not in found or new < found[end][:2]:
                    found[end] = (*new, edits, last, digest)
        shared = len(commonprefix([audit for _, audit, *_ in found.values()]))
        self.audit.append(next(iter(found.values()))[1][:shared])
        self.best = {
            end: (cost, audit[shared:], self._hashed(digest.copy(), edits, last)) for end, (cost, audit, edits, last, digest) in found.items()
        }
        self.part = []

    def _hashed(self, digest, edits: str, last: str):
        turns = iter(self.part)
        for edit in edits:
            _, role, text = ("", "", "") if edit == INSERT else next(turns)
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = ROLES["a" if last == "u" else "u"]
            digest.update(f"{'\n' if last else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            last = role[0]
        return digest

    def row(self) -> tuple:
        self._align_part()
        cost, audit, digest = min((self.best[end] for end in ("", "a") if end in self.best), key=lambda best: best[:2])
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, cost, "".join([*self.audit, audit]), digest.hexdigest()


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.string() if field.endswith("string") else pa.int64() for field in SCHEMA.split(", ")]
    batch_of = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names
    )
    current, done = None, []
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current.row())
                current = _Repair(conv_id)
            current.add(*turn)
            if len(done) == _ROWS_OUT:
                yield batch_of(done)
                done = []
    if current:
        yield batch_of([*done, current.row()])


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, nulls first, then role and text. A turn's first fault
    counts: blank (no text but white space), duplicate (role and text were there before) or
    truncated (the text's last character ends no sentence). Blank and duplicate turns are deleted, and
    truncated ones cost extra if they stay. ``gaps`` counts missing turn numbers, ``illegal``
    neighbours out of order. A null role or text is one space; a null conv_id is a conversation
    of its own. ``conversations`` may name more conversations by conv_id: those without turns get zeros,
    an empty audit and the hash of nothing.
    """
    own = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ending = F.rtrim("text", F.lit(_WHITE))
    fault = (
        F.when(ending == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    # Dealt out by conversation once; the window and the order below need no other shuffle.
    marked = own.repartition("conv_id").withColumn("fault", fault)
    repaired = marked.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(_repaired, SCHEMA)
    if conversations is None:
        return repaired
    named = conversations.select(F.col("conv_id").alias("named")).distinct()
    zeros = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return (
        named.join(repaired, F.col("named").eqNullSafe(F.col("conv_id")), "left")
        .withColumn("conv_id", F.col("named"))
        .drop("named")
        .fillna(zeros | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    )
