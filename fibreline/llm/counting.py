"""Counts of numbers in a task, added up in bounded memory before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Different numbers that a task adds up before it passes them on.
MOST = 2_000_000


def added_up(parts: Iterable[tuple[np.ndarray, np.ndarray]], most: int = MOST) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers with their counts, each about once, from parts in which numbers may repeat."""
    waiting, size = [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(np.concatenate([k for k, _ in waiting]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in waiting]), len(keys)).astype(np.int64)

    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size > 2 * most:
            waiting = [merged()]
            size = len(waiting[0][0])
            if size > most:
                yield waiting[0]
                waiting, size = [], 0
    if size:
        yield merged()


class NumberTable:
    """Values by number, 0 or more, for looking up many numbers at once: open addressing in one numpy array."""

    def __init__(self, numbers: np.ndarray, values: np.ndarray):
        bits = max(4, int(4 * len(numbers)).bit_length())
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        # A number and its value lie side by side, so that one look at memory finds both.
        self._rows = np.zeros((1 << bits, 2), np.int64)
        self._rows[:, 0] = -1
        slots, values = self._slots(numbers), values.astype(np.float64).view(np.int64)
        while len(numbers):
            free = self._rows[slots, 0] == -1
            self._rows[slots[free], 0] = numbers[free]
            placed = self._rows[slots, 0] == numbers
            self._rows[slots[placed], 1] = values[placed]
            numbers, values, slots = numbers[~placed], values[~placed], (slots[~placed] + 1) & self._last

    def _slots(self, numbers: np.ndarray) -> np.ndarray:
        # The upper bits of a product with 2^64 divided by the golden ratio are well spread.
        return (numbers.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).view(np.int64)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each number, 0.0 where there is none, and which numbers have one."""
        slots = self._slots(numbers)
        rows = self._rows.take(slots, axis=0)
        found = rows[:, 0] == numbers
        values = rows.view(np.float64)[:, 1] * found
        unsettled = np.flatnonzero(~found)
        unsettled = unsettled[rows[unsettled, 0] != -1]
        slots = slots[unsettled]
        while len(unsettled):
            slots = (slots + 1) & self._last
            rows = self._rows.take(slots, axis=0)
            hit = rows[:, 0] == numbers[unsettled]
            values[unsettled[hit]] = rows.view(np.float64)[hit, 1]
            found[unsettled[hit]] = True
            going_on = ~hit & (rows[:, 0] != -1)
            unsettled, slots = unsettled[going_on], slots[going_on]
        return values, found
