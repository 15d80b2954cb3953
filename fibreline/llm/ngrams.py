"""Hashed character n-grams of whole texts, as flat numpy arrays.

Letters are lower-cased, every other character becomes a space, and an n-gram has
spaces at its ends only, so it marks where words begin and end without spanning them.
Texts are worked through in parts of bounded size, so a very long text needs no more
memory than a short one; parts overlap, and short n-grams in an overlap count twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_PART = 1 << 18
_SPACE = 32


def _fold_table() -> np.ndarray:
    """Lower-case letter for each character of the basic plane, a space for anything else."""
    table = np.full(1 << 16, _SPACE, np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


_FOLD = _fold_table()


def _blocks(texts: Iterable[str], overlap: int) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of consecutive texts with their texts' numbers, about ``_PART`` characters at a time."""
    owners, parts, size = [], [], 0
    for number, text in enumerate(texts):
        text = f" {text} "
        for start in range(0, max(1, len(text) - overlap), _PART):
            part = text[start : start + _PART + overlap]
            if size and size + len(part) > _PART:
                yield owners, parts
                owners, parts, size = [], [], 0
            owners.append(number)
            parts.append(part)
            size += len(part)
    if parts:
        yield owners, parts


def _buckets(
    parts: list[str], orders: range, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each n in ``orders``: bucket and validity of every n-gram, and each part's first and end position."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
    chars = _FOLD[np.minimum(codes, (1 << 16) - 1)]
    space = chars == _SPACE
    hashed, inside = chars, np.zeros(len(chars), bool)
    for n in range(1, orders.stop):
        if n > 1:
            hashed = (hashed[:-1] * np.uint32(16777619)) ^ chars[n - 1 :]
            inside = inside[:-1] | space[n - 2 : -1] if n > 2 else space[:-1] & space[1:]
        if n in orders:
            valid = ~(inside if n > 1 else space)
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(2654435761) + np.uint32(n * 40503)
            bucket = np.where(valid, mixed >> np.uint32(32 - bits), np.uint32(1 << bits))
            yield bucket, valid, starts, np.maximum(starts, ends - n + 1)


def _per_part(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of values[start:end] for each part."""
    padded = np.append(values, values.dtype.type(0))
    bounds = np.minimum(np.column_stack([starts, ends]).ravel(), len(values))
    return np.where(ends > starts, np.add.reduceat(padded, bounds)[::2], 0)


def weight_means(texts: list[str], orders: range, bits: int, weights: list[np.ndarray]) -> np.ndarray:
    """Mean weight of each text's n-grams, one column per array in ``weights``; 0 for a text without any.

    Each array holds a weight per bucket and a last 0 for positions that hold no n-gram.
    """
    sums = np.zeros((len(texts), len(weights)))
    counts = np.zeros(len(texts))
    for owners, parts in _blocks(texts, orders.stop - 2):
        for bucket, valid, starts, ends in _buckets(parts, orders, bits):
            np.add.at(counts, owners, _per_part(valid.astype(np.float32), starts, ends))
            for column, weight in enumerate(weights):
                np.add.at(sums[:, column], owners, _per_part(weight[bucket], starts, ends))
    return sums / np.maximum(counts, 1)[:, None]


def frequencies(text: str, orders: range, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and the share of its n-grams in each."""
    counts = np.zeros((1 << bits) + 1, np.int64)
    for _, parts in _blocks([text], orders.stop - 2):
        for bucket, _, starts, ends in _buckets(parts, orders, bits):
            for start, end in zip(starts, ends, strict=True):
                counts += np.bincount(bucket[start:end], minlength=len(counts))
    found = np.flatnonzero(counts[:-1])
    return found.astype(np.int32), (counts[found] / max(1, counts[found].sum())).astype(np.float32)
