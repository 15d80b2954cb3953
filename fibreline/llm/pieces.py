"""SentencePiece encoding and decoding with a model file, as a weighted transducer.

The model compiles to a transducer from characters to piece ids: characters are replaced as the
model's character map says and spaces become the mark ``▁`` (the normaliser), a trie reads the
pieces, and characters outside the vocabulary pass as their UTF-8 bytes. Composed with a text it gives a lattice of segmentations, and the encoding
is the lattice's shortest path. In a unigram model an arc costs its piece's negative score. In
a BPE model an arc costs nothing, but two pieces can follow each other only where the merge
rules keep them apart, else the cost is infinite. That leaves one finite path, the segmentation
that merging gives, so the first path found is the shortest and a depth-first search finds it.

No piece reaches from one word into the next, so every path passes through the states between
words. The lattice is therefore searched word by word, and each word's path is remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_MARK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _USER, _UNUSED, _BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2
_INFINITE = float("inf")
#: Words whose paths one Python worker remembers; when half of them are new, it forgets the others.
_REMEMBERED = 400_000
#: Longest word that is remembered, in characters, and pairs of pieces after which those known are forgotten.
_LONGEST, _PAIRS = 64, 1_000_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield tag >> 3, message[at : at + size]
            at += size


class _CharacterMap:
    """A normaliser's replacements; where several apply, the longest string is replaced.

    They are stored as a double-array trie over UTF-8 bytes, whose leaves say where in the bytes
    after it a replacement begins. A zero byte ends each.
    """

    def __init__(self, stored: bytes):
        size = int.from_bytes(stored[:4], "little")
        units, after = np.frombuffer(stored, "<u4", size // 4, 4), stored[4 + size :]
        offset = lambda unit: unit >> 10 << ((unit & 512) >> 6)
        labels = np.arange(1, 256)
        self.replaced: dict[str, str] = {}
        rest = [(offset(int(units[0])), b"")]
        while rest:
            node, key = rest.pop()
            for label in labels[units[node ^ labels] & 0x800000FF == labels].tolist():
                unit = int(units[node ^ label])
                child, name = node ^ label ^ offset(unit), key + bytes([label])
                if unit >> 8 & 1:
                    start = int(units[child]) & 0x7FFFFFFF
                    self.replaced[name.decode()] = after[start : after.index(0, start)].decode()
                rest.append((child, name))
        self.longest = max(map(len, self.replaced))
        # A longer string can only be in a run of characters that occur after the first of some string.
        later = "".join({char for name in self.replaced for char in name[1:]})
        single = "".join(name for name in self.replaced if len(name) == 1)
        runs = [f"(?s:.)[{re.escape(later)}]+"] * bool(later) + [f"[{re.escape(single)}]"] * bool(single)
        self.runs = re.compile("|".join(runs))

    def _replace(self, run: re.Match) -> str:
        text, at, parts = run[0], 0, []
        while at < len(text):
            size = next((n for n in range(self.longest, 0, -1) if text[at : at + n] in self.replaced), 0)
            parts.append(self.replaced[text[at : at + size]] if size else text[at])
            at += size or 1
        return "".join(parts)

    def __call__(self, text: str) -> str:
        return self.runs.sub(self._replace, text)


class PieceModel:
    """The transducer of one model file, given as its bytes."""

    def __init__(self, model: bytes):
        pieces, trainer, normalizer = [], {}, {}
        for field, value in _fields(model):
            if field == 1:
                pieces.append(dict(_fields(value)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normalizer = dict(_fields(value))
        self.bpe = trainer.get(3, _UNIGRAM) == _BPE
        if trainer.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE) or trainer.get(24):
            raise ValueError("only unigram and BPE models without suffix marks are supported")
        self.replace = _CharacterMap(normalizer[2]) if normalizer.get(2) else None
        self.prefix = bool(normalizer.get(3, 1))
        self.squeeze = bool(normalizer.get(4, 1))
        self.names = [piece[1].decode() for piece in pieces]
        self.scores = [float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]) for piece in pieces]
        kinds = [piece.get(3, _NORMAL) for piece in pieces]
        self.unknown = kinds.index(_UNKNOWN)
        self.bytes = {int(name[3:5], 16): i for i, (name, k) in enumerate(zip(self.names, kinds, strict=True)) if k == _BYTE}
        self.ids = {name: i for i, (name, k) in enumerate(zip(self.names, kinds, strict=True)) if k in (_NORMAL, _USER)}
        if any(re.search(f"[^{_MARK}]{_MARK}", name) for name in self.ids):
            raise ValueError("a piece reaches over the start of a word")
        self.trie: dict = {}
        for name, i in self.ids.items():
            node = self.trie
            for char in name:
                node = node.setdefault(char, {})
            node[""] = i
        self.lengths = [len(name) for name in self.names]
        #: For each piece, the longest other piece that it begins with.
        self.shorter = [
            next((self.ids[name[:k]] for k in range(len(name) - 1, 0, -1) if name[:k] in self.ids), -1) for name in self.names
        ]
        self.fallback = -min(self.scores, default=0.0) + 10
        outside = "".join(char for char in "\n\t\r" if not any(char in name for name in self.ids))
        single = f"[{outside}]|" if outside else ""
        self.words = re.compile(f"{single}{_MARK}*[^{_MARK}{outside}]+|{_MARK}+")
        self.text_of = [name.replace(_MARK, " ").encode() for name in self.names]
        for byte, i in self.bytes.items():
            self.text_of[i] = bytes([byte])
        for i, kind in enumerate(kinds):
            if kind == _CONTROL:
                self.text_of[i] = b""
        self.text_of[self.unknown] = " ⁇ ".encode()
        self._apart: dict[int, bool] = {}
        self._paths: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _keeps_apart(self, left: int, right: int) -> bool:
        """Whether merging the characters of two neighbouring pieces gives back just these two."""
        symbols = [*self.names[left], *self.names[right]]
        while len(symbols) > 1:
            best, at = -_INFINITE, -1
            for i in range(len(symbols) - 1):
                merged = self.ids.get(symbols[i] + symbols[i + 1])
                if merged is not None and self.scores[merged] > best:
                    best, at = self.scores[merged], i
            if at < 0:
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols == [self.names[left], self.names[right]]

    def _longest(self, word: str, at: int) -> int:
        """The longest piece that begins at a position, or -1."""
        node, found, size = self.trie, -1, len(word)
        while at < size:
            node = node.get(word[at])
            if node is None:
                break
            found = node.get("", found)
            at += 1
        return found

    def _only_path(self, word: str) -> list[int]:
        """Ids on the one path of finite cost through a BPE model's lattice.

        Pieces are tried from the longest down. A position is reached by one path at most, so a
        position that led nowhere is never tried again.
        """
        path: list[tuple[int, int]] = []
        at, before, size, dead = 0, -1, len(word), set()
        piece = self._longest(word, 0)
        while at < size:
            if piece < 0 and word[at] not in self.ids:
                path.append((at, -1))
                at, before = at + 1, -1
                piece = self._longest(word, at)
                continue
            while piece >= 0:
                end = at + self.lengths[piece]
                if end not in dead:
                    if before < 0:
                        break
                    pair = before << 24 | piece
                    apart = self._apart.get(pair)
                    if apart is None:
                        apart = self._apart[pair] = self._keeps_apart(before, piece)
                    if apart:
                        break
                piece = self.shorter[piece]
            if piece >= 0:
                path.append((at, piece))
                at, before = end, piece
                piece = self._longest(word, at)
            else:
                dead.add(at)
                at, piece = path.pop()
                before = path[-1][1] if path else -1
                piece = self.shorter[piece]
        return [i for at, piece in path for i in ([piece] if piece >= 0 else self._outside(word[at]))]

    def _outside(self, char: str) -> list[int]:
        """Ids of a character outside the vocabulary."""
        if not self.bytes:
            return [self.unknown]
        return [self.bytes[byte] for byte in char.encode("utf-8", "surrogatepass")]

    def _shortest_path(self, word: str) -> list[int]:
        """Ids on the cheapest path through a unigram model's lattice."""
        size = len(word)
        costs = [0.0] + [_INFINITE] * size
        came_by, came_from = [-1] * (size + 1), [0] * (size + 1)
        for start in range(size):
            node, end = self.trie.get(word[start]), start + 1
            if (node is None or "" not in node) and costs[start] + self.fallback < costs[end]:
                costs[end], came_by[end], came_from[end] = costs[start] + self.fallback, -1, start
            while node is not None:
                piece = node.get("")
                if piece is not None and costs[start] - self.scores[piece] < costs[end]:
                    costs[end], came_by[end], came_from[end] = costs[start] - self.scores[piece], piece, start
                node = node.get(word[end]) if end < size else None
                end += 1
        path, end = [], size
        while end:
            start, piece = came_from[end], came_by[end]
            path += [piece] if piece >= 0 else self._outside(word[start])[::-1]
            end = start
        return path[::-1]

    def _word_ids(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = array("i", self._only_path(word) if self.bpe else self._shortest_path(word)).tobytes()
        if len(self._paths) >= _REMEMBERED // 2:
            self._older, self._paths = self._paths, {}
        if len(self._apart) > _PAIRS:
            self._apart = {}
        if len(word) <= _LONGEST:
            self._paths[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; none for an empty one."""
        if self.replace:
            text = self.replace(text)
        if self.squeeze:
            text = " ".join(part for part in text.split(" ") if part)
        if not text:
            return np.zeros(0, "<i4")
        words = self.words.findall((" " * self.prefix + text).replace(" ", _MARK))
        known = self._paths.get
        return np.frombuffer(b"".join([known(word) or self._word_ids(word) for word in words]), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ids stand for: the transducer read from its output to its input."""
        found = b"".join([self.text_of[i] for i in ids])
        return (found[1:] if self.prefix and found[:1] == b" " else found).decode("utf-8", "replace")


_models: dict[bytes, PieceModel] = {}


def _compiled(model: bytes) -> PieceModel:
    """One transducer for each model and Python worker, so that tasks share what it remembers."""
    if model not in _models:
        _models[model] = PieceModel(model)
    return _models[model]


def read_model(path: str) -> bytes:
    """A model file's bytes, which go with the job so that executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, n_tokens and ``decoded`` for each document's whole text.

    A null text counts as empty and has no ids. ``decoded`` is the text that the ids give back;
    it equals the text unless the model's normaliser replaces characters or drops spaces, or the
    text holds ``▁`` itself.
    """

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _compiled(model)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for at in range(0, len(texts), 500):
                found = [pieces.encode(text) for text in texts[at : at + 500].to_pylist()]
                sizes = np.fromiter(map(len, found), np.int32, len(found))
                ids = pa.ListArray.from_arrays(np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32)), np.concatenate(found))
                columns = [
                    batch.column("doc_id")[at : at + 500],
                    ids,
                    pa.array(sizes),
                    pa.array([pieces.decode(x.tolist()) for x in found], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        encoded, "doc_id bigint, ids array<int>, n_tokens int, decoded string"
    )


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, with the text they decode to.

    ``model_path`` names a SentencePiece model; without one it is ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model(model_path or default_model()))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
