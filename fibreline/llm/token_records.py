"""Token ids of documents in length-delimited binary files, with an index for reading in any order.

A file is a run of records, in ascending order of document id over all files:

    8 bytes   length of the data
    4 bytes   masked CRC-32 of these 8 bytes
    n bytes   data: the document's id (8 bytes), 1 or 0 for an id or a null, width of a token
              id in bytes (2 or 4), then the token ids; all numbers are little-endian
    4 bytes   masked CRC-32 of the data
    1 byte    a line feed

A checksum c is masked as ``rotate_right(c, 15) + 0xA282EAD8``, so that data which itself holds
checksums stays well protected. The index is a Parquet table with each record's file, offset and
length, so a reader can fetch records in a shuffled order without scanning.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fibreline.session import scratch_path

END_OF_DOCUMENT = 0
_HEAD, _DATA, _SUM = struct.Struct("<QI"), struct.Struct("<qBB"), struct.Struct("<I")
#: How byte-level BPE tokenizers split a text before they merge.
_WORDS = regex.compile(r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for ASCII texts, by the standard library's faster engine.
_ASCII_WORDS = re.compile(r" ?[A-Za-z]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: Words whose ids one Python worker remembers; when half of them are new, it forgets the others.
_REMEMBERED = 600_000
#: Longest word that is remembered, in characters; where no spaces are written, a word can be a whole text.
_LONGEST = 64


class _Remembered(dict):
    """Ids by word; those of a new word are worked out, and kept unless it is long."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, word: str) -> bytes:
        ids = self.find(word)
        if len(word) <= _LONGEST:
            self[word] = ids
        return ids


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class TextEncoder:
    """Token ids of texts by a ``tokenizers`` file, as the library gives them without special tokens around a text.

    Byte-level BPE merges within words only. There the library's model encodes each distinct
    word once and a text is put together from its words. Other tokenizers encode whole texts, and so
    do texts that hold a token which was added to the vocabulary.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.dtype = "<u4" if self.wide else "<u2"
        self._model = self.tokenizer.model
        splitter = str(self.tokenizer.pre_tokenizer)
        self.by_word = (
            self.tokenizer.normalizer is None
            and splitter.startswith("ByteLevel(add_prefix_space=False")
            and "use_regex=True" in splitter
        )
        self._added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._letters = _byte_letters()
        self._code = "I" if self.wide else "H"
        self._older: dict[str, bytes] = {}
        self._known = _Remembered(self._merge)

    def _merge(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            letters = word.encode().decode("latin-1").translate(self._letters)
            ids = array(self._code, [token.id for token in self._model.tokenize(letters)]).tobytes()
        return ids

    def __call__(self, text: str) -> bytes:
        if not self.by_word or any(token in text for token in self._added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        if len(self._known) >= _REMEMBERED // 2:
            self._older, self._known = self._known, _Remembered(self._merge)
        words = _ASCII_WORDS if text.isascii() else _WORDS
        return b"".join(map(self._known.__getitem__, words.findall(text)))


_encoders: dict[str, TextEncoder] = {}


def _encoder(tokenizer: str) -> TextEncoder:
    """One encoder for each tokenizer and Python worker, so that tasks share what it remembers."""
    if tokenizer not in _encoders:
        _encoders[tokenizer] = TextEncoder(tokenizer)
    return _encoders[tokenizer]


def _masked(data: bytes) -> int:
    checksum = zlib.crc32(data)
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """One record, without its closing line feed."""
    data = _DATA.pack(doc_id or 0, doc_id is not None, width) + ids
    length = struct.pack("<Q", len(data))
    return b"".join([length, _SUM.pack(_masked(length)), data, _SUM.pack(_masked(data))])


def unframe(content: memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and next offset of the record at ``offset``; ValueError if it is damaged."""
    length, checksum = _HEAD.unpack_from(content, offset)
    start = offset + _HEAD.size
    data = content[start : start + length]
    if checksum != _masked(content[offset : offset + 8]) or _SUM.unpack_from(content, start + length)[0] != _masked(data):
        raise ValueError(f"damaged record at byte {offset}")
    doc_id, known, width = _DATA.unpack_from(data)
    return doc_id if known else None, np.frombuffer(data[_DATA.size :], f"<u{width}"), start + length + _SUM.size + 1


def write_records(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode each document's whole text, close it with id 0, and write records below ``path``.

    ``tokenizer`` is the text of a ``tokenizers`` file. A null text counts as empty. Documents
    lie in ascending order of their ids, nulls first, repeated ids in order of their texts.
    Each shuffle partition makes a file, so the session's advisory partition size bounds files.
    """

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer)
        end = np.array([END_OF_DOCUMENT], encode.dtype).tobytes()
        width = len(end)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = part.column("text").fill_null("").to_pylist()
                framed = [
                    frame(doc_id, encode(text) + end, width)
                    for doc_id, text in zip(part.column("doc_id").to_pylist(), texts, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], ["record"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(records, "record binary").select(
        F.col("record").cast("string")
    ).write.text(path, lineSep="\n")


def build_index(spark: SparkSession, path: str) -> DataFrame:
    """file, offset, length, doc_id, n_tokens and ``start`` (token ids before the record) of every record."""

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                view, at, before, rows = memoryview(content.as_buffer()), 0, 0, []
                while at < len(view):
                    doc_id, ids, after = unframe(view, at)
                    rows.append((os.path.basename(name.as_py()), at, after - at, doc_id, len(ids), before))
                    at, before = after, before + len(ids)
                if rows:
                    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["file", "offset", "length", "doc_id", "n_tokens", "before"])

    records = _files(spark, path).mapInArrow(
        scanned, "file string, offset bigint, length bigint, doc_id bigint, n_tokens bigint, before bigint"
    )
    totals = records.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    return records.join(file_starts(totals), "file").select(
        "file", "offset", "length", "doc_id", "n_tokens", (F.col("first") + F.col("before")).alias("start")
    )


def file_starts(totals: DataFrame) -> DataFrame:
    """file and first, the token ids in all files before it, from each file's ``total``.

    Files come in the order of the number in their name, which has more than its usual five digits from file
    100,000 on. There is one row per file, whose size is bounded from below, so the window stays small.
    """
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("bigint")
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def _id_lists(found: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([len(ids) for ids in found])
    return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), np.concatenate(found).astype("<i4"))


def _id_checksums(found: list[np.ndarray]) -> pa.Array:
    return pa.array([zlib.crc32(ids.astype("<u4")) for ids in found], pa.int64())


def read_records(spark: SparkSession, path: str, index: DataFrame, checksums: bool = False) -> DataFrame:
    """doc_id, start, n_tokens and ids of the records that ``index`` lists, fetched by their offsets.

    Records of one file come in the order of the column ``turn`` of ``index`` if it has one,
    so a shuffled epoch is an index with a random ``turn``. With ``checksums`` the last column
    is ids_crc32, the CRC-32 of the ids as little-endian 32-bit numbers, in place of the ids.
    """
    turn = F.col("turn") if "turn" in index.columns else F.col("offset")
    wanted = index.groupBy("file").agg(F.sort_array(F.collect_list(F.struct(turn.alias("turn"), "offset", "start"))).alias("places"))
    files = _files(spark, path).withColumn("file", F.element_at(F.split("path", "/"), -1))
    last, kind, summed = ("ids_crc32", "bigint", _id_checksums) if checksums else ("ids", "array<int>", _id_lists)

    def fetched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("places"), strict=True):
                view = memoryview(content.as_buffer())
                offsets, starts = places.values.field("offset").to_pylist(), places.values.field("start")
                for at in range(0, len(offsets), 1000):
                    found = [unframe(view, offset)[:2] for offset in offsets[at : at + 1000]]
                    columns = [
                        pa.array([doc_id for doc_id, _ in found], pa.int64()),
                        starts[at : at + 1000],
                        pa.array([len(ids) for _, ids in found], pa.int64()),
                        summed([ids for _, ids in found]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", last])

    return files.join(wanted, "file").select("content", "places").mapInArrow(
        fetched, f"doc_id bigint, start bigint, n_tokens bigint, {last} {kind}"
    )


def token_record_digest(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 of every document, written to record files and read back.

    ``tokenizer_path`` names a ``tokenizers`` file; without one it is ``byte_bpe_50k.json`` in
    the folder that the environment variable TOKENIZER_DIR names. The files lie below the
    session's checkpoint folder.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = scratch_path(spark, "token-records")
    write_records(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{path}/records", tokenizer)
    build_index(spark, f"{path}/records").write.parquet(f"{path}/index")
    return read_records(spark, f"{path}/records", spark.read.parquet(f"{path}/index"), checksums=True)
