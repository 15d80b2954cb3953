"""Legacy ARC web archives converted to WARC.

An ARC file opens with a version block whose last line names the fields of every record's
header line. Version 1 has five fields, version 2 has ten; the last is always the length of the
record that follows, so records are cut by declared lengths and their content is never searched.
A response becomes a WARC record with the identifier, timestamp, type and digests that ARC lacks.

Records with equal payloads are kept once: that with the smallest capture number is the
response, the others are revisits that refer to it and carry HTTP headers only.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this many bytes are cheaper to repeat than to refer to.
REVISIT_BYTES = 100
#: The HTTP header in which a crawler numbers its captures.
CAPTURE_HEADER = "X-Capture-Number"
_END = b"\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURES = {
    "capture": pa.int64(),
    "uri": pa.string(),
    "ip": pa.string(),
    "date": pa.string(),
    "mime": pa.string(),
    "head": pa.binary(),
    "payload": pa.binary(),
    "payload_digest": pa.string(),
    "truncated": pa.bool_(),
}
_RECORDS = {
    "record_id": pa.string(),
    "record_type": pa.string(),
    "uri": pa.string(),
    "date": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to": pa.string(),
    "payload": pa.binary(),
}


@dataclass(frozen=True)
class ArcRecord:
    """One record: its header line's fields by lower-case name, and its content."""

    fields: dict[str, str]
    content: bytes
    truncated: bool


def read_arc(archive: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file of version 1 or 2, plain or gzipped, without its version block.

    A record that ends before its declared length comes as far as it goes and is marked truncated.
    """
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    names, at = [], 0
    while at < len(archive):
        if archive[at] in b"\r\n":
            at += 1
            continue
        end = archive.find(b"\n", at)
        line = archive[at : end if end >= 0 else len(archive)].decode("utf-8", "replace").strip()
        start = end + 1 if end >= 0 else len(archive)
        if not line.rpartition(" ")[2].isdigit():
            raise ValueError(f"no length in the header line at byte {at}: {line[:100]}")
        length = int(line.rpartition(" ")[2])
        content = archive[start : start + length]
        at = start + length
        if not names:
            version, fields = content.decode("utf-8", "replace").split("\n")[:2]
            if version.split(" ")[0] not in ("1", "2"):
                raise ValueError(f"unknown ARC version: {version[:50]}")
            names = fields.strip().lower().split(" ")
            continue
        # An address may hold spaces; all fields after it may not.
        yield ArcRecord(dict(zip(names, line.rsplit(" ", len(names) - 1), strict=False)), content, len(content) < length)


def _iso_date(digits: str) -> str:
    """An ARC date of up to 14 digits in ISO 8601; missing parts are the earliest."""
    found = re.sub(r"\D", "", digits)[:14]
    full = found + "19960101000000"[len(found) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def _header(head: bytes, name: str) -> str | None:
    """Value of a header by name, in any case."""
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(.*?)[ \t]*\r?$", head)
    return found[1].decode("utf-8", "replace") if found else None


def _whole_number(text: str) -> int | None:
    """The number that a text holds, if it is whole and fits a signed 64-bit integer."""
    found = re.fullmatch(r"(-?)0*(\d{1,19})", text)
    number = int(found[1] + found[2]) if found else None
    return number if number is not None and -(1 << 63) <= number < 1 << 63 else None


def captures(archives: DataFrame) -> DataFrame:
    """One row per record of ARC files given as rows with ``content``, as Spark's ``binaryFile`` source reads them."""

    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for record in read_arc(archive.as_buffer().to_pybytes()):
                    is_http = record.content[:5] == b"HTTP/"
                    head, _, payload = record.content.partition(_END) if is_http else (b"", b"", record.content)
                    fields = record.fields
                    rows.append(
                        (
                            _whole_number(_header(head, CAPTURE_HEADER) or ""),
                            fields["url"],
                            fields.get("ip-address"),
                            _iso_date(fields.get("archive-date", "")),
                            fields.get("content-type"),
                            head,
                            payload,
                            hashlib.sha256(payload).hexdigest(),
                            record.truncated,
                        )
                    )
                    if len(rows) == 500:
                        yield _batch(rows, _CAPTURES)
                        rows = []
                if rows:
                    yield _batch(rows, _CAPTURES)

    return archives.select("content").mapInArrow(parsed, _ddl(_CAPTURES))


def _batch(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)]
    return pa.RecordBatch.from_arrays(columns, list(kinds))


def _ddl(kinds: dict[str, pa.DataType]) -> str:
    names = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary", pa.bool_(): "boolean"}
    return ", ".join(f"{name} {names[kind]}" for name, kind in kinds.items())


def convert(archives: DataFrame, path: str, records_per_file: int = 5000) -> None:
    """Write the records of ARC files (rows with ``content``) as gzipped WARC files below ``path``.

    Captures without a number are named by a hash and are never referred to. Records that are
    no HTTP response become resources.
    """
    found = captures(archives)
    shared = (
        found.filter(F.octet_length("payload") >= REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("capture").alias("first"), F.count("*").alias("n"))
        .filter("n > 1 and first is not null")
        .drop("n")
    )
    typed = found.join(shared, "payload_digest", "left")
    is_http = F.octet_length("head") > 0
    revisits = F.coalesce(is_http & (F.col("capture").isNull() | (F.col("capture") != F.col("first"))) & F.col("first").isNotNull(), F.lit(False))
    named = lambda number: F.concat(F.lit("<urn:capture:"), number.cast("string"), F.lit(">"))
    hashed = F.concat(F.lit("<urn:capture:x"), F.hex(F.xxhash64("uri", "date", "payload_digest")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    after_head = F.when(is_http, F.lit(_END)).otherwise(F.lit(b""))
    block = F.concat("head", after_head, F.when(revisits, F.lit(b"")).otherwise(F.col("payload")))
    kind = F.when(revisits, "revisit").when(is_http, "response").otherwise("resource")
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", kind),
        line("WARC-Record-ID", F.coalesce(named(F.col("capture")), hashed)),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisits, line("WARC-Profile", F.lit(_REVISIT))),
        F.when(revisits, line("WARC-Refers-To", named(F.col("first")))),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: unspecified")),
        line("Content-Type", F.when(is_http, "application/http;msgtype=response").otherwise(F.coalesce("mime", F.lit("application/octet-stream")))),
        line("Content-Length", F.octet_length("block").cast("string")),
    )
    records = typed.withColumn("block", block).select(F.concat(header.cast("binary"), F.lit(_END), "block").cast("string"))
    records.write.option("lineSep", _END.decode()).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the WARC files below ``path``; a response whose payload doesn't match its digest is an error.

    ``payload_bytes`` of a revisit is the length that its HTTP headers declare. Without
    ``payloads`` the column ``payload`` is null.
    """

    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                content, at, rows = gzip.decompress(archive.as_buffer()), 0, []
                while at < len(content):
                    start = content.index(_END, at) + len(_END)
                    header = content[at:start]
                    block = content[start : start + int(_header(header, "Content-Length"))]
                    at = start + len(block) + len(_END)
                    kind = _header(header, "WARC-Type")
                    head, _, payload = (b"", b"", block) if kind == "resource" else block.partition(_END)
                    digest = _header(header, "WARC-Payload-Digest").removeprefix("sha256:")
                    if kind != "revisit" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record {_header(header, 'WARC-Record-ID')}")
                    size = int(_header(head, "Content-Length") or 0) if kind == "revisit" else len(payload)
                    fields = [_header(header, name) for name in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "WARC-Refers-To")]
                    rows.append((fields[0], kind, *fields[1:3], size, digest, fields[3], payload if payloads and kind != "revisit" else None))
                    if len(rows) == 500:
                        yield _batch(rows, _RECORDS)
                        rows = []
                if rows:
                    yield _batch(rows, _RECORDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parsed, _ddl(_RECORDS))


def capture_number(record_id: str) -> Column:
    """The capture number in a record's identifier, null if it has none."""
    return F.regexp_extract(record_id, r"^<urn:capture:(-?\d+)>$", 1).try_cast("bigint")
