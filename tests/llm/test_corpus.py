"""Near-duplicates, mixing, shards, searches and archives against brute force on small made-up rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fibreline.llm import archives, exact_search, mixing, near_search, shards, simhash
from fibreline.session import scratch_path

DOCS = "doc_id bigint, text string, source string, size string"


def _fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def near_copies(spark):
    rng = np.random.default_rng(3)
    rows = [(1, None, "a", "x"), (2, "", "a", "x"), (3, " \n", None, "x"), (None, "no id", None, "x")]
    for group in range(12):
        words = [f"w{x}" for x in rng.integers(0, 500, 400)]
        for copy in range(6):
            changed = words.copy()
            changed[rng.integers(0, 400)] = f"c{copy % 4}"
            rows.append((100 - group * 7 - copy, " ".join(changed), "b", "x"))
    return spark.createDataFrame([*rows, rows[5]], DOCS)


def test_near_duplicate_components(near_copies):
    rows = near_copies.collect()
    marks = [_fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r["doc_id"] for r, h in zip(rows, group, strict=True) if h == g and r["doc_id"] is not None), default=None) for g in group}
    expected = sorted((r["doc_id"] or 0, m, smallest[g] or 0) for r, m, g in zip(rows, marks, group, strict=True))
    found = simhash.near_duplicates(near_copies).collect()
    assert sorted((r["doc_id"] or 0, r["fingerprint"] % (1 << 64), r["component_id"] or 0) for r in found) == expected
    kept = simhash.keep_one_of_each(near_copies)
    assert kept.columns == near_copies.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == sorted(s or 0 for s in smallest.values())


def test_shares_are_filled_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 1000), (None, 0)], "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # By weight a, b, c get 1/7, 2/7, 3/7 and null 1/7 of 1110; b and null are full at 30 and 0.
    assert found == {"a": pytest.approx(270), "b": 30, "c": pytest.approx(810), None: 0}


def test_small_sources_come_near_their_targets(spark):
    draw = np.random.default_rng(8)
    rows = [(i, "w " * int(draw.pareto(1.2) * 20 + 1), f"s{i % 20:02}", "x") for i in range(1000)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, DOCS))
    largest, most = F.max("size").alias("largest"), F.max(F.col("taken") / F.col("size")).alias("most")
    per = plan.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), largest, most).collect()
    # Half a document is as close as whole copies in the order of their draws can come for sure.
    assert all(abs(r["taken"] - r["target"]) <= r["largest"] / 2 + 1 and r["most"] <= 3 for r in per)


def test_mix_takes_what_the_plan_says(spark):
    rows = [(i, "w " * (i % 7), "abc"[i % 3], "x") for i in range(3000)] + [(1, None, None, "x")] * 2
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mix_plan(docs)
    per = plan.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).filter("source_size > 0").collect()
    assert all(abs(r["taken"] - r["target"]) < 0.1 * r["target"] for r in per)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == plan.agg(F.sum("taken")).first()[0]
    assert sorted(map(str, plan.collect())) == sorted(map(str, mixing.mix_plan(docs.repartition(5)).collect()))


def test_shards_are_level_and_keep_groups(spark):
    rng = np.random.default_rng(5)
    rows = [(i, "x" * int(size), None, "x") for i, size in enumerate(rng.integers(1, 900, 4000))]
    rows += [(9000 + i, "hot" * 100, None, "x") for i in range(3000)] + [(1, None, None, "x"), (1, "", None, "x")]
    found = shards.assign_shards(spark.createDataFrame(rows, DOCS), 6).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and sizes.max() - sizes.min() < 1000
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert (found[found["size"] != 308].groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()


def test_copies_that_fill_many_shards_are_level(spark):
    rows = [(i, "hot" * 100, None, "x") for i in range(3300)] + [(9000 + i, f"{i:0300}", None, "x") for i in range(6700)]
    sizes = shards.assign_shards(spark.createDataFrame(rows, DOCS), 24).groupBy("shard").agg(F.sum("size").alias("size")).toPandas()["size"]
    assert len(sizes) == 24 and sizes.max() < 1.005 * sizes.mean()


def test_differencing_fills_around_a_large_unit():
    sizes = [100, *([1] * 200)]
    found = shards.differencing(sizes, 3)
    assert sorted(sum(s for s, f in zip(sizes, found, strict=True) if f == shard) for shard in range(3)) == [100, 100, 100]


def _vectors(spark, count: int):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(count, 16))
    vectors[200:260] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(5000, None, 1), (5100, [None] * 16, 1), (5200, [float("nan")] * 16, 1), (5300, [float("inf")] * 16, 1), (None, [1.0] * 16, 1)]
    return vectors, spark.createDataFrame([*rows, rows[0], *odd], "vec_id bigint, embedding array<double>, score int")


def test_exact_products(spark):
    vectors, rows = _vectors(spark, 1500)
    whole = np.floor(1024 * vectors).astype(int)
    expected = []
    for query in range(0, 1500, 100):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        expected += [(query, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
    assert sorted(map(tuple, exact_search.nearest_by_product(rows, "vec_id", "embedding").collect())) == expected


def test_huge_products_are_cut_to_the_range(spark):
    rows = spark.createDataFrame([(0, [1e300]), (1, [1e300]), (2, [-1e300, 1.0]), (3, [])], "vec_id bigint, v array<double>")
    found = exact_search.nearest_by_product(rows, "vec_id", "v").orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(1, (1 << 63) - 1), (3, 0), (2, -(1 << 63))]


def test_near_neighbours_recall(spark):
    vectors, rows = _vectors(spark, 3000)
    rows = rows.unionAll(spark.createDataFrame([(5400, [0.0] * 16, 1)], rows.schema))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = near_search.nearest_by_cosine(rows, "vec_id", "embedding").toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = np.round(unit @ unit[query], 12)
        expected = {i for i in np.lexsort((np.arange(3000), -scores))[:6] if i != query}
        hits += len(set(group["vec_id"]) & expected)
        assert np.allclose(group["score"], scores[group["vec_id"]]) and list(group["rank"]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * 60


def test_cosines_of_tiny_and_huge_vectors(spark):
    rows = [(0, [1e-200, 0.0]), (1, [3e200, 4e200]), (2, [5.0, 0.0]), (3, [0.0, -1e-320])]
    found = near_search.nearest_by_cosine(spark.createDataFrame(rows, "vec_id bigint, v array<double>"), "vec_id", "v")
    assert [(r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(2, 1.0), (1, pytest.approx(0.6)), (3, 0.0)]


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert exact_search.nearest_by_product(empty, "vec_id", "embedding").count() == 0
    assert near_search.nearest_by_cosine(empty, "vec_id", "embedding").count() == 0


def _arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    """A made-up ARC file of (address, date, content) records."""
    extra = "" if version == 1 else " 200 - - 0 x.arc"
    names = "" if version == 1 else " Result-code Checksum Location Offset Filename"
    block = f"{version} 0 test\nURL IP-address Archive-date Content-type{names} Archive-length\n".encode()
    parts = [f"filedesc://x.arc 0.0.0.0 2001 text/plain{extra} {len(block)}\n".encode() + block]
    parts += [f"{uri} 192.0.2.1 {date} text/html{extra} {len(content)}\n".encode() + content for uri, date, content in records]
    return b"\n".join(parts)


def test_arc_becomes_warc(spark):
    page = b"<p>" + b"long " * 40 + b"\r\n\r\nWARC/1.1\r\n"
    http = lambda number, body: b"HTTP/1.1 200 OK\r\nX-Capture-Number: %d\r\nContent-Length: %d\r\n\r\n%b" % (number, len(body), body)
    first = _arc(1, [("http://a/x y", "20010203", http(7, page)), ("dns:a", "20010203040506", b"192.0.2.1")])
    second = _arc(2, [("http://b/", "20010203040506", http(3, page)), ("http://c/", "2002", http(9, b""))])
    path = scratch_path(spark, "test-warc")
    archives.convert(spark.createDataFrame([(first,), (second,)], "content binary"), path)
    found = {r["uri"]: r for r in archives.read_warc(spark, path).collect()}
    kept, again, empty, other = (found[uri] for uri in ("http://b/", "http://a/x y", "http://c/", "dns:a"))
    assert (kept["record_type"], bytes(kept["payload"]), kept["payload_digest"]) == ("response", page, hashlib.sha256(page).hexdigest())
    assert (again["record_type"], again["refers_to"], again["payload_bytes"]) == ("revisit", kept["record_id"], len(page))
    assert again["date"] == "2001-02-03T00:00:00Z" and again["payload_digest"] == kept["payload_digest"]
    assert (empty["record_type"], empty["payload_bytes"]) == ("response", 0)
    assert (other["record_type"], bytes(other["payload"])) == ("resource", b"192.0.2.1")


def test_capture_numbers_of_64_bits(spark):
    page = b"long " * 40
    numbers = [b"9223372036854775807", b"1000000000000000000", b"9223372036854775808", b"-9223372036854775808", b"0" * 5000 + b"12"]
    records = [(f"http://{i}/", "2001", b"HTTP/1.1 200 OK\r\nX-Capture-Number: " + n + b"\r\n\r\n" + page) for i, n in enumerate(numbers)]
    found = archives.captures(spark.createDataFrame([(_arc(1, records),)], "content binary")).collect()
    assert [r["capture"] for r in found] == [(1 << 63) - 1, 10**18, None, -(1 << 63), 12]
    path = scratch_path(spark, "test-warc-numbers")
    archives.convert(spark.createDataFrame([(_arc(1, records[:2]),)], "content binary"), path)
    kinds = {r["uri"]: (r["record_type"], r["refers_to"]) for r in archives.read_warc(spark, path).collect()}
    assert kinds == {"http://1/": ("response", None), "http://0/": ("revisit", f"<urn:capture:{10**18}>")}


def test_tables_without_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    for result in (simhash.near_duplicates(docs), simhash.keep_one_of_each(docs), mixing.mix(docs), mixing.mix_plan(docs), shards.assign_shards(docs)):
        assert result.count() == 0
