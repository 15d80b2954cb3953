"""Merge building blocks on small hand-made tables, including nulls and repeated keys."""

from __future__ import annotations

from fibreline.operators import merge
from tests.oracle import normalise

SCHEMA = "k string, a string, b int"


def rows(df):
    return normalise(df.collect())


def test_insert_missing_keeps_existing_and_is_idempotent(spark):
    target = spark.createDataFrame([("1", "old", 1)], SCHEMA)
    changes = spark.createDataFrame([("1", "new", 2), ("2", "x", 3), ("2", "a", 4), ("3", None, None)], SCHEMA)
    once = merge.insert_missing(target, changes, ["k"], order=["a"])
    assert rows(once) == normalise([("1", "old", 1), ("2", "a", 4), ("3", None, None)])
    assert rows(merge.insert_missing(once, changes, ["k"], order=["a"])) == rows(once)


def test_upsert_overwrites_with_nulls(spark):
    target = spark.createDataFrame([("1", "old", 1), ("2", "keep", 2)], SCHEMA)
    changes = spark.createDataFrame([("1", None, 5), ("3", "n", 3)], SCHEMA)
    once = merge.upsert(target, changes, ["k"])
    assert rows(once) == normalise([("1", None, 5), ("2", "keep", 2), ("3", "n", 3)])
    assert rows(merge.upsert(once, changes, ["k"])) == rows(once)


def test_upsert_columns_updates_only_listed(spark):
    target = spark.createDataFrame([("1", "old", 1)], SCHEMA)
    changes = spark.createDataFrame([("1", "new", 9), ("2", "n", 2)], SCHEMA)
    out = merge.upsert_columns(target, changes, ["k"], ["a"])
    assert rows(out) == normalise([("1", "new", 1), ("2", "n", 2)])
    assert rows(merge.upsert_columns(out, changes, ["k"], ["a"])) == rows(out)


def test_update_by_key_never_inserts_and_keeps_count(spark):
    target = spark.createDataFrame([("1", "x", 1), ("1", "y", 2), ("2", "z", 3)], SCHEMA)
    changes = spark.createDataFrame([("1", None), ("9", "q")], "k string, a string")
    out = merge.update_by_key(target, changes, ["k"], ["a"])
    assert rows(out) == normalise([("1", None, 1), ("1", None, 2), ("2", "z", 3)])
    assert rows(merge.update_by_key(out, changes, ["k"], ["a"])) == rows(out)


def test_last_by_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([("1", None, 5), ("1", "b", 1), ("1", "a", 9)], SCHEMA)
    assert rows(merge.last_by_key(df, ["k"], ["a"])) == normalise([("1", "b", 1)])
    assert rows(merge.first_by_key(df, ["k"], ["a"])) == normalise([("1", None, 5)])


def test_preview_changes_null_safe(spark):
    before = spark.createDataFrame([("1", None, 1), ("2", "a", 2), ("4", "d", 4)], SCHEMA)
    after = spark.createDataFrame([("1", None, 1), ("2", "b", 2), ("3", "c", 3), ("4", None, 4)], SCHEMA)
    got = {r["k"]: (r["action"], r["changed_columns"]) for r in merge.preview_changes(before, after, ["k"]).collect()}
    assert got == {"2": ("update", ["a"]), "3": ("insert", ["a", "b"]), "4": ("update", ["a"])}
