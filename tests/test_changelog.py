"""The change log's current table across appends, replays and compactions."""

from __future__ import annotations

from fibreline.streaming.changelog import ChangeLogTable
from tests.oracle import normalise

SCHEMA = "k bigint, v string"


def test_latest_row_per_key_survives_replay_and_compaction(spark, tmp_path):
    table = ChangeLogTable(spark, str(tmp_path / "log"), ["k"], SCHEMA)
    assert table.current().count() == 0
    table.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 0)
    table.append(spark.createDataFrame([(1, "c")], SCHEMA), 1)
    table.append(spark.createDataFrame([(1, "c")], SCHEMA), 1)  # a replayed batch
    assert normalise(table.current().collect()) == normalise([(1, "c"), (2, "b")])
    table.compact(1)
    assert table.log().count() == 2
    table.append(spark.createDataFrame([(2, None), (3, "d")], SCHEMA), 2)
    assert normalise(table.current().collect()) == normalise([(1, "c"), (2, None), (3, "d")])
    table.append_and_maybe_compact(spark.createDataFrame([(3, "e")], SCHEMA), 4, every=2)
    assert table.log().count() == 3
    assert normalise(table.current().collect()) == normalise([(1, "c"), (2, None), (3, "e")])
