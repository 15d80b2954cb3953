"""Extract checks against their SQL statement, and schema enforcement."""

from __future__ import annotations

import pytest

from fibreline.plans import quality
from fibreline.sources.extracts import ExtractSchemaError, check_schema
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_checks_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(quality.validate_source_extracts(spark, data_dir), quality.VALIDATE_SOURCE_EXTRACTS_SQL, data_dir)


def test_changed_type_fails(spark):
    df = spark.createDataFrame([(1, "a")], "fetched_at bigint, payload string")
    with pytest.raises(ExtractSchemaError):
        check_schema(df, "fx_quotes")


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("a",)], "payload string")
    with pytest.raises(ExtractSchemaError):
        check_schema(df, "fx_quotes")
