"""Exchange-rate reports against their SQL statements, plus payload edge cases."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from fibreline.operators import fx as fx_ops
from fibreline.plans import fx
from tests.oracle import assert_matches_sql, duck_rows

CASES = [
    (fx.parse_fx_quotes, fx.PARSE_FX_QUOTES_SQL),
    (fx.rate_series, fx.LOAD_FX_RATES_SQL),
    (fx.fx_monthly_average, fx.FX_MONTHLY_AVERAGE_SQL),
    (fx.fx_series_gaps, fx.FX_SERIES_GAPS_SQL),
    (fx.billing_in_usd, fx.BILLING_IN_USD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_trend_fit_matches_regression(spark, sf001):
    got = fx.fx_trend_fit(spark, sf001).collect()
    _, want = duck_rows(fx.FX_TREND_FIT_SQL, sf001)
    assert len(got) == 1
    for a, b in zip(got[0], want[0]):
        assert a == pytest.approx(b, rel=1e-9, abs=1e-12)


def test_payload_validity_rules(spark):
    # Payloads made up for the test: valid, revised, bad date, text rate, truncated, error body.
    rows = [
        (dt.datetime(2024, 1, 2, 9), '{"fecha": "2024-01-01", "compra": 10.12345, "venta": 11}'),
        (dt.datetime(2024, 1, 3, 9), '{"fecha": "2024-01-01", "compra": 10.5, "venta": null}'),
        (dt.datetime(2024, 1, 3, 9), '{"fecha": "2024-02-30", "compra": 1, "venta": 2}'),
        (dt.datetime(2024, 1, 3, 9), '{"fecha": "2024-01-02", "compra": "1", "venta": 2}'),
        (dt.datetime(2024, 1, 3, 9), '{"fecha": "2024-01-02", "compra": 1'),
        (dt.datetime(2024, 1, 3, 9), '{"error": "rate limit"}'),
        (dt.datetime(2024, 1, 4, 9), '{"fecha": "2024-01-03"}'),
    ]
    df = spark.createDataFrame(rows, "fetched_at timestamp_ntz, payload string")
    parsed = fx_ops.parse_quotes(df)
    assert [r["valid"] for r in parsed.orderBy("fetched_at", "payload").collect()].count(True) == 3
    first = parsed.filter("fetched_at = timestamp_ntz'2024-01-02 09:00:00'").first()
    assert first["compra"] == decimal.Decimal("10.1235")
    rates = {r["fecha"]: r for r in fx_ops.latest_rates(parsed).collect()}
    assert set(rates) == {dt.date(2024, 1, 1), dt.date(2024, 1, 3)}
    assert rates[dt.date(2024, 1, 1)]["venta"] is None
    assert rates[dt.date(2024, 1, 1)]["compra"] == decimal.Decimal("10.5000")
