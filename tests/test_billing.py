"""Billing and help-desk reports against their SQL statements."""

from __future__ import annotations

import math

import pytest

from fibreline.plans import billing, helpdesk, wholesale
from fibreline.sources.schemas import RAW_SCHEMAS
from tests.oracle import assert_matches_sql, duck_rows, normalise

CASES = [
    (billing.match_payments_to_bills, billing.MATCH_PAYMENTS_TO_BILLS_SQL),
    (wholesale.registration_survival, wholesale.REGISTRATION_SURVIVAL_SQL),
    (wholesale.activation_cohorts, wholesale.ACTIVATION_COHORTS_SQL),
    (billing.receivables_aging, billing.RECEIVABLES_AGING_SQL),
    (billing.contract_end_dates, billing.CONTRACT_END_DATES_SQL),
    (billing.customer_categories, billing.CUSTOMER_CATEGORIES_SQL),
    (billing.contract_snapshot, billing.CONTRACT_SNAPSHOT_SQL),
    (billing.latest_tech_change, billing.LATEST_TECH_CHANGE_SQL),
    (wholesale.port_activation_dates, billing.PORT_ACTIVATION_DATES_SQL),
    (billing.billing_start_dates, billing.BILLING_START_DATES_SQL),
    (billing.paid_vs_billed, billing.PAID_VS_BILLED_SQL),
    (billing.payments_since_contract_start, billing.PAYMENTS_SINCE_CONTRACT_START_SQL),
    (billing.net_billed_since_contract_start, billing.NET_BILLED_SINCE_CONTRACT_START_SQL),
    (billing.customer_net_position, billing.CUSTOMER_NET_POSITION_SQL),
    (billing.top_billed_customers, billing.TOP_BILLED_CUSTOMERS_SQL),
    (billing.activation_lag, billing.ACTIVATION_LAG_SQL),
    (helpdesk.tech_change_monthly, helpdesk.TECH_CHANGE_MONTHLY_SQL),
    (helpdesk.ticket_backlog, helpdesk.TICKET_BACKLOG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_brand_b_paid_vs_billed(spark, sf001):
    df = billing.paid_vs_billed(spark, sf001, brand="B")
    assert_matches_sql(df, billing.paid_vs_billed_sql("B", "2026-12-28"), sf001)


def test_bill_quantiles_within_rank_tolerance(spark, sf001):
    got = {(r["system"], r["year"]): r for r in billing.approx_bill_quantiles(spark, sf001).collect()}
    _, rows = duck_rows(
        """SELECT c.system, year(m.movement_date), list(m.amount ORDER BY m.amount)
           FROM (SELECT DISTINCT movement_id, customer_id, amount, movement_date, bill_type_id, kind FROM movements) m
           LEFT JOIN customers c ON c.customer_id = m.customer_id
           WHERE m.kind = 'bill' AND NOT coalesce(m.bill_type_id IN (4, 8, 11, 15, 17), false)
           GROUP BY 1, 2""",
        sf001,
    )
    assert len(got) == len(rows)
    for system, year, amounts in rows:
        row = got[(system, year)]
        n = len(amounts)
        assert row["bills"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_heavy_customers(spark, sf001):
    got = {r["customer_id"]: r["share"] for r in billing.approx_heavy_customers(spark, sf001).collect()}
    _, rows = duck_rows(
        """SELECT customer_id, count(DISTINCT movement_id) / (SELECT count(DISTINCT movement_id) FROM movements)
           FROM movements GROUP BY customer_id""",
        sf001,
    )
    for cid, share in rows:
        if share >= 0.005:
            assert abs(got[cid] - share) <= 0.001
        if share < 0.004:
            assert cid not in got


def test_monthly_active_customers_estimate(spark, sf001):
    got = {r["month"]: r for r in billing.approx_monthly_active_customers(spark, sf001).collect()}
    _, rows = duck_rows(
        """SELECT date_trunc('month', movement_date)::DATE, count(DISTINCT customer_id), count(DISTINCT movement_id)
           FROM movements GROUP BY 1""",
        sf001,
    )
    assert len(got) == len(rows)
    for month, active, moves in rows:
        row = got[month]
        assert row["movements"] == moves
        assert abs(row["active_customers"] - active) <= (3 if active < 150 else 0.02 * active)


def test_settlements_of_one_account_over_many_parts(spark):
    import datetime as dt
    import decimal
    import random

    from fibreline.operators.settlement import settlements

    draw = random.Random(3)
    rows = [
        (i, draw.choice([1, 2]), draw.choice(["bill", "payment"]), draw.choice([None, 1, 4]), decimal.Decimal(draw.randint(-300, 900)) / 100, dt.date(2024, draw.randint(1, 12), 3), None)
        for i in range(400)
    ]
    movements = spark.createDataFrame([*rows, *rows[:9]], RAW_SCHEMAS["movements"])
    assert settlements(movements, "2024-11-30", 7).count() > 100
    in_parts, at_once = (normalise(settlements(movements, "2024-11-30", n).collect()) for n in (7, 10_000))
    assert in_parts == at_once
