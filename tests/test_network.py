"""Network and wholesale reports against their SQL statements."""

from __future__ import annotations

import pytest

from fibreline.plans import network, wholesale
from tests.oracle import assert_matches_sql, duck_rows

CASES = [
    (network.unknown_box_labels, network.UNKNOWN_BOX_LABELS_SQL),
    (network.nap_occupancy, network.NAP_OCCUPANCY_SQL),
    (network.nap_port_detail, network.NAP_PORT_DETAIL_SQL),
    (network.port_inventory_rows, network.PORT_INVENTORY_ROWS_SQL),
    (network.port_customer_codes, network.PORT_CUSTOMER_CODES_SQL),
    (network.brand_customers, network.BRAND_CUSTOMERS_SQL),
    (network.port_code_quality, network.PORT_CODE_QUALITY_SQL),
    (network.box_fill, network.BOX_FILL_SQL),
    (network.shared_box_labels, network.SHARED_BOX_LABELS_SQL),
    (network.work_fill_summary, network.WORK_FILL_SUMMARY_SQL),
    (network.box_card_owner, network.BOX_CARD_OWNER_SQL),
    (wholesale.installed_reservations, wholesale.INSTALLED_RESERVATIONS_SQL),
    (wholesale.port_operators, wholesale.PORT_OPERATORS_SQL),
    (wholesale.connector_conflicts, wholesale.CONNECTOR_CONFLICTS_SQL),
    (wholesale.activation_dates, wholesale.ACTIVATION_DATES_SQL),
    (wholesale.monthly_activations, wholesale.MONTHLY_ACTIVATIONS_SQL),
    (wholesale.monthly_cancellations, wholesale.MONTHLY_CANCELLATIONS_SQL),
    (wholesale.operator_port_share, wholesale.OPERATOR_PORT_SHARE_SQL),
    (wholesale.unbilled_connected_ports, wholesale.UNBILLED_CONNECTED_PORTS_SQL),
    (network.box_occupancy_by_month, network.BOX_OCCUPANCY_BY_MONTH_SQL),
    (network.tickets_by_box, network.TICKETS_BY_BOX_SQL),
    (network.customer_connections, network.CUSTOMER_CONNECTIONS_SQL),
    (wholesale.wholesale_port_days, wholesale.WHOLESALE_PORT_DAYS_SQL),
    (wholesale.cancellations_by_box, wholesale.CANCELLATIONS_BY_BOX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_distinct_customer_estimate_within_bounds(spark, sf001):
    got = {r["company"]: r for r in wholesale.approx_distinct_customers_by_operator(spark, sf001).collect()}
    _, exact = duck_rows(
        """SELECT r.company, count(DISTINCT p.customer_code), count(*)
           FROM registrations r JOIN ports p ON p.port_id = r.connector_id
           WHERE r.state = 'INSTALADA' AND regexp_full_match(p.customer_code, '[0-9]+')
           GROUP BY r.company""",
        sf001,
    )
    assert len(got) == len(exact)
    for company, distinct, pairs in exact:
        row = got[company]
        assert row["pairs"] == pairs
        bound = 5 if distinct < 100 else 0.05 * distinct
        assert abs(row["customers"] - distinct) <= bound


def test_audit_sample_is_repeatable_and_near_one_percent(spark, sf001):
    a = network.sample_ports_for_audit(spark, sf001, seed=3)
    b = network.sample_ports_for_audit(spark, sf001, seed=3)
    assert sorted(a.select("port_id").collect()) == sorted(b.select("port_id").collect())
    _, sizes = duck_rows(
        """SELECT CASE WHEN upper(state) IN ('RESERVADO','OCUPADO') THEN 'busy'
                       WHEN upper(state) = 'LIBRE' THEN 'free' ELSE 'other' END, count(*)
           FROM ports GROUP BY 1""",
        sf001,
    )
    counts = {r["stratum"]: r["count"] for r in a.groupBy("stratum").count().collect()}
    for stratum, n in sizes:
        k = counts.get(stratum, 0)
        assert abs(k - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1
