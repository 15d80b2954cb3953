"""Hand-made cases for semantics that are easy to get wrong; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from fibreline.operators import billing, network, wholesale, works
from fibreline.plans import jobs
from fibreline.sources.extracts import ExtractFrames
from fibreline.sources.schemas import RAW_SCHEMAS

T0 = dt.datetime(2024, 1, 1)
D = dt.date


def frames(spark, **rows):
    return ExtractFrames(**{name: spark.createDataFrame(rows.get(name, []), ddl) for name, ddl in RAW_SCHEMAS.items()})


def prop(task, label, type_="char", sel=None, text=None, boolean=None, date=None, number=None):
    return (task, label, type_, sel, text, boolean, date, number)


def test_only_top_level_tasks_in_the_finished_stage(spark):
    x = frames(spark, tasks=[
        (1, "a", None, '[3, " obras finalizadas "]', T0),
        (2, "b", None, "false", T0),
        (3, "c", 1, '[3, "OBRAS FINALIZADAS"]', T0),
        (4, "d", None, '[3, "OBRAS  FINALIZADAS"]', T0),
        (5, "e", None, '[3, "OBRAS FINALIZADAS."]', T0),
        (6, "f", None, '[3]', T0),
        (7, "g", None, '[3, "obras\\tfinalizadas"]', T0),
        (8, "h", None, '["x", "\\tObras Finalizadas\\n"]', T0),
    ])
    assert sorted(r["task_id"] for r in works.finished_works(x.tasks).collect()) == [1, 8]
    stages = {r["task_id"]: (r["stage_id"], r["stage_name"]) for r in works.parse_task_stages(x.tasks).collect()}
    assert stages[1] == (3, " obras finalizadas ") and stages[2] == (None, None)
    assert stages[6] == (None, None) and stages[8] == (None, "\tObras Finalizadas\n")


def test_brand_by_seal(spark):
    x = frames(spark, ports=[
        (1, 9, 1, "OCUPADO", "bwa-1", "10", T0),
        (2, 9, 2, "OCUPADO", "W-1", "11", T0),
        (3, 9, 3, "OCUPADO", None, "12", T0),
    ])
    got = sorted(tuple(r) for r in network.port_brand_codes(x.ports).collect())
    assert got == [("10", "B"), ("11", "W")]


def test_budget_is_text_greatest_and_separator_rows_do_not_describe(spark):
    x = frames(
        spark,
        tasks=[(1, "w", None, '[4, "OBRAS FINALIZADAS"]', T0), (2, "v", None, '[4, "OBRAS FINALIZADAS"]', T0)],
        task_properties=[
            prop(1, "Cotización OBRA USD:", "float", number=decimal.Decimal("9.00")),
            prop(1, "Cotización OBRA USD:", "float", number=decimal.Decimal("10.00")),
            prop(1, "Permisos OK", "boolean", boolean=True),
            prop(1, "Permisos OK", "boolean", boolean=False),
            prop(2, "Datos", "separator"),
        ],
    )
    rows = works.describe_tasks(works.finished_works(x.tasks), x.task_properties).collect()
    assert len(rows) == 1 and rows[0]["valor_presupuesto"] == "9.00" and rows[0]["posteo"] == "1"
    missing = works.works_without_description(works.finished_works(x.tasks), x.task_properties).collect()
    assert [r["task_id"] for r in missing] == [2]


def test_box_list_items(spark):
    lists = spark.createDataFrame([(1, "N 1, N.2,,."), (2, ""), (3, "  ")], "task_id bigint, naps string")
    assert sorted(r["nap"] for r in works.nap_labels(lists).collect()) == [".", "N.2", "N1"]
    pairs = sorted((r["card_id"], r["nap"]) for r in works.card_nap_pairs(lists).collect())
    assert pairs == [("1", ""), ("1", "."), ("1", "N.2"), ("1", "N1"), ("3", "")]
    assert sorted(r["nap"] for r in works.nap_registry_rows(lists).collect()) == ["", "N1", "N2"]


def test_occupancy_counts_and_boxes_without_ports(spark):
    x = frames(
        spark,
        devices=[(1, "A", 3, 8, T0), (2, "B", 3, 8, T0)],
        ports=[(10, 1, 1, "ocupado", None, "7", T0), (11, 1, 2, "Reservado", None, "x", T0),
               (12, 1, 3, "LIBRE", None, None, T0), (13, 1, 4, " OCUPADO", None, None, T0)],
    )
    occ = {r["nap"]: r["ocupacion"] for r in network.occupancy_groups(x.devices, x.ports).collect()}
    assert occ == {"A": 2}
    detail = network.nap_port_detail(x.devices, x.ports).filter("nap = 'B'").collect()
    assert [(r["ocupacion"], r["port_id"]) for r in detail] == [(0, None)]


def test_shared_label_repeats_ports_in_detail_but_not_in_inventory(spark):
    x = frames(
        spark,
        devices=[(1, "S", 3, 8, T0), (2, "S", 3, 16, T0)],
        ports=[(10, 1, 1, "OCUPADO", None, None, T0), (20, 2, 1, "LIBRE", None, None, T0)],
    )
    assert network.nap_port_detail(x.devices, x.ports).count() == 4
    labels = spark.createDataFrame([("1", "S")], "card_id string, nap string")
    inv = {r["id"]: r for r in network.inventory_rows(x.devices, x.ports, labels).collect()}
    assert set(inv) == {"10", "20"} and all(r["ocupacion"] == 1 for r in inv.values())


def test_item_only_match_sets_nothing_and_null_dates_are_values(spark):
    x = frames(
        spark,
        ports=[(10, 1, 1, "OCUPADO", None, None, T0), (11, 1, 2, "OCUPADO", None, None, T0)],
        registrations=[
            (1, "A", "INSTALADA", 10, 999, D(2024, 1, 1), None, T0),
            (2, "B", "INSTALADA", 0, 11, None, None, T0),
            (3, "C", "instalada", 0, 10, D(2025, 1, 1), None, T0),
        ],
    )
    ops = {r["port_id"]: r for r in wholesale.port_operators(x.registrations, x.ports.select("port_id")).collect()}
    assert set(ops) == {11} and ops[11]["empresa"] == "B" and ops[11]["fecha_alta"] is None
    matched = {r["registration_id"]: r["matched_by"] for r in wholesale.installed_reservations(x.registrations, x.ports).collect()}
    assert matched == {1: "item", 2: "connector"}


def test_activation_dates_fill_every_port_of_the_code(spark):
    x = frames(
        spark,
        ports=[
            (1, 9, 1, "OCUPADO", "W-1", "12", T0),
            (2, 9, 2, "OCUPADO", "W-2", "12", T0),
            (3, 9, 3, "OCUPADO", "W-3", "007", T0),
            (4, 9, 4, "OCUPADO", "W-4", "12a", T0),
            (5, 9, 5, "OCUPADO", "W-5", "", T0),
            (6, 9, 6, "OCUPADO", "W-6", "7", T0),
        ],
        registrations=[(1, "A", "INSTALADA", 2, 2, D(2020, 1, 1), None, T0)],
        customers=[(1, "W", 12, None, None, [], T0), (2, "W", 7, None, None, [], T0)],
        customer_log=[
            (1, dt.datetime(2023, 5, 1, 10), "Cambio de NODO", "FTTH QR1"),
            (1, dt.datetime(2022, 5, 1, 10), "Cambio de Nodo", "ftth"),
            (2, dt.datetime(2021, 3, 3, 3), "cambio de nodo", "FTTH"),
        ],
    )
    acts = wholesale.activation_dates(x.customers, x.customer_log)
    got = {r["port_id"]: r["fecha_alta"] for r in wholesale.port_activation_dates(x.ports, x.registrations, acts).collect()}
    assert got == {1: D(2023, 5, 1), 2: D(2023, 5, 1), 3: None, 6: D(2021, 3, 3)}


def test_lowest_card_owns_a_shared_box(spark):
    x = frames(
        spark,
        devices=[(1, "N1", 3, 8, T0)],
        ports=[(10, 1, 1, "OCUPADO", None, None, T0), (11, 1, 2, "LIBRE", None, None, T0)],
    )
    lists = spark.createDataFrame([(2, "N1"), (1, "N1,N9")], "task_id bigint, naps string")
    owners = network.box_card_owner(x.devices, x.ports, works.nap_labels(lists), works.card_nap_pairs(lists)).collect()
    assert [(r["nap"], r["card_id"]) for r in owners] == [("N1", "1")]


def test_unclosed_resolved_ticket_wins(spark):
    x = frames(spark, tickets=[
        (1, "W", 5, 137, "cerrado (resuelto)", T0, dt.datetime(2024, 1, 5)),
        (2, "W", 5, 137, "cerrado (resuelto)", T0, None),
        (3, "W", 6, 137, "cerrado (resuelto)", T0, dt.datetime(2024, 1, 5)),
        (4, "W", 7, 137, "Cerrado (resuelto)", T0, dt.datetime(2024, 1, 5)),
    ])
    got = {r["codigo_cliente"]: r["fecha_cambio_tec"] for r in billing.latest_tech_change(x.tickets).collect()}
    assert got == {"5": None, "6": dt.datetime(2024, 1, 5)}


def test_credit_notes_subtract_and_copies_count_once(spark):
    rows = [
        (1, 1, "bill", 1, decimal.Decimal("100.00"), D(2024, 1, 1), T0),
        (2, 1, "bill", 4, decimal.Decimal("30.00"), D(2024, 1, 1), T0),
        (3, 1, "bill", None, decimal.Decimal("5.00"), D(2024, 1, 1), T0),
        (3, 1, "bill", None, decimal.Decimal("5.00"), D(2024, 1, 1), T0),
        (4, 1, "payment", None, decimal.Decimal("50.00"), D(2023, 12, 31), T0),
    ]
    x = frames(spark, movements=rows, contracts=[(1, 1, D(2024, 1, 1), None, "active")])
    daily = billing.daily_totals(x.movements)
    billed = billing.sums_since_contract_start(x.contracts, daily, "bill").first()
    paid = billing.sums_since_contract_start(x.contracts, daily, "payment").first()
    assert billed["total"] == decimal.Decimal("75.00") and billed["count"] == 3
    assert paid["total"] == decimal.Decimal("0.00") and paid["count"] == 0


def test_a_run_keeps_one_total_for_each_start_and_not_for_each_day(spark):
    amount = decimal.Decimal("10.00")
    days = [D(2024, 1, 1) + dt.timedelta(days=n) for n in range(60)]
    moved = [(10 * n + c, c, kind, 1, amount, day, T0) for n, day in enumerate(days) for c, kind in ((1, "bill"), (2, "payment"), (3, "bill"))]
    x = frames(
        spark,
        movements=moved + moved[:90] + [(9_999, 1, "payment", None, amount, None, T0), (9_998, None, "bill", 1, amount, days[9], T0)],
        customers=[(1, "W", 5, amount, amount, [], T0), (2, "W", 5, amount, amount, [], T0), (3, "W", 6, amount, amount, [], T0)],
        contracts=[(1, 1, days[10], None, "active"), (2, 2, days[30], None, "active"), (3, 3, days[0], None, "active")],
    )
    ledger = spark.createDataFrame([("005", days[20]), ("5", None), (None, days[1])], "codigo_cliente string, fecha_alta date")
    totals = jobs.billed_since_starts(x, ledger)
    assert {(r["customer_id"], r["movement_date"]) for r in totals.collect()} == {(c, days[n]) for c in (1, 2) for n in (10, 20, 30)}
    starts = spark.createDataFrame([("5", days[n]) for n in (10, 20, 30)], "codigo_cliente string, fecha_inicio date")
    sums = lambda daily: sorted(map(tuple, billing.paid_vs_billed(starts, x.customers, daily, "W").collect()))
    assert sums(totals) == sums(billing.daily_totals(x.movements))
    assert [row[2] for row in sums(totals)] == [500, 400, 300]


def test_brand_without_codes_leaves_history_unchanged(spark):
    x = frames(spark)
    store = jobs.new_store(spark, "empty-brand")
    ledger = store.read("naps_obras")
    history = spark.createDataFrame(
        [(D(2026, 11, 28), "5", None, None, None, None, None, None, None, None)], store.read("evolucion_obras").schema
    )
    changes = jobs.contract_history_changes(store, x, ledger, history, "B", D(2026, 12, 28))
    assert changes.dates == []
    assert changes.over(history).collect() == history.collect()
    assert store.current() == {}


def test_snapshot_rows_multiply_contracts_by_categories(spark):
    x = frames(
        spark,
        ports=[(1, 9, 1, "OCUPADO", "W-1", "5", T0)],
        customers=[(1, "W", 5, decimal.Decimal("10.00"), decimal.Decimal("2.00"), ["A", "B", "A", None], T0)],
        contracts=[(1, 1, D(2024, 1, 1), None, "active"), (2, 1, D(2024, 6, 1), D(2025, 1, 1), "Baja (low)")],
        contract_details=[(1, 2, D(2025, 3, 1)), (2, 2, None)],
    )
    codes = network.port_brand_codes(x.ports).filter(F.col("brand") == "W")
    snap = billing.contract_snapshot(codes, x.customers, x.contracts, x.contract_details, "W", D(2026, 12, 28)).collect()
    assert len(snap) == 4
    assert {r["fin_contrato"] for r in snap} == {None, D(2025, 3, 1)}
    assert all(r["monto_abonado"] == decimal.Decimal("10.00") for r in snap)


def test_missing_source_aborts_and_prior_version_stays(spark, odd, tmp_path):
    import shutil

    import pytest as _pytest
    from pyspark.errors import AnalysisException

    from fibreline.sources.extracts import ExtractSchemaError, Extracts

    store = jobs.new_store(spark, "abort")
    jobs.run_monthly_works(store, Extracts(spark, odd))
    before = store.current()
    for name in RAW_SCHEMAS:
        if name != "registrations":
            shutil.copy(f"{odd}/{name}.parquet", tmp_path / f"{name}.parquet")
    with _pytest.raises(AnalysisException):
        jobs.run_monthly_works(store, Extracts(spark, str(tmp_path)))
    assert store.current() == before
    broken = {name: getattr(Extracts(spark, odd), name) for name in RAW_SCHEMAS}
    broken["ports"] = broken["ports"].drop("seal")
    with _pytest.raises(ExtractSchemaError):
        ExtractFrames(**broken)


def test_bills_without_payment_keep_balance_figures(spark):
    x = frames(
        spark,
        ports=[(1, 9, 1, "OCUPADO", "W-1", "5", T0)],
        customers=[(1, "W", 5, decimal.Decimal("10.00"), decimal.Decimal("2.00"), [], T0)],
        contracts=[(1, 1, D(2024, 1, 1), None, "active")],
        movements=[(1, 1, "bill", 1, decimal.Decimal("40.00"), D(2024, 2, 1), T0)],
    )
    store = jobs.new_store(spark, "no-payment")
    ledger = spark.createDataFrame(
        [("1", "N", 8, 1, "W-1", "5", None, D(2023, 1, 1), None, "1")], store.read("naps_obras").schema
    )
    out = jobs.contract_history_changes(store, x, ledger, store.read("evolucion_obras"), "W", D(2026, 12, 28)).rows.collect()
    assert [(r["monto_abonado"], r["monto_facturado"]) for r in out] == [(decimal.Decimal("10.00"), decimal.Decimal("2.00"))]


def test_known_port_keeps_bocas_and_dates_when_its_customer_changes(spark):
    from fibreline.operators import merge

    schema = "id string, nap string, bocas int, ocupacion bigint, precinto string, codigo_cliente string, empresa string, fecha_alta date, fecha_baja date, card_id string"
    stored = spark.createDataFrame([("1", "N", 8, 1, "W-1", "5", "A", D(2023, 1, 1), None, "7")], schema)
    inventory = spark.createDataFrame([("1", "N", 16, 2, "W-1", "6")], "id string, nap string, bocas int, ocupacion bigint, precinto string, codigo_cliente string")
    row = merge.upsert_columns(stored, inventory, ["id"], ["nap", "ocupacion", "precinto", "codigo_cliente"]).first()
    assert (row["codigo_cliente"], row["bocas"], row["fecha_alta"], row["empresa"], row["card_id"]) == ("6", 8, D(2023, 1, 1), "A", "7")


def test_results_ignore_partitioning(spark, sf001):
    from fibreline.plans import billing as billing_plans
    from tests.oracle import normalise

    base = normalise(billing_plans.paid_vs_billed(spark, sf001).collect())
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert normalise(billing_plans.paid_vs_billed(spark, sf001).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
