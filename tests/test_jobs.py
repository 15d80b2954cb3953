"""Monthly jobs from empty state against their SQL statements, and store behaviour."""

from __future__ import annotations

import pytest

from fibreline.plans import fx, jobs, monthly, wholesale
from fibreline.sources.extracts import Extracts
from fibreline.sources.schemas import TARGET_SCHEMAS
from tests.oracle import assert_matches_sql, normalise

CASES = [
    (monthly.monthly_close, monthly.MONTHLY_CLOSE_SQL),
    (monthly.build_port_ledger, monthly.BUILD_PORT_LEDGER_SQL),
    (monthly.work_payback, monthly.WORK_PAYBACK_SQL),
    (monthly.build_occupancy_registry, monthly.BUILD_OCCUPANCY_REGISTRY_SQL),
    (monthly.build_contract_history, monthly.BUILD_CONTRACT_HISTORY_SQL),
    (monthly.load_fx_rates, fx.LOAD_FX_RATES_SQL),
    (wholesale.pending_activations, monthly.PENDING_ACTIVATIONS_SQL),
    (monthly.monthly_billing_run, monthly.MONTHLY_BILLING_RUN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_brand_b_history(spark, sf001):
    df = monthly.build_contract_history(spark, sf001, brand="B")
    assert_matches_sql(df, monthly.contract_history_sql("B", "2026-12-28"), sf001)


def test_repeated_billing_run_publishes_each_snapshot_once(spark, odd):
    store = jobs.new_store(spark, "rerun")
    sources = Extracts(spark, odd)
    jobs.run_monthly_works(store, sources)
    jobs.run_monthly_billing(store, sources, "2026-12-28")
    first = normalise(store.read("evolucion_obras").collect())
    jobs.run_monthly_billing(store, sources, "2026-12-28")
    assert normalise(store.read("evolucion_obras").collect()) == first
    published = store.history().filter("job = 'contract_history'").select("brand", "run_date").collect()
    assert sorted(r["brand"] for r in published) == ["B", "W"]


def test_dry_run_writes_nothing(spark, sf001):
    store = jobs.new_store(spark, "dry")
    targets = jobs.run_monthly_works(store, Extracts(spark, sf001), dry_run=True)
    assert targets and store.current() == {}
    preview = monthly.preview_changes_of(store, targets)
    assert preview.filter("action <> 'insert'").count() == 0
    assert store.current() == {}


def _month(spark, box_list, finished=True):
    """Made-up extracts with one work, its box list, and two boxes with a port each."""
    from fibreline.sources.extracts import ExtractFrames
    from fibreline.sources.schemas import RAW_SCHEMAS

    stage = '[3, "Obras finalizadas"]' if finished else "false"
    rows = {
        "tasks": [(1, "Work", None, stage, None)],
        "task_properties": [(1, "Nomenclatura NAPs", "text", None, box_list, None, None, None)],
        "devices": [(1, "A", 3, 8, None), (2, "B", 3, 8, None)],
        "ports": [(10, 1, 1, "OCUPADO", None, None, None), (20, 2, 1, "OCUPADO" if finished else "LIBRE", None, None, None)],
    }
    return ExtractFrames(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in RAW_SCHEMAS.items()})


def test_each_month_refreshes_described_works(spark):
    store = jobs.new_store(spark, "months")
    jobs.run_monthly_works(store, _month(spark, "A,."))
    assert [r["nap"] for r in store.read("nap_ocupacion_obras").collect()] == ["A"]
    jobs.run_monthly_works(store, _month(spark, "A,B"))
    assert store.read("card_description").first()["naps"] == "A,B"
    assert {r["id"]: r["ocupacion"] for r in store.read("naps_obras").collect()} == {"10": 1, "20": 1}
    jobs.run_monthly_works(store, _month(spark, "A", finished=False))
    assert store.read("card_description").first()["naps"] == "A,B"
    assert {r["id"]: r["ocupacion"] for r in store.read("naps_obras").collect()} == {"10": 1, "20": 0}


def test_a_quote_that_lands_late_does_not_replace_a_newer_one(spark):
    import datetime as dt
    from types import SimpleNamespace

    store = jobs.new_store(spark, "rates")
    for day, rate in ((9, "2.5"), (3, "1.5")):
        payload = f'{{"fecha": "2024-01-02", "compra": 1, "venta": {rate}}}'
        rows = [(dt.datetime(2024, 1, day), payload), (dt.datetime(2024, 1, 20), payload.replace(rate, "9") + " x")]
        quotes = spark.createDataFrame(rows, "fetched_at timestamp_ntz, payload string")
        store.publish(jobs.load_fx_rates(store, SimpleNamespace(fx_quotes=quotes)), job="load_fx_rates", run_date=None)
    assert [float(r["venta"]) for r in store.read("dolar_oficial").collect()] == [2.5]


def test_ledger_changes_compare_published_versions(spark):
    store = jobs.new_store(spark, "versions")
    assert jobs.ledger_changes(store).count() == 0
    row = lambda port, code, busy, company=None: (port, "N1", 8, busy, "S1", code, company, None, None, "1")
    versions = {
        "2026-01-28": [row("1", "10", 2), row("2", "20", 2), row("3", None, 2)],
        "2026-02-28": [row("1", "10", 2), row("2", "21", 3, "X"), row("3", None, 2), row("4", "30", 3)],
    }
    for day, rows in versions.items():
        store.publish({"naps_obras": spark.createDataFrame(rows, TARGET_SCHEMAS["naps_obras"])}, job="ledger", run_date=day)
    got = {str(r["run_date"]): tuple(r)[1:] for r in jobs.ledger_changes(store).collect()}
    assert got == {"2026-01-28": (3, 0, 0, 0, 0, 0, 0), "2026-02-28": (1, 1, 2, 1, 1, 0, 1)}


def test_ledger_versions_come_together_once(spark):
    store = jobs.new_store(spark, "shuffles")
    row = lambda port, busy: (port, "N1", 8, busy, "S1", None, None, None, None, "1")
    # A port that is there twice is compared with each of its rows before; rows without an id are always new.
    for day, rows in {"2026-01-28": [row("1", 1), row("1", 2), row(None, 1)], "2026-02-28": [row("1", 1), row(None, 1)], "2026-03-28": [row("2", 1)]}.items():
        store.publish({"naps_obras": spark.createDataFrame(rows, TARGET_SCHEMAS["naps_obras"])}, job="ledger", run_date=day)
    changes = jobs.ledger_changes(store)
    assert sorted(tuple(r)[1:4] for r in changes.collect()) == [(1, 0, 0), (1, 1, 1), (3, 0, 0)]
    plan = changes._jdf.queryExecution().sparkPlan().toString()
    assert "Window" in plan and "LeftOuter" not in plan


def test_a_run_writes_only_the_dates_that_change(spark):
    import datetime as dt

    store = jobs.new_store(spark, "dates")
    ports = [("1", "N", 8, 1, "W-1", "5", None, dt.date(2023, 1, 1), None, "1")]
    store.publish({"naps_obras": spark.createDataFrame(ports, TARGET_SCHEMAS["naps_obras"])}, job="ledger")

    def month(run_date, *tickets):
        from fibreline.sources.extracts import ExtractFrames
        from fibreline.sources.schemas import RAW_SCHEMAS

        rows = {"customers": [(1, "W", 5, None, None, [], None)], "tickets": list(tickets)}
        sources = ExtractFrames(**{n: spark.createDataFrame(rows.get(n, []), s) for n, s in RAW_SCHEMAS.items()})
        planned = jobs.planned_billing(store, sources, run_date, store.read("naps_obras"))
        expected = normalise(planned.over(store.read("evolucion_obras")).collect())
        assert normalise(jobs.run_monthly_billing(store, sources, run_date).collect()) == expected
        return store.folders("evolucion_obras"), [str(day) for day in planned.dates]

    change = lambda at: (at.day, "W", 5, 137, "cerrado (resuelto)", at, at)
    first, _ = month("2026-10-28")
    second, dates = month("2026-11-28")
    assert dates == ["2026-11-28"] and second["2026-10-28"] == first["2026-10-28"]
    third, dates = month("2026-12-28", change(dt.datetime(2026, 12, 3)))
    assert dates == ["2026-10-28", "2026-11-28", "2026-12-28"] and third["2026-10-28"] != first["2026-10-28"]
    assert {r["fecha_cambio_tec"] for r in store.read("evolucion_obras").collect()} == {dt.datetime(2026, 12, 3)}
    assert {str(r["fecha"]) for r in store.read("evolucion_obras", ["2026-11-28"]).collect()} == {"2026-11-28"}


def test_closes_stay_as_published(spark, odd):
    from types import SimpleNamespace

    from pyspark.sql import functions as F

    store, sources = jobs.new_store(spark, "closes"), Extracts(spark, odd)
    early = SimpleNamespace(movements=sources.movements.filter(F.col("recorded_at") < "2025-06-29"), customers=sources.customers)
    first = normalise(jobs.close_billing(store, early, "2025-06-28").collect())
    folders = store.folders("cierres_facturacion")
    later = jobs.close_billing(store, sources)
    assert folders.items() <= store.folders("cierres_facturacion").items()
    assert normalise(later.filter("run_date <= '2025-06-28'").collect()) == first
    assert normalise(later.collect()) == normalise(monthly.monthly_close(spark, odd).collect())
    assert later.filter("run_date > period").count() > 0
