"""The command line runs the monthly jobs into a store and reruns them without change."""

from __future__ import annotations

import os

from fibreline.__main__ import main
from fibreline.sources.store import TableStore
from tests.oracle import normalise


def test_monthly_then_fx_then_rerun(spark, data_root, tmp_path):
    landing = os.path.join(data_root, "sf0.001")
    store_dir = str(tmp_path / "targets")
    args = ["--landing", landing, "--store", store_dir, "--run-date", "2026-12-28"]
    assert main(["monthly", *args], spark) == 0
    assert main(["fx", *args], spark) == 0
    store = TableStore(spark, store_dir)
    first = {t: normalise(store.read(t).collect()) for t in store.current()}
    assert set(first) >= {"cards", "card_description", "naps_obras", "nap_ocupacion_obras", "evolucion_obras", "dolar_oficial"}
    assert main(["monthly", *args], spark) == 0
    store.refresh()
    assert {t: normalise(store.read(t).collect()) for t in store.current()} == first
    assert main(["preview", *args], spark) == 0
    assert main(["check", "--landing", landing, "--out", str(tmp_path / "checks")], spark) == 0
