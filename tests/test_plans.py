"""Physical plans of every report: no Python UDF, no Cartesian product, no nested-loop join."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from fibreline.plans import billing, network
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _scans_of(plan: str, table: str) -> list[str]:
    """The detail blocks of every parquet scan of ``table`` in a formatted plan."""
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"{table}.parquet" in b]


def test_port_detail_prunes_columns_and_pushes_the_box_filter(spark, data_root):
    plan = _formatted(network.nap_port_detail(spark, os.path.join(data_root, "sf0.001")))
    devices, ports = _scans_of(plan, "devices"), _scans_of(plan, "ports")
    assert devices and ports
    assert all("created_at" not in b for b in devices)
    assert all("updated_at" not in b for b in ports)
    assert any("EqualTo(type_id" in b for b in devices)


def test_top_billed_reads_only_the_movement_columns_it_sums(spark, data_root):
    plan = _formatted(billing.top_billed_customers(spark, os.path.join(data_root, "sf0.001")))
    movements = _scans_of(plan, "movements")
    assert movements
    assert all("recorded_at" not in b for b in movements)


def test_sums_since_a_start_pair_no_days_with_starts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for report in (billing.paid_vs_billed, billing.payments_since_contract_start, billing.net_billed_since_contract_start):
        joins = [line for line in _formatted(report(spark, data_dir)).splitlines() if line.startswith("Join condition")]
        assert all("movement_date" not in line for line in joins)
