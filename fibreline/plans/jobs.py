"""The monthly jobs: works sync, port ledger, occupancy registry, contract history and rates.

Each job reads the current targets from a ``TableStore``, composes its merges
as DataFrame transforms and returns the new versions; a run function
publishes the targets of a run in one commit. Where a step reads the table
of the step before twice (its keys and its rows), that table is stored
first, so the plan does not double per step and a lost executor recomputes
one step; a target is otherwise materialised once, by its publish.
``sources`` is any object whose attributes are the raw extract DataFrames
(``Extracts`` reads them from a landing folder).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fibreline import config
from fibreline.functions import brand_of_seal, code_value
from fibreline.operators import billing, fx, merge, network, wholesale, works
from fibreline.session import scratch_path, stored
from fibreline.sources.extracts import Extracts
from fibreline.sources.store import TableStore, with_schema

StepHook = Callable[[str], None]


def _noop(step: str) -> None:
    return None


def _has_rows(df: DataFrame) -> bool:
    return not df.limit(1).isEmpty()


def sync_finished_works(store: TableStore, sources, on_step: StepHook = _noop) -> dict[str, DataFrame]:
    """New versions of ``cards`` and ``card_description``; empty when no work is finished.

    Works that are new get a card (existing cards win). Every finished work,
    known or new, gets its current description, nulls overwriting.
    """
    finished = works.finished_works(sources.tasks)
    on_step("finished_works")
    if not _has_rows(finished):
        return {}
    new = works.new_works(finished, store.read("card_description"))
    cards = merge.insert_missing(store.read("cards"), works.card_rows(new), ["card_id"], order=["card_id"])
    descriptions = merge.upsert(
        store.read("card_description"), works.describe_tasks(finished, sources.task_properties), ["card_id"]
    )
    # Descriptions feed the ledger and the registry, so they are materialised once;
    # cards are only published.
    out = {"cards": cards, "card_description": stored(descriptions)}
    on_step("sync_finished_works")
    return out


def _box_lists_of(descriptions: DataFrame) -> DataFrame:
    return descriptions.select("card_id", "naps").filter(F.col("naps").isNotNull())


def box_occupancy(sources) -> DataFrame:
    """nap, bocas, ocupacion of every access-box label, counted once for all steps of a works run."""
    return stored(network.label_refresh(sources.devices, sources.ports))


def build_port_ledger(
    store: TableStore, sources, descriptions: DataFrame, on_step: StepHook = _noop, occupancy: DataFrame | None = None
) -> DataFrame:
    """New version of ``naps_obras``: every port of the boxes listed by described works.

    ``occupancy`` is the result of ``box_occupancy`` if the run has it already.
    """
    occupancy = box_occupancy(sources) if occupancy is None else occupancy
    box_lists = _box_lists_of(descriptions)
    labels = works.nap_labels(box_lists, id_col="card_id")

    inventory = network.inventory_rows(sources.devices, sources.ports, labels, occupancy)
    ledger = merge.upsert_columns(
        store.read("naps_obras"), inventory, ["id"], ["nap", "ocupacion", "precinto", "codigo_cliente"]
    )
    # Each step below reads the ledger twice (its keys and its rows), so the
    # steps are separated by stored tables instead of letting the plan double.
    ledger = stored(ledger)
    unassigned = ledger.filter(F.col("card_id").isNull()).select("nap").distinct()
    on_step("load_ports")

    port_ids = network.numeric_port_ids(ledger)
    operators = wholesale.port_operators(sources.registrations, port_ids).select(
        F.col("port_id").cast("string").alias("id"), "empresa", "fecha_alta", "fecha_baja"
    )
    ledger = stored(merge.update_by_key(ledger, operators, ["id"], ["empresa", "fecha_alta", "fecha_baja"]))
    on_step("apply_operators")

    activations = wholesale.activation_dates(sources.customers, sources.customer_log)
    ledger = wholesale.fill_activation_dates(ledger, activations)
    on_step("fill_activation_dates")

    owners = (
        works.card_nap_pairs(box_lists, id_col="card_id")
        .join(unassigned, "nap", "left_semi")
        .groupBy("nap")
        .agg(F.min(F.col("card_id").cast("bigint")).cast("string").alias("card_id"))
    )
    ledger = merge.update_by_key(ledger, owners, ["nap"], ["card_id"])
    on_step("assign_cards")

    refresh = occupancy.join(labels.select("nap").distinct(), "nap", "left_semi")
    ledger = merge.update_by_key(ledger, refresh, ["nap"], ["bocas", "ocupacion"])
    on_step("refresh_port_occupancy")
    return ledger


def build_occupancy_registry(
    store: TableStore, sources, descriptions: DataFrame, on_step: StepHook = _noop, occupancy: DataFrame | None = None
) -> DataFrame:
    """New version of ``nap_ocupacion_obras``: one row per listed label, refreshed from inventory."""
    rows = works.nap_registry_rows(_box_lists_of(descriptions), id_col="card_id").select(
        "card_id", "nap", F.lit(None).cast("bigint").alias("ocupacion"), F.lit(None).cast("int").alias("bocas")
    ).filter(F.col("nap") != F.lit(""))
    registry = merge.insert_missing(store.read("nap_ocupacion_obras"), rows, ["nap"], order=["card_id"])
    occupancy = network.label_refresh(sources.devices, sources.ports) if occupancy is None else occupancy
    refresh = occupancy.filter(F.col("nap") != F.lit(""))
    registry = merge.update_by_key(registry, refresh, ["nap"], ["ocupacion", "bocas"])
    on_step("refresh_registry_occupancy")
    return registry


class DatedRows(NamedTuple):
    """All rows that a dated table now has for some dates; its other dates stay as they are."""

    rows: DataFrame
    dates: list[dt.date]

    def over(self, table: DataFrame) -> DataFrame:
        """``table`` with the rows of these dates replaced."""
        return table.filter(~F.col("fecha").isin(self.dates)).unionByName(self.rows) if self.dates else table


def contract_history_changes(
    store: TableStore,
    sources,
    ledger: DataFrame,
    history: DataFrame,
    brand: str,
    run_date,
    on_step: StepHook = _noop,
    daily: DataFrame | None = None,
) -> DatedRows:
    """What one brand's run changes in ``evolucion_obras``, by date.

    Appends the brand's dated snapshot unless that (brand, run date) was
    already published, flags technology changes on every dated row of each
    affected customer, and overwrites amounts since start on the run date's
    rows. Earlier dates come along only if a flag changes on them. Start dates pair
    the ledger's activation dates with this run's snapshot rows, so a brand's amounts do not
    depend on which brand ran first or on a repeated run. Without codes for the brand nothing
    changes.
    """
    codes = (
        ledger.filter(
            F.col("codigo_cliente").isNotNull()
            & F.col("precinto").isNotNull()
            & (brand_of_seal("precinto") == F.lit(brand))
        )
        .select("codigo_cliente")
        .distinct()
    )
    codes = stored(codes)
    if not _has_rows(codes):
        return DatedRows(history.limit(0), [])
    snapshot = stored(
        billing.contract_snapshot(codes, sources.customers, sources.contracts, sources.contract_details, brand, run_date)
    )
    values = codes.select(code_value("codigo_cliente").alias("customer_code")).distinct()
    changes = (
        billing.latest_tech_change(sources.tickets)
        .filter(F.col("system") == F.lit(brand))
        .join(values.select(F.col("customer_code").cast("string").alias("codigo_cliente")), "codigo_cliente", "left_semi")
    )
    changes = stored(changes)
    today = F.col("fecha") == F.lit(run_date).cast("date")
    flags = ["cambio_tecnologia", "fecha_cambio_tec"]
    new = changes.select("codigo_cliente", F.struct(*flags).alias("new"))
    stale = history.filter(~today).join(new, "codigo_cliente").filter(~F.struct(*flags).eqNullSafe(F.col("new")))
    # One date for each month at most.
    dates = [r["fecha"] for r in stale.select("fecha").distinct().collect()] + [dt.date.fromisoformat(str(run_date))]
    rows = history.filter(F.col("fecha").isin(dates))
    if not store.published("contract_history", brand, run_date):
        rows = rows.unionByName(snapshot)
    on_step(f"append_snapshot_{brand}")
    rows = merge.update_by_key(rows, changes, ["codigo_cliente"], flags)
    on_step(f"apply_tech_changes_{brand}")

    starts = billing.billing_start_dates(ledger.select("codigo_cliente", "fecha_alta"), snapshot)
    daily = billing.daily_totals(sources.movements) if daily is None else daily
    amounts = billing.paid_vs_billed(starts, sources.customers, daily, brand)
    latest = merge.last_by_key(amounts, ["codigo_cliente"], ["fecha_inicio"]).select(
        "codigo_cliente",
        F.col("monto_abonado").cast("decimal(18,2)").alias("monto_abonado"),
        F.col("monto_facturado").cast("decimal(18,2)").alias("monto_facturado"),
    )
    dated = merge.update_by_key(rows.filter(today), latest, ["codigo_cliente"], ["monto_abonado", "monto_facturado"])
    on_step(f"apply_amounts_{brand}")
    return DatedRows(rows.filter(~today).unionByName(dated), dates)


def append_snapshot_once(store: TableStore, snapshot: DataFrame, brand: str, run_date) -> bool:
    """Append a dated snapshot to the published history unless this (brand, run date) is already there.

    Returns True when it appended. Only the run date's folder is written.
    """
    if store.published("contract_history", brand, run_date):
        return False
    dated = merge.append_snapshot(store.read("evolucion_obras", [run_date]), snapshot.drop("fecha"), run_date)
    store.publish({"evolucion_obras": dated}, job="contract_history", brand=brand, run_date=run_date, dates=[run_date])
    return True


def load_fx_rates(store: TableStore, sources, run_date=None) -> dict[str, DataFrame]:
    """New versions of ``dolar_oficial``, the quotes behind it, and its quarantine of invalid payloads.

    The quotes keep when each rate was fetched, so a quote that lands late
    never replaces one that was fetched after it.
    """
    parsed = fx.parse_quotes(sources.fx_quotes)
    landed = parsed.filter("valid").select("fecha", "fetched_at", "payload", "compra", "venta")
    if run_date is not None:
        landed = landed.filter(F.col("fecha") == F.date_sub(F.lit(run_date).cast("date"), 1))
    quotes = stored(fx.latest_quotes(store.read("dolar_oficial_quotes").unionByName(landed)))
    table = merge.upsert(store.read("dolar_oficial"), quotes.select("fecha", "compra", "venta"), ["fecha"])
    bad = parsed.filter(~F.col("valid")).select("fetched_at", "payload")
    quarantine = store.read("dolar_oficial_quarantine").unionByName(bad).distinct()
    return {"dolar_oficial": table, "dolar_oficial_quotes": quotes, "dolar_oficial_quarantine": quarantine}


def run_monthly_works(
    store: TableStore, sources, dry_run: bool = False, on_step: StepHook = _noop, run_date=None
) -> dict[str, DataFrame]:
    """Sync works, then the port ledger, then the registry; publish the run's targets together.

    A month without a finished work leaves cards and descriptions alone and
    still refreshes the ledger and the registry of the works described so far.

    With ``dry_run`` the same tables are computed and returned, and nothing is
    written. With a ``run_date`` the run is recorded, and a run date already
    published is not run again.
    """
    if run_date is not None and store.published("monthly_works", None, run_date):
        return {name: store.read(name) for name in ("cards", "card_description", "naps_obras", "nap_ocupacion_obras")}
    synced = sync_finished_works(store, sources, on_step)
    descriptions = synced["card_description"] if synced else store.read("card_description")
    occupancy = box_occupancy(sources)
    ledger = build_port_ledger(store, sources, descriptions, on_step, occupancy)
    registry = build_occupancy_registry(store, sources, descriptions, on_step, occupancy)
    targets = {**synced, "naps_obras": ledger, "nap_ocupacion_obras": registry}
    if not dry_run:
        store.publish(targets, job="monthly_works", run_date=run_date)
        on_step("publish_works")
    return targets


def billed_since_starts(sources, ledger: DataFrame) -> DataFrame:
    """Totals of the movements between the dates from which a run can sum them, once for all brands of the run."""
    starts = billing.possible_starts(ledger, sources.customers, sources.contracts)
    return stored(billing.totals_between_starts(sources.movements, starts))


def run_monthly_billing(store: TableStore, sources, run_date, brands=config.BRANDS, on_step: StepHook = _noop) -> DataFrame:
    """Contract history for each brand in order over the current port ledger, published per brand.

    A (brand, run date) already published is a finished step and is skipped,
    so repeating a run changes nothing and a run stopped between brands
    resumes with the next one. Dates that a brand leaves alone are not written again.
    """
    pending = [b for b in brands if not store.published("contract_history", b, run_date)]
    if pending:
        ledger = store.read("naps_obras")
        # Movements are the largest extract: remove copies and add them up once for all brands of the run.
        daily = billed_since_starts(sources, ledger)
    for brand in pending:
        history = store.read("evolucion_obras")
        rows, dates = contract_history_changes(store, sources, ledger, history, brand, run_date, on_step, daily)
        store.publish({"evolucion_obras": rows}, job="contract_history", brand=brand, run_date=run_date, dates=dates)
        on_step(f"publish_history_{brand}")
    return store.read("evolucion_obras")


def planned_billing(store: TableStore, sources, run_date, ledger: DataFrame, brands=config.BRANDS) -> DatedRows:
    """What ``run_monthly_billing`` would change over the port ledger of a dry works run; nothing is written."""
    history, dates = store.read("evolucion_obras"), set()
    pending = [b for b in brands if not store.published("contract_history", b, run_date)]
    daily = billed_since_starts(sources, ledger) if pending else None
    for brand in pending:
        changes = contract_history_changes(store, sources, ledger, history, brand, run_date, daily=daily)
        history, dates = changes.over(history), dates | set(changes.dates)
    return DatedRows(history.filter(F.col("fecha").isin(list(dates))), sorted(dates))


def close_billing(store: TableStore, sources, run_date=None) -> DataFrame:
    """Publish every monthly close up to ``run_date`` that is still missing, and return all closes.

    Without a ``run_date`` every close is made that the movements reach. A published close is never
    written again: movements that land later are booked by later closes.
    """
    closes = stored(billing.monthly_closes(sources.movements, sources.customers))
    due = closes if run_date is None else closes.filter(F.col("run_date") <= F.lit(run_date).cast("date"))
    done = store.folders("cierres_facturacion")
    # One date for each month.
    dates = [r["run_date"] for r in due.select("run_date").distinct().collect() if str(r["run_date"]) not in done]
    if dates:
        store.publish({"cierres_facturacion": closes.filter(F.col("run_date").isin(dates))}, job="billing_close", run_date=run_date, dates=dates)
    return store.read("cierres_facturacion")


def run_monthly(store: TableStore, sources, run_date, on_step: StepHook = _noop) -> DataFrame:
    """The whole monthly run for one run date: works, then the history of each brand.

    Every published step is recorded with the run date, so after a stop at
    any step the same call finishes the run, and its targets equal those of
    one uninterrupted run.
    """
    run_monthly_works(store, sources, on_step=on_step, run_date=run_date)
    return run_monthly_billing(store, sources, run_date, on_step=on_step)


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    """An empty store in a new folder below the session's checkpoint folder."""
    return TableStore(spark, scratch_path(spark, purpose))


def ledger_changes(store: TableStore) -> DataFrame:
    """One row per published ledger version: ports inserted, updated and unchanged since the version before.

    Versions are compared as published. The rows of a port come together once for all versions, and
    each is compared with those of the version before.
    """
    versions = store.read_versions("naps_obras")
    commits = Window.orderBy("seq")
    order = versions.select("seq", "run_date").distinct().select("seq", "run_date", F.row_number().over(commits).alias("version"))
    values = [c for c in versions.columns if c not in ("seq", "run_date", "id")]
    # A row per version is sent to the ports, and the dates come back at the end.
    numbered = versions.join(F.broadcast(order.select("seq", "version")), "seq").select("version", "id", *values)
    before = Window.partitionBy("id").orderBy("version").rangeBetween(-1, -1)
    # Rows without an id equal no other, so they need not come together.
    both = (
        numbered.filter("id is not null")
        .withColumn("before", F.collect_list(F.struct(*values)).over(before))
        .unionByName(numbered.filter("id is null"), allowMissingColumns=True)
        .select("version", *values, F.explode_outer("before").alias("old"))
    )
    known = F.col("old").isNotNull()
    changed = lambda *names: reduce(
        Column.__or__, [~F.col(name).eqNullSafe(F.col(f"old.{name}")) for name in names]
    )
    ports = lambda condition: F.count(F.when(condition, 1))
    anything = changed(*values)
    counts = both.groupBy("version").agg(
        ports(~known).alias("inserted"),
        ports(known & anything).alias("updated"),
        ports(known & ~anything).alias("unchanged"),
        ports(known & changed("codigo_cliente")).alias("customer_changed"),
        ports(known & changed("empresa")).alias("operator_changed"),
        ports(known & changed("fecha_alta")).alias("activation_changed"),
        ports(known & changed("ocupacion", "bocas")).alias("occupancy_changed"),
    )
    return order.join(counts, "version").drop("seq", "version")


def sources_of(spark: SparkSession, data_dir: str) -> Extracts:
    return Extracts(spark, data_dir)


def target(df: DataFrame, name: str) -> DataFrame:
    return with_schema(df, name)
