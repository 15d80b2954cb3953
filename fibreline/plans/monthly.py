"""Entry points of the monthly jobs, each run from empty state in a fresh store.

A team runs ``run_monthly_works`` and ``run_monthly_billing`` from
``fibreline.plans.jobs`` against its own long-lived store; the functions here
run them once into a new store below the session's checkpoint folder and
return the target a report reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline import config
from fibreline.operators import billing, fx, merge
from fibreline.plans import jobs
from fibreline.plans.fx import RATES_CTE, rate_series
from fibreline.plans.sql_parts import BOX_LISTS_CTE, MOVEMENTS_CTE, OCCUPANCY_CTE
from fibreline.sources.extracts import Extracts
from fibreline.sources.schemas import TARGET_SCHEMAS, column_names


def sync_finished_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_description after one works sync from empty state."""
    store = jobs.new_store(spark, "sync-works")
    targets = jobs.sync_finished_works(store, Extracts(spark, data_dir))
    store.publish(targets, job="sync_finished_works")
    return store.read("card_description")


def registered_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct work ids with a description after a works sync: the set new works are judged against."""
    return sync_finished_works(spark, data_dir).select("card_id").distinct()


def _ledger_store(spark: SparkSession, data_dir: str):
    store = jobs.new_store(spark, "port-ledger")
    sources = Extracts(spark, data_dir)
    synced = jobs.sync_finished_works(store, sources)
    if synced:
        ledger = jobs.build_port_ledger(store, sources, synced["card_description"])
        store.publish({**synced, "naps_obras": ledger}, job="port_ledger")
    return store


def build_port_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """naps_obras after a works sync and one ledger run from empty state."""
    return _ledger_store(spark, data_dir).read("naps_obras")


def work_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each finished work's budget against what its ports' customers have paid since, in dollars."""
    x = Extracts(spark, data_dir)
    store = _ledger_store(spark, data_dir)
    budgets = store.read("card_description").select(
        "card_id", F.col("valor_presupuesto").try_cast("decimal(18,2)").alias("budget_usd")
    ).filter("budget_usd is not null")
    days = x.movements.select(F.col("movement_date").alias("day")).distinct()
    rates = fx.rates_in_force(rate_series(spark, data_dir), days)
    return billing.work_payback(budgets, store.read("naps_obras"), x.customers, x.movements, rates)


def build_occupancy_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """nap_ocupacion_obras after a works sync and one registry run from empty state.

    The registry reads only the work descriptions and the inventory, so the
    port ledger is not built for it.
    """
    store = jobs.new_store(spark, "registry")
    sources = Extracts(spark, data_dir)
    synced = jobs.sync_finished_works(store, sources)
    if not synced:
        return store.read("nap_ocupacion_obras")
    registry = jobs.build_occupancy_registry(store, sources, synced["card_description"])
    store.publish({**synced, "nap_ocupacion_obras": registry}, job="occupancy_registry")
    return store.read("nap_ocupacion_obras")


def monthly_works_run(spark: SparkSession, data_dir: str, dry_run: bool = False) -> DataFrame:
    """The monthly works entry point; returns the port ledger the run published (or would publish)."""
    store = jobs.new_store(spark, "works-run")
    targets = jobs.run_monthly_works(store, Extracts(spark, data_dir), dry_run=dry_run)
    if dry_run:
        return jobs.target(targets["naps_obras"], "naps_obras") if targets else store.read("naps_obras")
    return store.read("naps_obras")


def build_contract_history(
    spark: SparkSession, data_dir: str, brand: str = config.BRAND_W, run_date=config.PERIOD_END
) -> DataFrame:
    """evolucion_obras after a works run and one brand's history run, from empty state."""
    store = jobs.new_store(spark, "history")
    sources = Extracts(spark, data_dir)
    jobs.run_monthly_works(store, sources)
    return jobs.run_monthly_billing(store, sources, run_date, brands=(brand,))


def monthly_billing_run(spark: SparkSession, data_dir: str, run_date=config.PERIOD_END) -> DataFrame:
    """The monthly billing entry point: brand W, then brand B, over the shared port ledger."""
    store = jobs.new_store(spark, "billing-run")
    sources = Extracts(spark, data_dir)
    jobs.run_monthly_works(store, sources)
    return jobs.run_monthly_billing(store, sources, run_date)


def monthly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing as closed on the 28th of each month, movements that landed later booked as corrections."""
    return jobs.close_billing(jobs.new_store(spark, "closes"), Extracts(spark, data_dir))


MONTHLY_CLOSE_SQL = f"""WITH m AS (
  SELECT DISTINCT movement_id, customer_id, kind, movement_date AS day, greatest(movement_date, CAST(recorded_at AS DATE)) AS known,
         CASE WHEN kind = 'bill' AND coalesce(bill_type_id IN {config.CREDIT_NOTE_TYPES}, false) THEN -amount ELSE amount END AS amount
  FROM movements
)
SELECT CAST(date_trunc('month', known + CASE WHEN day(known) > 28 THEN INTERVAL 4 DAY ELSE INTERVAL 0 DAY END) AS DATE) + 27 AS run_date,
       CAST(date_trunc('month', m.day + CASE WHEN day(m.day) > 28 THEN INTERVAL 4 DAY ELSE INTERVAL 0 DAY END) AS DATE) + 27 AS period,
       c.system, count(*) FILTER (kind = 'bill') AS bills,
       CAST(coalesce(sum(amount) FILTER (kind = 'bill'), 0) AS DECIMAL(38,2)) AS net_billed,
       count(*) FILTER (kind = 'payment') AS payments,
       CAST(coalesce(sum(amount) FILTER (kind = 'payment'), 0) AS DECIMAL(38,2)) AS paid
FROM m LEFT JOIN customers c ON c.customer_id = m.customer_id
GROUP BY 1, 2, 3"""


def load_fx_rates(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """dolar_oficial after loading every landed payload (or only the day before ``run_date``)."""
    store = jobs.new_store(spark, "fx")
    targets = jobs.load_fx_rates(store, Extracts(spark, data_dir), run_date)
    store.publish(targets, job="load_fx_rates", run_date=run_date)
    return store.read("dolar_oficial")


_KEYS = {
    "cards": ["card_id"],
    "card_description": ["card_id"],
    "naps_obras": ["id"],
    "nap_ocupacion_obras": ["nap"],
}


def preview_changes_of(store, targets: dict[str, DataFrame], dates=None) -> DataFrame:
    """One row per insert, update or delete the given new target versions would make against ``store``.

    With ``dates``, a dated target holds these dates only, and no other is read.
    """
    parts = []
    for name, after in targets.items():
        before = store.read(name, dates)
        after = jobs.target(after, name)
        if name in _KEYS:
            keys = _KEYS[name]
            changes = merge.preview_changes(before, after, keys).select(
                F.lit(name).alias("target"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key"),
                "action",
                "changed_columns",
            )
        else:
            cols = column_names(TARGET_SCHEMAS[name])
            changes = merge.preview_keyless(before, after).select(
                F.lit(name).alias("target"),
                F.to_json(F.struct(*cols)).alias("key"),
                "action",
                F.array(*[F.lit(c) for c in cols]).alias("changed_columns"),
            )
        parts.append(changes)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_monthly_changes(spark: SparkSession, data_dir: str, run_date=config.PERIOD_END) -> DataFrame:
    """Dry run of the whole monthly run: every target change it would make, nothing written."""
    store = jobs.new_store(spark, "preview")
    sources = Extracts(spark, data_dir)
    targets = jobs.run_monthly_works(store, sources, dry_run=True)
    return preview_monthly_run(store, sources, run_date, targets)


def preview_monthly_run(store, sources, run_date, targets: dict[str, DataFrame]) -> DataFrame:
    """Changes of a works run's ``targets`` and of the billing run that would follow."""
    history = jobs.planned_billing(store, sources, run_date, jobs.target(targets["naps_obras"], "naps_obras"))
    return preview_changes_of(store, {**targets, "evolucion_obras": history.rows}, history.dates)


def _ledger_ctes() -> str:
    return f"""{BOX_LISTS_CTE}, {OCCUPANCY_CTE},
cap AS (SELECT label AS nap, max(capacity) AS bocas FROM devices WHERE type_id = 3 GROUP BY label),
inv AS (
  SELECT CAST(p.port_id AS VARCHAR) AS id, d.label AS nap, p.seal AS precinto,
         CASE WHEN regexp_full_match(p.customer_code, '[0-9]+') THEN p.customer_code END AS codigo_cliente
  FROM devices d JOIN ports p ON p.device_id = d.device_id
  WHERE d.type_id = 3 AND d.label IN (SELECT nap FROM labels)
),
reg_pick AS (
  SELECT connector_id, company, date_from, date_cancel FROM (
    SELECT *, row_number() OVER (PARTITION BY connector_id
        ORDER BY date_from DESC NULLS LAST, date_cancel DESC NULLS LAST, company DESC NULLS LAST) AS rn
    FROM registrations WHERE state = 'INSTALADA' AND connector_id IS NOT NULL) WHERE rn = 1
),
led0 AS (
  SELECT inv.*, r.company AS empresa, r.date_from AS fecha_alta, r.date_cancel AS fecha_baja
  FROM inv LEFT JOIN reg_pick r ON CAST(r.connector_id AS VARCHAR) = inv.id
),
acts AS (
  SELECT c.system, c.code, CAST(max(l.logged_at) AS DATE) AS d
  FROM customer_log l JOIN customers c ON c.customer_id = l.customer_id
  WHERE lower(l.action) LIKE '%nodo%' AND lower(l.new_value) LIKE '%ftth%' GROUP BY c.system, c.code
),
led_fw AS (
  SELECT code AS v, d FROM acts WHERE system = 'W' AND code IN (
    SELECT TRY_CAST(codigo_cliente AS BIGINT) FROM led0
    WHERE fecha_alta IS NULL AND precinto IS NOT NULL AND upper(precinto) NOT LIKE '%BWA%')
),
led1 AS (
  SELECT led0.* REPLACE (CASE WHEN f.v IS NOT NULL THEN f.d ELSE led0.fecha_alta END AS fecha_alta)
  FROM led0 LEFT JOIN led_fw f ON CAST(f.v AS VARCHAR) = led0.codigo_cliente
),
led_fb AS (
  SELECT code AS v, d FROM acts WHERE system = 'B' AND code IN (
    SELECT TRY_CAST(codigo_cliente AS BIGINT) FROM led1
    WHERE fecha_alta IS NULL AND precinto IS NOT NULL AND upper(precinto) LIKE '%BWA%')
),
led2 AS (
  SELECT led1.* REPLACE (CASE WHEN f.v IS NOT NULL THEN f.d ELSE led1.fecha_alta END AS fecha_alta)
  FROM led1 LEFT JOIN led_fb f ON CAST(f.v AS VARCHAR) = led1.codigo_cliente
),
owner AS (SELECT nap, CAST(min(task_id) AS VARCHAR) AS card_id FROM labels GROUP BY nap),
ledger AS (
  SELECT l.id, l.nap, c.bocas, coalesce(o.ocupacion, 0) AS ocupacion, l.precinto, l.codigo_cliente,
         l.empresa, l.fecha_alta, l.fecha_baja, w.card_id
  FROM led2 l LEFT JOIN cap c ON c.nap = l.nap LEFT JOIN label_occ o ON o.nap = l.nap
  LEFT JOIN owner w ON w.nap = l.nap
)"""


BUILD_PORT_LEDGER_SQL = f"WITH {_ledger_ctes()} SELECT * FROM ledger"

MONTHLY_WORKS_RUN_SQL = BUILD_PORT_LEDGER_SQL

WORK_PAYBACK_SQL = f"""WITH {_ledger_ctes()}, {RATES_CTE},
budget AS (
  SELECT CAST(p.task_id AS VARCHAR) AS card_id, CAST(max(CAST(p.value_number AS VARCHAR)) AS DECIMAL(18,2)) AS budget_usd
  FROM task_properties p JOIN finished f ON f.task_id = p.task_id
  WHERE p.label = 'Cotización OBRA USD:' AND p.type <> 'separator' AND p.value_number IS NOT NULL
  GROUP BY p.task_id
),
paid AS (
  SELECT m.movement_id, m.movement_date, c.system, c.code, CAST(m.amount AS DOUBLE) / CAST(q.venta AS DOUBLE) AS usd
  FROM (SELECT DISTINCT movement_id, customer_id, amount, movement_date FROM movements WHERE kind = 'payment') m
  JOIN customers c ON c.customer_id = m.customer_id
  ASOF JOIN (SELECT fecha, venta FROM rates WHERE venta IS NOT NULL) q ON m.movement_date >= q.fecha
),
shares AS (
  SELECT p.movement_date, l.card_id, p.usd / count(*) OVER (PARTITION BY p.movement_id) AS usd
  FROM paid p JOIN ledger l ON TRY_CAST(l.codigo_cliente AS BIGINT) = p.code
       AND CASE WHEN upper(l.precinto) LIKE '%BWA%' THEN 'B' WHEN l.precinto IS NOT NULL THEN 'W' END = p.system
       AND p.movement_date >= l.fecha_alta AND (l.fecha_baja IS NULL OR p.movement_date < l.fecha_baja)
),
series AS (
  SELECT card_id, movement_date, sum(sum(usd)) OVER (PARTITION BY card_id ORDER BY movement_date) AS so_far
  FROM shares GROUP BY card_id, movement_date
)
SELECT b.card_id, b.budget_usd, (SELECT count(*) FROM ledger l WHERE l.card_id = b.card_id) AS ports,
       coalesce((SELECT sum(usd) FROM shares s WHERE s.card_id = b.card_id), 0) AS collected_usd,
       (SELECT min(movement_date) FROM series s WHERE s.card_id = b.card_id AND s.so_far >= b.budget_usd) AS payback_date
FROM budget b"""


def _registry_sql() -> str:
    return f"""WITH {BOX_LISTS_CTE}, {OCCUPANCY_CTE},
cap AS (SELECT label AS nap, max(capacity) AS bocas FROM devices WHERE type_id = 3 GROUP BY label),
reg AS (SELECT replace(nap, '.', '') AS nap, CAST(min(task_id) AS VARCHAR) AS card_id FROM labels
        WHERE replace(nap, '.', '') <> '' GROUP BY 1)
SELECT r.card_id, r.nap, CASE WHEN c.nap IS NOT NULL THEN coalesce(o.ocupacion, 0) END AS ocupacion, c.bocas
FROM reg r LEFT JOIN cap c ON c.nap = r.nap LEFT JOIN label_occ o ON o.nap = r.nap"""


BUILD_OCCUPANCY_REGISTRY_SQL = _registry_sql()


def contract_history_sql(brand: str, run_date) -> str:
    """SQL statement of one brand's contract history run from empty state."""
    return f"""WITH {_ledger_ctes()}, {MOVEMENTS_CTE},
codes AS (
  SELECT DISTINCT codigo_cliente FROM ledger
  WHERE codigo_cliente IS NOT NULL AND precinto IS NOT NULL
    AND (CASE WHEN upper(precinto) LIKE '%BWA%' THEN 'B' ELSE 'W' END) = '{brand}'
),
cv AS (SELECT DISTINCT TRY_CAST(codigo_cliente AS BIGINT) AS code FROM codes),
ends AS (
  SELECT k.contract_id, k.customer_id, k.from_date, k.status AS cont_estado,
         CASE WHEN coalesce(lower(k.status) LIKE '%low%', false) THEN dd.line_end ELSE k.to_date END AS fin_contrato
  FROM contracts k
  LEFT JOIN (SELECT contract_id, max(to_date) AS line_end FROM contract_details GROUP BY contract_id) dd
         ON dd.contract_id = k.contract_id
),
cats AS (
  SELECT DISTINCT customer_id, cat AS cus_categoria
  FROM (SELECT customer_id, unnest(categories) AS cat FROM customers) WHERE cat IS NOT NULL
),
cu AS (SELECT * FROM customers WHERE system = '{brand}' AND code IN (SELECT code FROM cv)),
snap AS (
  SELECT DATE '{run_date}' AS fecha, CAST(cu.code AS VARCHAR) AS codigo_cliente, e.from_date AS inicio_contrato,
         cu.total_payed AS monto_abonado, cu.total_credit AS monto_facturado, e.cont_estado, e.fin_contrato,
         k.cus_categoria
  FROM cu LEFT JOIN ends e ON e.customer_id = cu.customer_id LEFT JOIN cats k ON k.customer_id = cu.customer_id
),
tech AS (
  SELECT CAST(customer_code AS VARCHAR) AS codigo_cliente,
         CASE WHEN count(closed_at) = count(*) THEN max(closed_at) END AS fecha_cambio_tec
  FROM tickets
  WHERE category_id = 137 AND state = 'cerrado (resuelto)' AND system = '{brand}'
    AND customer_code IN (SELECT code FROM cv)
  GROUP BY customer_code
),
starts AS (
  SELECT DISTINCT TRY_CAST(l.codigo_cliente AS BIGINT) AS code,
         greatest(l.fecha_alta, s.inicio_contrato) AS fecha_inicio
  FROM ledger l LEFT JOIN snap s ON s.codigo_cliente = l.codigo_cliente
  WHERE l.codigo_cliente IS NOT NULL AND l.codigo_cliente <> ''
),
amounts AS (
  SELECT CAST(st.code AS VARCHAR) AS codigo_cliente, st.fecha_inicio,
         sum(CASE WHEN m.kind = 'payment' THEN m.amount END) AS paid,
         sum(CASE WHEN m.kind = 'bill' THEN m.s_amount END) AS billed
  FROM starts st
  JOIN customers c ON c.system = '{brand}' AND c.code = st.code
  JOIN signed m ON m.customer_id = c.customer_id AND m.movement_date >= st.fecha_inicio
  WHERE st.fecha_inicio IS NOT NULL
  GROUP BY st.code, st.fecha_inicio
  HAVING count(CASE WHEN m.kind = 'payment' THEN 1 END) > 0 AND count(CASE WHEN m.kind = 'bill' THEN 1 END) > 0
),
latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY codigo_cliente ORDER BY fecha_inicio DESC) AS rn FROM amounts) WHERE rn = 1)
SELECT s.fecha, s.codigo_cliente, s.inicio_contrato,
       CAST(CASE WHEN a.codigo_cliente IS NOT NULL THEN a.paid ELSE s.monto_abonado END AS DECIMAL(18,2)) AS monto_abonado,
       CAST(CASE WHEN a.codigo_cliente IS NOT NULL THEN a.billed ELSE s.monto_facturado END AS DECIMAL(18,2)) AS monto_facturado,
       s.cont_estado, s.fin_contrato, s.cus_categoria,
       CASE WHEN t.codigo_cliente IS NOT NULL THEN true END AS cambio_tecnologia,
       t.fecha_cambio_tec
FROM snap s
LEFT JOIN tech t ON t.codigo_cliente = s.codigo_cliente
LEFT JOIN latest a ON a.codigo_cliente = s.codigo_cliente"""


BUILD_CONTRACT_HISTORY_SQL = contract_history_sql(config.BRAND_W, config.PERIOD_END)


PENDING_ACTIVATIONS_SQL = f"""WITH {_ledger_ctes()}
SELECT id, codigo_cliente, CASE WHEN upper(precinto) LIKE '%BWA%' THEN 'B' ELSE 'W' END AS brand
FROM led0 WHERE fecha_alta IS NULL AND codigo_cliente IS NOT NULL AND precinto IS NOT NULL"""


def _brand_ctes(brand: str, run_date, p: str) -> str:
    """Per-brand CTEs (prefixed ``p``): snapshot rows, technology changes and latest amounts."""
    return f"""{p}codes AS (
  SELECT DISTINCT codigo_cliente FROM ledger
  WHERE codigo_cliente IS NOT NULL AND precinto IS NOT NULL
    AND (CASE WHEN upper(precinto) LIKE '%BWA%' THEN 'B' ELSE 'W' END) = '{brand}'
),
{p}cv AS (SELECT DISTINCT TRY_CAST(codigo_cliente AS BIGINT) AS code FROM {p}codes),
{p}cu AS (SELECT * FROM customers WHERE system = '{brand}' AND code IN (SELECT code FROM {p}cv)),
{p}snap AS (
  SELECT DATE '{run_date}' AS fecha, CAST(cu.code AS VARCHAR) AS codigo_cliente, e.from_date AS inicio_contrato,
         cu.total_payed AS monto_abonado, cu.total_credit AS monto_facturado, e.cont_estado, e.fin_contrato,
         k.cus_categoria
  FROM {p}cu cu LEFT JOIN ends e ON e.customer_id = cu.customer_id LEFT JOIN cats k ON k.customer_id = cu.customer_id
),
{p}tech AS (
  SELECT CAST(customer_code AS VARCHAR) AS codigo_cliente,
         CASE WHEN count(closed_at) = count(*) THEN max(closed_at) END AS fecha_cambio_tec
  FROM tickets
  WHERE category_id = 137 AND state = 'cerrado (resuelto)' AND system = '{brand}'
    AND customer_code IN (SELECT code FROM {p}cv)
  GROUP BY customer_code
),
{p}starts AS (
  SELECT DISTINCT TRY_CAST(l.codigo_cliente AS BIGINT) AS code, greatest(l.fecha_alta, s.inicio_contrato) AS fecha_inicio
  FROM ledger l LEFT JOIN {p}snap s ON s.codigo_cliente = l.codigo_cliente
  WHERE l.codigo_cliente IS NOT NULL AND l.codigo_cliente <> ''
),
{p}amounts AS (
  SELECT CAST(st.code AS VARCHAR) AS codigo_cliente, st.fecha_inicio,
         sum(CASE WHEN m.kind = 'payment' THEN m.amount END) AS paid,
         sum(CASE WHEN m.kind = 'bill' THEN m.s_amount END) AS billed
  FROM {p}starts st
  JOIN customers c ON c.system = '{brand}' AND c.code = st.code
  JOIN signed m ON m.customer_id = c.customer_id AND m.movement_date >= st.fecha_inicio
  WHERE st.fecha_inicio IS NOT NULL
  GROUP BY st.code, st.fecha_inicio
  HAVING count(CASE WHEN m.kind = 'payment' THEN 1 END) > 0 AND count(CASE WHEN m.kind = 'bill' THEN 1 END) > 0
),
{p}latest AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY codigo_cliente ORDER BY fecha_inicio DESC) AS rn FROM {p}amounts) WHERE rn = 1)"""


def monthly_billing_sql(run_date) -> str:
    """SQL statement of brand W's history run, then brand B's, from empty history.

    W's updates see only W's rows; B's technology flags and amounts then also
    land on W's rows of the same code text.
    """
    shared = f"""{_ledger_ctes()}, {MOVEMENTS_CTE},
ends AS (
  SELECT k.contract_id, k.customer_id, k.from_date, k.status AS cont_estado,
         CASE WHEN coalesce(lower(k.status) LIKE '%low%', false) THEN dd.line_end ELSE k.to_date END AS fin_contrato
  FROM contracts k
  LEFT JOIN (SELECT contract_id, max(to_date) AS line_end FROM contract_details GROUP BY contract_id) dd
         ON dd.contract_id = k.contract_id
),
cats AS (
  SELECT DISTINCT customer_id, cat AS cus_categoria
  FROM (SELECT customer_id, unnest(categories) AS cat FROM customers) WHERE cat IS NOT NULL
)"""
    return f"""WITH {shared}, {_brand_ctes('W', run_date, 'w_')}, {_brand_ctes('B', run_date, 'b_')},
rows AS (
  SELECT s.*, 'W' AS brand FROM w_snap s UNION ALL SELECT s.*, 'B' FROM b_snap s
)
SELECT r.fecha, r.codigo_cliente, r.inicio_contrato,
       CAST(CASE WHEN ba.codigo_cliente IS NOT NULL THEN ba.paid
                 WHEN r.brand = 'W' AND wa.codigo_cliente IS NOT NULL THEN wa.paid
                 ELSE r.monto_abonado END AS DECIMAL(18,2)) AS monto_abonado,
       CAST(CASE WHEN ba.codigo_cliente IS NOT NULL THEN ba.billed
                 WHEN r.brand = 'W' AND wa.codigo_cliente IS NOT NULL THEN wa.billed
                 ELSE r.monto_facturado END AS DECIMAL(18,2)) AS monto_facturado,
       r.cont_estado, r.fin_contrato, r.cus_categoria,
       CASE WHEN bt.codigo_cliente IS NOT NULL OR (r.brand = 'W' AND wt.codigo_cliente IS NOT NULL) THEN true END
         AS cambio_tecnologia,
       CASE WHEN bt.codigo_cliente IS NOT NULL THEN bt.fecha_cambio_tec
            WHEN r.brand = 'W' AND wt.codigo_cliente IS NOT NULL THEN wt.fecha_cambio_tec END AS fecha_cambio_tec
FROM rows r
LEFT JOIN w_tech wt ON wt.codigo_cliente = r.codigo_cliente
LEFT JOIN b_tech bt ON bt.codigo_cliente = r.codigo_cliente
LEFT JOIN w_latest wa ON wa.codigo_cliente = r.codigo_cliente
LEFT JOIN b_latest ba ON ba.codigo_cliente = r.codigo_cliente"""


MONTHLY_BILLING_RUN_SQL = monthly_billing_sql(config.PERIOD_END)
