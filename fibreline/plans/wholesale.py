"""Reports on wholesale registrations and fibre activation dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline import config
from fibreline.functions import brand_of_seal, clean_code
from fibreline.operators import billing, network, wholesale, works
from fibreline.operators.fx import rates_in_force
from fibreline.plans.fx import RATES_CTE, rate_series
from fibreline.sources.extracts import Extracts


def installed_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installed registrations referring to a known port by connector id or item id."""
    x = Extracts(spark, data_dir)
    return wholesale.installed_reservations(x.registrations, x.ports)


INSTALLED_RESERVATIONS_SQL = r"""
SELECT r.registration_id, r.connector_id, r.item_id, r.company, r.date_from, r.date_cancel,
       CASE WHEN c.port_id IS NOT NULL AND i.port_id IS NOT NULL THEN 'both'
            WHEN c.port_id IS NOT NULL THEN 'connector' ELSE 'item' END AS matched_by
FROM registrations r
LEFT JOIN (SELECT DISTINCT port_id FROM ports) c ON c.port_id = r.connector_id
LEFT JOIN (SELECT DISTINCT port_id FROM ports) i ON i.port_id = r.item_id
WHERE r.state = 'INSTALADA' AND (c.port_id IS NOT NULL OR i.port_id IS NOT NULL)"""


def port_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each port's wholesale operator, activation and cancellation dates."""
    x = Extracts(spark, data_dir)
    return wholesale.port_operators(x.registrations, x.ports.select("port_id"))


_CHOSEN_CTE = r"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY connector_id
      ORDER BY date_from DESC NULLS LAST, date_cancel DESC NULLS LAST, company DESC NULLS LAST,
               registration_id DESC) AS rn,
      count(*) OVER (PARTITION BY connector_id) AS n,
      count(DISTINCT company) OVER (PARTITION BY connector_id) AS companies
  FROM registrations WHERE state = 'INSTALADA' AND connector_id IS NOT NULL
)"""

PORT_OPERATORS_SQL = f"""WITH {_CHOSEN_CTE}
SELECT connector_id AS port_id, company AS empresa, date_from AS fecha_alta, date_cancel AS fecha_baja
FROM ranked WHERE rn = 1 AND connector_id IN (SELECT port_id FROM ports)"""


def connector_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connectors with several installed registrations and the one the ledger takes."""
    return wholesale.connector_conflicts(Extracts(spark, data_dir).registrations)


CONNECTOR_CONFLICTS_SQL = f"""WITH {_CHOSEN_CTE}
SELECT connector_id, n AS registrations, companies, registration_id AS chosen_registration_id
FROM ranked WHERE rn = 1 AND n >= 2"""


def activation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each billing code's fibre activation date from the billing log."""
    x = Extracts(spark, data_dir)
    return wholesale.activation_dates(x.customers, x.customer_log)


ACTIVATION_DATES_SQL = r"""
SELECT c.system, c.code, CAST(max(l.logged_at) AS DATE) AS fecha_alta
FROM customer_log l JOIN customers c ON c.customer_id = l.customer_id
WHERE lower(l.action) LIKE '%nodo%' AND lower(l.new_value) LIKE '%ftth%'
GROUP BY c.system, c.code"""


def port_activation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port activation dates, filled from billing logs brand W first, then brand B."""
    x = Extracts(spark, data_dir)
    activations = wholesale.activation_dates(x.customers, x.customer_log)
    return wholesale.port_activation_dates(x.ports, x.registrations, activations)


def pending_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger ports whose activation date is unknown after operator registrations, per brand."""
    x = Extracts(spark, data_dir)
    labels = works.nap_labels(works.work_box_lists(works.finished_works(x.tasks), x.task_properties))
    inventory = network.inventory_rows(x.devices, x.ports, labels)
    operators = wholesale.port_operators(
        x.registrations, inventory.select(F.col("id").cast("bigint").alias("port_id"))
    ).select(F.col("port_id").cast("string").alias("id"), "fecha_alta")
    return (
        inventory.join(operators, "id", "left")
        .filter(
            F.col("fecha_alta").isNull() & F.col("codigo_cliente").isNotNull() & F.col("precinto").isNotNull()
        )
        .select("id", "codigo_cliente", brand_of_seal("precinto").alias("brand"))
    )


def monthly_activations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale port activations per month and operator."""
    return wholesale.monthly_activations(Extracts(spark, data_dir).registrations)


MONTHLY_ACTIVATIONS_SQL = r"""
SELECT date_trunc('month', date_from)::DATE AS month, company, count(*) AS activations,
       count(DISTINCT connector_id) AS connectors
FROM registrations WHERE state = 'INSTALADA' AND date_from IS NOT NULL GROUP BY 1, 2"""


def monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale cancellations per month and operator, with median tenure."""
    return wholesale.monthly_cancellations(Extracts(spark, data_dir).registrations)


MONTHLY_CANCELLATIONS_SQL = r"""
SELECT date_trunc('month', date_cancel)::DATE AS month, company, count(*) AS cancellations,
       count(CASE WHEN date_from > date_cancel THEN 1 END) AS before_start,
       CAST(quantile_disc(CASE WHEN date_from IS NOT NULL AND date_cancel >= date_from
                               THEN date_cancel - date_from END, 0.5) AS INTEGER) AS median_tenure_days
FROM registrations WHERE date_cancel IS NOT NULL GROUP BY 1, 2"""


def operator_port_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operator's installations, connectors, active registrations and share."""
    return wholesale.operator_port_share(Extracts(spark, data_dir).registrations, config.PERIOD_END)


OPERATOR_PORT_SHARE_SQL = r"""
SELECT company, count(*) AS installed, count(DISTINCT connector_id) AS connectors,
       count(CASE WHEN date_cancel IS NULL OR date_cancel > DATE '2026-12-28' THEN 1 END) AS active,
       count(*) / sum(count(*)) OVER () AS share
FROM registrations WHERE state = 'INSTALADA' GROUP BY company"""


def approx_distinct_customers_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per operator on the ports it installed.

    DataSketches HLL sketches (2^14 buckets, about 0.8% standard error) merge
    map-side, so the estimate costs one small state per operator whatever its size.
    """
    x = Extracts(spark, data_dir)
    regs = wholesale.installed(x.registrations).select("company", F.col("connector_id").alias("port_id"))
    codes = x.ports.select("port_id", clean_code("customer_code").alias("code")).filter(F.col("code").isNotNull())
    pairs = regs.join(codes, "port_id")
    return pairs.groupBy("company").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("code", 14)).alias("customers"), F.count(F.lit(1)).alias("pairs")
    )


def unbilled_connected_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports with a customer code and a seal whose code has no billing customer in the seal's brand.

    These ports are connected but cannot be billed: a mistyped code, a
    customer registered in the other brand, or a missing billing record.
    """
    x = Extracts(spark, data_dir)
    ports = x.ports.select(
        "port_id",
        "device_id",
        clean_code("customer_code").alias("codigo_cliente"),
        brand_of_seal("seal").alias("brand"),
    ).filter(F.col("codigo_cliente").isNotNull() & F.col("brand").isNotNull())
    billed = x.customers.select(F.col("system").alias("brand"), F.col("code").alias("code_value")).distinct()
    keyed = ports.withColumn("code_value", F.col("codigo_cliente").try_cast("bigint"))
    other = billed.select(F.col("brand").alias("other_brand"), "code_value")
    missing = keyed.join(billed, ["brand", "code_value"], "left_anti")
    in_other = other.groupBy("code_value").agg(F.max("other_brand").alias("other_brand"))
    return missing.join(in_other, "code_value", "left").select(
        "port_id",
        "device_id",
        "codigo_cliente",
        "brand",
        (F.col("other_brand").isNotNull() & (F.col("other_brand") != F.col("brand"))).alias("billed_in_other_brand"),
    )


UNBILLED_CONNECTED_PORTS_SQL = r"""
WITH p AS (
  SELECT port_id, device_id, customer_code AS codigo_cliente,
         CASE WHEN upper(seal) LIKE '%BWA%' THEN 'B' ELSE 'W' END AS brand,
         TRY_CAST(customer_code AS BIGINT) AS v
  FROM ports WHERE regexp_full_match(customer_code, '[0-9]+') AND seal IS NOT NULL
)
SELECT p.port_id, p.device_id, p.codigo_cliente, p.brand,
       EXISTS (SELECT 1 FROM customers c WHERE c.code = p.v AND c.system <> p.brand) AS billed_in_other_brand
FROM p
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.code = p.v AND c.system = p.brand)"""


def cancellations_by_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wholesale cancellations per month, operator and access-box label, to see where churn concentrates."""
    x = Extracts(spark, data_dir)
    cancelled = x.registrations.filter(F.col("date_cancel").isNotNull()).select(
        F.col("connector_id").alias("port_id"), "company", F.trunc("date_cancel", "month").alias("month")
    )
    box_of_port = x.ports.select("port_id", "device_id").join(
        network.boxes(x.devices).select("device_id", F.col("label").alias("nap")), "device_id"
    )
    return (
        cancelled.join(box_of_port, "port_id")
        .groupBy("month", "company", "nap")
        .agg(F.count(F.lit(1)).alias("cancellations"), F.countDistinct("port_id").alias("ports"))
    )


CANCELLATIONS_BY_BOX_SQL = r"""
SELECT date_trunc('month', r.date_cancel)::DATE AS month, r.company, d.label AS nap,
       count(*) AS cancellations, count(DISTINCT p.port_id) AS ports
FROM registrations r JOIN ports p ON p.port_id = r.connector_id
JOIN devices d ON d.device_id = p.device_id AND d.type_id = 3
WHERE r.date_cancel IS NOT NULL
GROUP BY 1, 2, 3"""


def wholesale_port_days(spark: SparkSession, data_dir: str, period_end=config.PERIOD_END) -> DataFrame:
    """Days each operator held ports, per month, with those another operator claims too: the basis of its invoice."""
    return wholesale.port_days(Extracts(spark, data_dir).registrations, period_end)


WHOLESALE_PORT_DAYS_SQL = f"""
WITH held AS (
  SELECT DISTINCT company, connector_id, CAST(unnest(generate_series(date_from,
         least(coalesce(date_cancel - 1, DATE '{config.PERIOD_END}'), DATE '{config.PERIOD_END}'), INTERVAL 1 DAY)) AS DATE) AS day
  FROM registrations WHERE state = 'INSTALADA' AND connector_id IS NOT NULL AND date_from IS NOT NULL
),
claims AS (SELECT *, count(*) OVER (PARTITION BY connector_id, day) AS companies FROM held)
SELECT date_trunc('month', day)::DATE AS month, company, count(DISTINCT connector_id) AS connectors,
       count(*) AS port_days, count(*) FILTER (companies > 1) AS disputed_days
FROM claims GROUP BY 1, 2"""


def registration_survival(spark: SparkSession, data_dir: str, period_end=config.PERIOD_END) -> DataFrame:
    """How long wholesale operators keep a port: the share of their registrations still held after so many days."""
    return wholesale.registration_survival(Extracts(spark, data_dir).registrations, period_end)


REGISTRATION_SURVIVAL_SQL = f"""
WITH held AS (
  SELECT company, coalesce(date_cancel <= DATE '{config.PERIOD_END}', false) AS over,
         least(coalesce(date_cancel, DATE '{config.PERIOD_END}'), DATE '{config.PERIOD_END}') - date_from AS days
  FROM registrations
  WHERE state = 'INSTALADA' AND date_from <= DATE '{config.PERIOD_END}' AND (date_cancel IS NULL OR date_cancel > date_from)
),
ends AS (SELECT company, days, count(*) AS ended FROM held WHERE over GROUP BY ALL),
risk AS (
  SELECT e.company, e.days, e.ended, count(*) AS at_risk
  FROM ends e JOIN held h ON h.company IS NOT DISTINCT FROM e.company AND h.days >= e.days GROUP BY ALL
)
SELECT company, CAST(days AS INT) AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY company ORDER BY days) AS survival
FROM risk"""


def activation_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers activated on fibre by month, and how many of them paid how much in each later month."""
    x = Extracts(spark, data_dir)
    columns = ["movement_id", "customer_id", "kind", "amount", "movement_date"]
    payments = (
        billing.distinct_movements(x.movements, columns)
        .filter("kind = 'payment'")
        .groupBy("customer_id", F.col("movement_date").alias("day"))
        .agg(F.sum("amount").alias("paid"))
    )
    rates = rates_in_force(rate_series(spark, data_dir), payments.select("day").distinct())
    return wholesale.activation_cohorts(wholesale.activation_dates(x.customers, x.customer_log), x.customers, payments, rates)


ACTIVATION_COHORTS_SQL = f"""WITH {RATES_CTE},
active AS (SELECT *, date_trunc('month', fecha_alta)::DATE AS cohort FROM ({ACTIVATION_DATES_SQL})),
mv AS (SELECT DISTINCT movement_id, customer_id, amount, movement_date FROM movements WHERE kind = 'payment'),
paid AS (
  SELECT a.system, a.cohort, a.code, date_trunc('month', m.movement_date)::DATE AS month,
         CAST(m.amount AS DOUBLE) / CAST(q.venta AS DOUBLE) AS usd
  FROM mv m JOIN customers c ON c.customer_id = m.customer_id
  JOIN active a ON a.system = c.system AND a.code = c.code AND m.movement_date >= a.fecha_alta
  ASOF LEFT JOIN (SELECT fecha, venta FROM rates WHERE venta IS NOT NULL) q ON m.movement_date >= q.fecha
),
calendar AS (
  SELECT system, cohort, count(*) AS customers, CAST(unnest(generate_series(cohort,
         (SELECT date_trunc('month', max(movement_date)) FROM mv), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM active GROUP BY system, cohort
)
SELECT k.system, k.cohort, k.month, k.customers, count(DISTINCT p.code) AS paying, coalesce(sum(p.usd), 0) AS paid_usd
FROM calendar k LEFT JOIN paid p ON p.system = k.system AND p.cohort = k.cohort AND p.month = k.month
GROUP BY k.system, k.cohort, k.month, k.customers"""
