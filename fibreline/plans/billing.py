"""Reports on billing: contracts, snapshots, start dates and amounts since start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline import config
from fibreline.functions import credit_note
from fibreline.operators import billing, network, settlement, wholesale
from fibreline.plans.sql_parts import MOVEMENTS_CTE
from fibreline.session import cut_lineage
from fibreline.sources.extracts import Extracts


def contract_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's effective end date."""
    x = Extracts(spark, data_dir)
    return billing.contract_end_dates(x.contracts, x.contract_details)


_ENDS_CTE = r"""
ends AS (
  SELECT c.contract_id, c.customer_id, c.from_date, c.status AS cont_estado,
         CASE WHEN coalesce(lower(c.status) LIKE '%low%', false) THEN d.line_end ELSE c.to_date END AS fin_contrato
  FROM contracts c
  LEFT JOIN (SELECT contract_id, max(to_date) AS line_end FROM contract_details GROUP BY contract_id) d
         ON d.contract_id = c.contract_id
)"""

CONTRACT_END_DATES_SQL = f"WITH {_ENDS_CTE} SELECT contract_id, customer_id, cont_estado, fin_contrato FROM ends"


def customer_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's distinct categories."""
    return billing.customer_categories(Extracts(spark, data_dir).customers)


_CATEGORIES_CTE = r"""
cats AS (
  SELECT DISTINCT customer_id, cat AS cus_categoria
  FROM (SELECT customer_id, unnest(categories) AS cat FROM customers) WHERE cat IS NOT NULL
)"""

CUSTOMER_CATEGORIES_SQL = f"WITH {_CATEGORIES_CTE} SELECT customer_id, cus_categoria FROM cats"


def brand_snapshot(x: Extracts, brand: str, run_date) -> DataFrame:
    """contract_snapshot for one brand over all ports' codes."""
    codes = network.port_brand_codes(x.ports).filter(F.col("brand") == F.lit(brand))
    return billing.contract_snapshot(codes, x.customers, x.contracts, x.contract_details, brand, run_date)


def contract_snapshot(
    spark: SparkSession, data_dir: str, brand: str = config.BRAND_W, run_date=config.PERIOD_END
) -> DataFrame:
    """Dated contract snapshot of one brand's connected customers."""
    return brand_snapshot(Extracts(spark, data_dir), brand, run_date)


def snapshot_sql(brand: str, run_date) -> str:
    """SQL statement of a brand's snapshot at a run date."""
    return f"""WITH {_ENDS_CTE}, {_CATEGORIES_CTE},
codes AS (
  SELECT DISTINCT TRY_CAST(customer_code AS BIGINT) AS code FROM ports
  WHERE regexp_full_match(customer_code, '[0-9]+') AND seal IS NOT NULL
    AND (CASE WHEN upper(seal) LIKE '%BWA%' THEN 'B' ELSE 'W' END) = '{brand}'
),
cu AS (SELECT * FROM customers WHERE system = '{brand}' AND code IN (SELECT code FROM codes))
SELECT DATE '{run_date}' AS fecha, CAST(cu.code AS VARCHAR) AS codigo_cliente, e.from_date AS inicio_contrato,
       cu.total_payed AS monto_abonado, cu.total_credit AS monto_facturado, e.cont_estado, e.fin_contrato,
       k.cus_categoria, CAST(NULL AS BOOLEAN) AS cambio_tecnologia, CAST(NULL AS TIMESTAMP) AS fecha_cambio_tec
FROM cu LEFT JOIN ends e ON e.customer_id = cu.customer_id
LEFT JOIN cats k ON k.customer_id = cu.customer_id"""


CONTRACT_SNAPSHOT_SQL = snapshot_sql(config.BRAND_W, config.PERIOD_END)


def latest_tech_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest resolved technology-change ticket, per help-desk system."""
    return billing.latest_tech_change(Extracts(spark, data_dir).tickets)


LATEST_TECH_CHANGE_SQL = r"""
SELECT system, CAST(customer_code AS VARCHAR) AS codigo_cliente, true AS cambio_tecnologia,
       CASE WHEN count(closed_at) = count(*) THEN max(closed_at) END AS fecha_cambio_tec
FROM tickets
WHERE category_id = 137 AND state = 'cerrado (resuelto)' AND customer_code IS NOT NULL
GROUP BY system, customer_code"""


def _port_dates(x: Extracts) -> DataFrame:
    activations = wholesale.activation_dates(x.customers, x.customer_log)
    return wholesale.port_activation_dates(x.ports, x.registrations, activations)


def start_dates(x: Extracts, run_date) -> DataFrame:
    history = brand_snapshot(x, config.BRAND_W, run_date).unionByName(brand_snapshot(x, config.BRAND_B, run_date))
    return billing.billing_start_dates(_port_dates(x), history)


def billing_start_dates(spark: SparkSession, data_dir: str, run_date=config.PERIOD_END) -> DataFrame:
    """Dates from which each connected customer's payments and bills are summed."""
    return start_dates(Extracts(spark, data_dir), run_date)


_PORT_DATES_CTE = r"""
pr AS (SELECT port_id, customer_code AS code_text, seal FROM ports WHERE regexp_full_match(customer_code, '[0-9]+')),
chosen AS (
  SELECT connector_id, date_from FROM (
    SELECT connector_id, date_from, row_number() OVER (PARTITION BY connector_id
        ORDER BY date_from DESC NULLS LAST, date_cancel DESC NULLS LAST, company DESC NULLS LAST) AS rn
    FROM registrations WHERE state = 'INSTALADA' AND connector_id IS NOT NULL) WHERE rn = 1
),
act AS (
  SELECT c.system, c.code, CAST(max(l.logged_at) AS DATE) AS d
  FROM customer_log l JOIN customers c ON c.customer_id = l.customer_id
  WHERE lower(l.action) LIKE '%nodo%' AND lower(l.new_value) LIKE '%ftth%' GROUP BY c.system, c.code
),
p0 AS (SELECT pr.*, ch.date_from AS fecha_alta FROM pr LEFT JOIN chosen ch ON ch.connector_id = pr.port_id),
fw AS (
  SELECT code AS v, d FROM act WHERE system = 'W' AND code IN (
    SELECT TRY_CAST(code_text AS BIGINT) FROM p0
    WHERE fecha_alta IS NULL AND seal IS NOT NULL AND upper(seal) NOT LIKE '%BWA%')
),
p1 AS (SELECT p0.port_id, p0.code_text, p0.seal, CASE WHEN fw.v IS NOT NULL THEN fw.d ELSE p0.fecha_alta END AS fecha_alta
       FROM p0 LEFT JOIN fw ON CAST(fw.v AS VARCHAR) = p0.code_text),
fb AS (
  SELECT code AS v, d FROM act WHERE system = 'B' AND code IN (
    SELECT TRY_CAST(code_text AS BIGINT) FROM p1
    WHERE fecha_alta IS NULL AND seal IS NOT NULL AND upper(seal) LIKE '%BWA%')
),
port_dates AS (
  SELECT p1.port_id, p1.code_text AS codigo_cliente, CASE WHEN fb.v IS NOT NULL THEN fb.d ELSE p1.fecha_alta END AS fecha_alta
  FROM p1 LEFT JOIN fb ON CAST(fb.v AS VARCHAR) = p1.code_text
)"""

PORT_ACTIVATION_DATES_SQL = f"WITH {_PORT_DATES_CTE} SELECT port_id, codigo_cliente, fecha_alta FROM port_dates"


def _starts_sql(run_date) -> str:
    return f"""WITH {_PORT_DATES_CTE},
hist AS (SELECT * FROM ({snapshot_sql('W', run_date)}) UNION ALL SELECT * FROM ({snapshot_sql('B', run_date)})),
starts AS (
  SELECT DISTINCT p.codigo_cliente, greatest(p.fecha_alta, h.inicio_contrato) AS fecha_inicio
  FROM port_dates p LEFT JOIN hist h ON h.codigo_cliente = p.codigo_cliente
  WHERE p.codigo_cliente <> ''
)"""


BILLING_START_DATES_SQL = (
    _starts_sql(config.PERIOD_END) + " SELECT codigo_cliente, fecha_inicio FROM starts WHERE fecha_inicio IS NOT NULL"
)


def paid_vs_billed(
    spark: SparkSession, data_dir: str, brand: str = config.BRAND_W, run_date=config.PERIOD_END
) -> DataFrame:
    """What a brand's billing shows as paid and net billed since each customer's start dates."""
    x = Extracts(spark, data_dir)
    daily = billing.daily_totals(x.movements)
    return billing.paid_vs_billed(start_dates(x, run_date), x.customers, daily, brand)


def paid_vs_billed_sql(brand: str, run_date) -> str:
    return f"""{_starts_sql(run_date)}, {MOVEMENTS_CTE},
keyed AS (SELECT DISTINCT TRY_CAST(codigo_cliente AS BIGINT) AS code, fecha_inicio FROM starts
          WHERE fecha_inicio IS NOT NULL AND TRY_CAST(codigo_cliente AS BIGINT) IS NOT NULL)
SELECT CAST(k.code AS VARCHAR) AS codigo_cliente, k.fecha_inicio,
       CAST(sum(CASE WHEN s.kind = 'payment' THEN s.amount END) AS DECIMAL(38,2)) AS monto_abonado,
       CAST(sum(CASE WHEN s.kind = 'bill' THEN s.s_amount END) AS DECIMAL(38,2)) AS monto_facturado
FROM keyed k
JOIN customers c ON c.system = '{brand}' AND c.code = k.code
JOIN signed s ON s.customer_id = c.customer_id AND s.movement_date >= k.fecha_inicio
GROUP BY k.code, k.fecha_inicio
HAVING count(CASE WHEN s.kind = 'payment' THEN 1 END) > 0 AND count(CASE WHEN s.kind = 'bill' THEN 1 END) > 0"""


PAID_VS_BILLED_SQL = paid_vs_billed_sql(config.BRAND_W, config.PERIOD_END)


def payments_since_contract_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract customer's payments on or after the contract start."""
    x = Extracts(spark, data_dir)
    sums = billing.sums_since_contract_start(x.contracts, billing.daily_totals(x.movements), "payment")
    return sums.select(
        "contract_id", "customer_id", "from_date", F.col("total").alias("pagado"), F.col("count").alias("payment_count")
    )


PAYMENTS_SINCE_CONTRACT_START_SQL = f"""WITH {MOVEMENTS_CTE}
SELECT c.contract_id, c.customer_id, c.from_date,
       CAST(coalesce(sum(s.amount), 0) AS DECIMAL(38,2)) AS pagado, count(s.movement_id) AS payment_count
FROM contracts c
LEFT JOIN signed s ON s.customer_id = c.customer_id AND s.movement_date >= c.from_date AND s.kind = 'payment'
WHERE c.from_date IS NOT NULL
GROUP BY c.contract_id, c.customer_id, c.from_date"""


def net_billed_since_contract_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract customer's bills on or after the contract start, credit notes subtracted."""
    x = Extracts(spark, data_dir)
    sums = billing.sums_since_contract_start(x.contracts, billing.daily_totals(x.movements), "bill")
    return sums.select(
        "contract_id", "customer_id", "from_date", F.col("total").alias("facturado"), F.col("count").alias("bill_count")
    )


NET_BILLED_SINCE_CONTRACT_START_SQL = f"""WITH {MOVEMENTS_CTE}
SELECT c.contract_id, c.customer_id, c.from_date,
       CAST(coalesce(sum(s.s_amount), 0) AS DECIMAL(38,2)) AS facturado, count(s.movement_id) AS bill_count
FROM contracts c
LEFT JOIN signed s ON s.customer_id = c.customer_id AND s.movement_date >= c.from_date AND s.kind = 'bill'
WHERE c.from_date IS NOT NULL
GROUP BY c.contract_id, c.customer_id, c.from_date"""


def customer_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's payments, net billing and balance over all movements."""
    return billing.customer_net_position(Extracts(spark, data_dir).movements)


CUSTOMER_NET_POSITION_SQL = f"""WITH {MOVEMENTS_CTE},
p AS (
  SELECT customer_id,
         CAST(coalesce(sum(CASE WHEN kind = 'payment' THEN amount END), 0) AS DECIMAL(38,2)) AS pagado,
         CAST(coalesce(sum(CASE WHEN kind = 'bill' THEN s_amount END), 0) AS DECIMAL(38,2)) AS facturado,
         max(movement_date) AS last_movement
  FROM signed GROUP BY customer_id
)
SELECT customer_id, pagado, facturado, CAST(pagado - facturado AS DECIMAL(38,2)) AS saldo, last_movement FROM p"""


def top_billed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the highest net billing in the period's last year."""
    x = Extracts(spark, data_dir)
    return billing.top_billed_customers(x.movements, x.customers, "2026-01-01", "2026-12-31", 100)


TOP_BILLED_CUSTOMERS_SQL = f"""WITH {MOVEMENTS_CTE},
per AS (
  SELECT customer_id, CAST(sum(s_amount) AS DECIMAL(38,2)) AS facturado FROM signed
  WHERE kind = 'bill' AND movement_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
  GROUP BY customer_id
),
r AS (SELECT CAST(row_number() OVER (ORDER BY facturado DESC, customer_id) AS INTEGER) AS rank, * FROM per)
SELECT r.rank, r.customer_id, c.system, r.facturado FROM r LEFT JOIN customers c ON c.customer_id = r.customer_id
WHERE r.rank <= 100"""


def activation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between a customer's first contract start and their fibre activation."""
    x = Extracts(spark, data_dir)
    activations = wholesale.activation_dates(x.customers, x.customer_log)
    first_start = (
        x.contracts.filter(F.col("from_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("from_date").alias("first"))
        .join(x.customers.select("customer_id", "system", "code"), "customer_id")
        .groupBy("system", "code")
        .agg(F.min("first").alias("first_contract_start"))
    )
    return activations.join(first_start, ["system", "code"]).select(
        "system",
        "code",
        "first_contract_start",
        "fecha_alta",
        F.datediff("fecha_alta", "first_contract_start").alias("lag_days"),
    )


ACTIVATION_LAG_SQL = r"""
WITH act AS (
  SELECT c.system, c.code, CAST(max(l.logged_at) AS DATE) AS fecha_alta
  FROM customer_log l JOIN customers c ON c.customer_id = l.customer_id
  WHERE lower(l.action) LIKE '%nodo%' AND lower(l.new_value) LIKE '%ftth%' GROUP BY c.system, c.code
),
fs AS (
  SELECT c.system, c.code, min(k.from_date) AS first_contract_start
  FROM contracts k JOIN customers c ON c.customer_id = k.customer_id
  WHERE k.from_date IS NOT NULL GROUP BY c.system, c.code
)
SELECT a.system, a.code, f.first_contract_start, a.fecha_alta,
       CAST(a.fecha_alta - f.first_contract_start AS INTEGER) AS lag_days
FROM act a JOIN fs f ON f.system = a.system AND f.code = a.code"""


def approx_bill_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile bill amounts per billing system and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so a year with
    many bills costs one bounded state, not a sort of its bills.
    """
    x = Extracts(spark, data_dir)
    bills = billing.distinct_movements(x.movements).filter(
        (F.col("kind") == F.lit("bill")) & ~credit_note("bill_type_id")
    )
    keyed = bills.join(x.customers.select("customer_id", "system"), "customer_id", "left")
    q = keyed.groupBy("system", F.year("movement_date").alias("year")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "system",
        "year",
        "bills",
        F.col("q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("q")[2].cast("decimal(18,2)").alias("p99"),
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str, threshold: float = 0.0045) -> DataFrame:
    """Customers holding at least ``threshold`` of all distinct movements, with their share.

    Counts per customer are exact and combine map-side; only their total goes
    through the driver, as one number.
    """
    m = billing.distinct_movements(Extracts(spark, data_dir).movements, ["movement_id", "customer_id"])
    counts = cut_lineage(m.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select("customer_id", (F.col("n") * 0.0).alias("share")).limit(0)
    return counts.filter(F.col("n") >= F.lit(threshold * total)).select(
        "customer_id", (F.col("n") / F.lit(float(total))).alias("share")
    )


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with a movement in each month, with exact movement counts.

    A DataSketches HLL sketch with 2^16 buckets per month (relative standard
    error about 0.4%) merges map-side as a compact binary, so a month costs one
    sketch per task whatever its number of customers.
    """
    columns = ["movement_id", "customer_id", "movement_date"]
    m = billing.distinct_movements(Extracts(spark, data_dir).movements, columns)
    return m.groupBy(F.trunc("movement_date", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", 16)).alias("active_customers"),
        F.count(F.lit(1)).alias("movements"),
    )


def receivables_aging(spark: SparkSession, data_dir: str, as_of=config.PERIOD_END) -> DataFrame:
    """Open debts per customer and age, after payments and credit notes settled the oldest bills."""
    return billing.receivables_aging(Extracts(spark, data_dir).movements, as_of)


RECEIVABLES_AGING_SQL = f"""WITH {MOVEMENTS_CTE},
m AS (
  SELECT customer_id, movement_id, movement_date, CASE WHEN kind = 'payment' THEN -amount ELSE s_amount END AS a
  FROM signed WHERE movement_date <= DATE '{config.PERIOD_END}'
),
paid AS (SELECT customer_id, coalesce(-sum(a) FILTER (a < 0), 0) AS credit, sum(a) AS balance FROM m GROUP BY customer_id),
charge AS (
  SELECT customer_id, movement_date, a, DATE '{config.PERIOD_END}' - movement_date AS age,
         sum(a) OVER (PARTITION BY customer_id ORDER BY movement_date, movement_id) AS upto
  FROM m WHERE a > 0
),
rest AS (SELECT c.*, greatest(0, least(a, upto - credit)) AS open FROM charge c JOIN paid USING (customer_id))
SELECT p.customer_id,
       CAST(coalesce(sum(open) FILTER (age <= 30), 0) AS DECIMAL(38,2)) AS due_30,
       CAST(coalesce(sum(open) FILTER (age BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS due_60,
       CAST(coalesce(sum(open) FILTER (age BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS due_90,
       CAST(coalesce(sum(open) FILTER (age > 90), 0) AS DECIMAL(38,2)) AS due_older,
       CAST(greatest(0, -p.balance) AS DECIMAL(38,2)) AS unapplied,
       min(movement_date) FILTER (open > 0) AS oldest_open
FROM paid p LEFT JOIN rest r ON r.customer_id = p.customer_id
GROUP BY p.customer_id, p.balance"""


def match_payments_to_bills(spark: SparkSession, data_dir: str, as_of=config.PERIOD_END) -> DataFrame:
    """Which payment or credit note settled which bill, oldest first, and after how many days."""
    return settlement.settlements(Extracts(spark, data_dir).movements, as_of)


MATCH_PAYMENTS_TO_BILLS_SQL = f"""WITH {MOVEMENTS_CTE},
m AS (
  SELECT customer_id, movement_id, movement_date, CASE WHEN kind = 'payment' THEN -amount ELSE s_amount END AS a
  FROM signed WHERE movement_date <= DATE '{config.PERIOD_END}'
),
laid AS (
  SELECT *, sum(abs(a)) OVER (PARTITION BY customer_id, a > 0 ORDER BY movement_date, movement_id) AS upto FROM m WHERE a <> 0
),
met AS (
  SELECT b.customer_id, b.movement_id AS charge_id, p.movement_id AS credit_id, p.movement_date - b.movement_date AS days,
         least(b.upto, p.upto) - greatest(b.upto - b.a, p.upto + p.a) AS settled
  FROM laid b JOIN laid p ON p.customer_id = b.customer_id AND b.a > 0 AND p.a < 0
       AND b.upto > p.upto + p.a AND p.upto > b.upto - b.a
)
SELECT customer_id, charge_id, credit_id, CAST(settled AS DECIMAL(38,2)) AS settled, CAST(days AS INT) AS days FROM met"""
