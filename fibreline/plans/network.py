"""Reports on the network inventory: boxes, ports, occupancy and customer codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline.functions import brand_of_seal, busy_port, clean_code, code_value, free_port
from fibreline.operators import network, port_log, works
from fibreline.plans.sql_parts import BOX_LISTS_CTE, OCCUPANCY_CTE
from fibreline.sources.extracts import Extracts


def nap_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserved or occupied ports per (box label, capacity) over devices of any type."""
    x = Extracts(spark, data_dir)
    return network.occupancy_groups(x.devices, x.ports).select("nap", "bocas", "ocupacion")


NAP_OCCUPANCY_SQL = f"WITH {OCCUPANCY_CTE} SELECT nap, bocas, ocupacion FROM groups"


def nap_port_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port-level detail of every access box with its label occupancy."""
    x = Extracts(spark, data_dir)
    return network.nap_port_detail(x.devices, x.ports)


NAP_PORT_DETAIL_SQL = f"""WITH {OCCUPANCY_CTE}
SELECT d.label AS nap, d.capacity AS bocas, coalesce(g.ocupacion, 0) AS ocupacion, p.port_id,
       CASE WHEN regexp_full_match(p.customer_code, '[0-9]+') THEN p.customer_code END AS cliente,
       p.seal AS precinto
FROM devices d
LEFT JOIN ports p ON p.device_id = d.device_id
LEFT JOIN groups g ON g.nap = d.label
WHERE d.type_id = 3"""


def _finished_labels(x: Extracts) -> DataFrame:
    return works.nap_labels(works.work_box_lists(works.finished_works(x.tasks), x.task_properties))


def port_inventory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports of the boxes listed by finished works, as first loaded into the ledger."""
    x = Extracts(spark, data_dir)
    return network.inventory_rows(x.devices, x.ports, _finished_labels(x))


PORT_INVENTORY_ROWS_SQL = f"""WITH {BOX_LISTS_CTE}, {OCCUPANCY_CTE}
SELECT CAST(p.port_id AS VARCHAR) AS id, d.label AS nap, d.capacity AS bocas,
       coalesce(o.ocupacion, 0) AS ocupacion, p.seal AS precinto,
       CASE WHEN regexp_full_match(p.customer_code, '[0-9]+') THEN p.customer_code END AS codigo_cliente
FROM devices d
JOIN ports p ON p.device_id = d.device_id
LEFT JOIN label_occ o ON o.nap = d.label
WHERE d.type_id = 3 AND d.label IN (SELECT nap FROM labels)"""


def port_customer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer code typed on each port, classified and cleaned."""
    ports = Extracts(spark, data_dir).ports.filter(F.col("customer_code").isNotNull())
    clean = clean_code("customer_code")
    return ports.select(
        "port_id",
        F.col("customer_code").alias("raw_code"),
        clean.alias("clean_code"),
        code_value("customer_code").alias("code_value"),
        F.when(clean.isNotNull(), (F.length(clean) >= 2) & clean.startswith("0")).alias("leading_zero"),
    )


PORT_CUSTOMER_CODES_SQL = r"""
WITH c AS (
  SELECT port_id, customer_code AS raw_code,
         CASE WHEN regexp_full_match(customer_code, '[0-9]+') THEN customer_code END AS clean_code
  FROM ports WHERE customer_code IS NOT NULL
)
SELECT port_id, raw_code, clean_code, TRY_CAST(clean_code AS BIGINT) AS code_value,
       CASE WHEN clean_code IS NOT NULL THEN length(clean_code) >= 2 AND clean_code LIKE '0%' END AS leading_zero
FROM c"""


def brand_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer codes served by each brand, judged by the seal on their ports."""
    return network.port_brand_codes(Extracts(spark, data_dir).ports)


BRAND_CUSTOMERS_SQL = r"""
SELECT DISTINCT customer_code AS codigo_cliente,
       CASE WHEN upper(seal) LIKE '%BWA%' THEN 'B' ELSE 'W' END AS brand
FROM ports
WHERE regexp_full_match(customer_code, '[0-9]+') AND seal IS NOT NULL"""


def port_code_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports by brand and by the kind of customer code typed on them."""
    ports = Extracts(spark, data_dir).ports
    code = F.col("customer_code")
    digits = code.rlike(r"\A[0-9]+\z")
    code_class = (
        F.when(code.isNull(), F.lit("null"))
        .when(code.rlike(r"\A\s*\z"), F.lit("blank"))
        .when(digits & ((code == F.lit("0")) | ~code.startswith("0")), F.lit("valid"))
        .when(digits, F.lit("leading_zero"))
        .otherwise(F.lit("other"))
    )
    return (
        ports.select(F.coalesce(brand_of_seal("seal"), F.lit("none")).alias("brand"), code_class.alias("code_class"))
        .groupBy("brand", "code_class")
        .agg(F.count(F.lit(1)).alias("ports"))
    )


PORT_CODE_QUALITY_SQL = r"""
SELECT CASE WHEN seal IS NULL THEN 'none' WHEN upper(seal) LIKE '%BWA%' THEN 'B' ELSE 'W' END AS brand,
       CASE WHEN customer_code IS NULL THEN 'null'
            WHEN regexp_full_match(customer_code, '\s*') THEN 'blank'
            WHEN regexp_full_match(customer_code, '[0-9]+') AND (customer_code = '0' OR customer_code NOT LIKE '0%') THEN 'valid'
            WHEN regexp_full_match(customer_code, '[0-9]+') THEN 'leading_zero'
            ELSE 'other' END AS code_class,
       count(*) AS ports
FROM ports GROUP BY 1, 2"""


def box_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy of every access box against its capacity."""
    x = Extracts(spark, data_dir)
    return network.box_fill(x.devices, x.ports)


BOX_FILL_SQL = r"""
WITH c AS (
  SELECT device_id, count(*) AS ports,
         count(CASE WHEN upper(state) IN ('RESERVADO', 'OCUPADO') THEN 1 END) AS busy_ports,
         count(CASE WHEN upper(state) = 'LIBRE' THEN 1 END) AS free_ports,
         count(CASE WHEN state IS NULL THEN 1 END) AS unknown_ports
  FROM ports GROUP BY device_id
)
SELECT d.device_id, d.label AS nap, d.capacity, coalesce(c.ports, 0) AS ports,
       coalesce(c.busy_ports, 0) AS busy_ports, coalesce(c.free_ports, 0) AS free_ports,
       coalesce(c.unknown_ports, 0) AS unknown_ports,
       CASE WHEN d.capacity <> 0 THEN coalesce(c.busy_ports, 0) / d.capacity END AS fill_ratio
FROM devices d LEFT JOIN c ON c.device_id = d.device_id
WHERE d.type_id = 3"""


def shared_box_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box labels carried by more than one device."""
    return network.shared_box_labels(Extracts(spark, data_dir).devices)


SHARED_BOX_LABELS_SQL = r"""
SELECT label AS nap, count(*) AS device_count, count(CASE WHEN type_id = 3 THEN 1 END) AS box_count,
       coalesce(list_sort(list_distinct(list(capacity) FILTER (WHERE capacity IS NOT NULL))), []::INTEGER[]) AS capacities
FROM devices GROUP BY label HAVING count(*) >= 2"""


def work_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each finished work, how many listed boxes exist and how full their ports are."""
    x = Extracts(spark, data_dir)
    return network.work_fill_summary(_finished_labels(x), x.devices, x.ports)


WORK_FILL_SUMMARY_SQL = f"""WITH {BOX_LISTS_CTE},
listed AS (SELECT DISTINCT CAST(task_id AS VARCHAR) AS card_id, nap FROM labels),
per_label AS (
  SELECT d.label AS nap, count(p.port_id) AS ports,
         count(CASE WHEN upper(p.state) IN ('RESERVADO', 'OCUPADO') THEN 1 END) AS busy_ports
  FROM devices d LEFT JOIN ports p ON p.device_id = d.device_id
  WHERE d.type_id = 3 GROUP BY d.label
),
s AS (
  SELECT l.card_id, count(*) AS labels_listed, count(pl.nap) AS labels_found,
         coalesce(sum(pl.ports), 0) AS ports, coalesce(sum(pl.busy_ports), 0) AS busy_ports
  FROM listed l LEFT JOIN per_label pl ON pl.nap = l.nap GROUP BY l.card_id
)
SELECT card_id, labels_listed, labels_found, CAST(ports AS BIGINT) AS ports, CAST(busy_ports AS BIGINT) AS busy_ports,
       CASE WHEN ports > 0 THEN busy_ports / ports END AS fill_ratio
FROM s"""


def box_card_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded box label and the lowest work id listing it."""
    x = Extracts(spark, data_dir)
    box_lists = works.work_box_lists(works.finished_works(x.tasks), x.task_properties)
    return network.box_card_owner(x.devices, x.ports, works.nap_labels(box_lists), works.card_nap_pairs(box_lists))


BOX_CARD_OWNER_SQL = f"""WITH {BOX_LISTS_CTE}
SELECT d.label AS nap, CAST(min(l.task_id) AS VARCHAR) AS card_id
FROM (SELECT DISTINCT label FROM devices d WHERE type_id = 3
        AND EXISTS (SELECT 1 FROM ports p WHERE p.device_id = d.device_id)) d
JOIN labels l ON l.nap = d.label
GROUP BY d.label"""


def sample_ports_for_audit(spark: SparkSession, data_dir: str, seed: int = 17, fraction: float = 0.01) -> DataFrame:
    """A stratified field-audit sample: each port kept independently with probability ``fraction``.

    The draw is a hash of the port id and the seed, so the same seed gives the
    same sample however the table is partitioned or re-read.
    """
    ports = Extracts(spark, data_dir).ports
    stratum = (
        F.when(busy_port("state"), F.lit("busy")).when(free_port("state"), F.lit("free")).otherwise(F.lit("other"))
    )
    u = (F.pmod(F.xxhash64(F.col("port_id"), F.lit(seed)), F.lit(1 << 53)).cast("double")) / float(1 << 53)
    return ports.filter(u < F.lit(fraction)).select("port_id", "device_id", "state", stratum.alias("stratum"))




def unknown_box_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box labels of finished works that the inventory doesn't know, to be corrected in the works' box lists."""
    x = Extracts(spark, data_dir)
    box_lists = works.work_box_lists(works.finished_works(x.tasks), x.task_properties)
    return network.unknown_box_labels(works.nap_labels(box_lists), x.devices, x.ports)


UNKNOWN_BOX_LABELS_SQL = f"""WITH {BOX_LISTS_CTE},
box AS (SELECT device_id, label, upper(replace(replace(label, ' ', ''), '.', '')) AS form FROM devices WHERE type_id = 3),
unknown AS (
  SELECT nap, count(DISTINCT task_id) AS works, upper(replace(nap, '.', '')) AS form
  FROM labels WHERE nap NOT IN (SELECT label FROM box WHERE label IS NOT NULL) GROUP BY nap
),
meant AS (
  SELECT u.nap, u.works, count(DISTINCT b.label) AS candidates, min(b.label) AS suggested
  FROM unknown u LEFT JOIN box b ON b.form = u.form AND u.form <> '' GROUP BY u.nap, u.works
)
SELECT m.*, CASE WHEN suggested IN (SELECT nap FROM labels) THEN 0
                 ELSE (SELECT count(*) FROM ports p JOIN box b ON b.device_id = p.device_id WHERE b.label = m.suggested) END AS missing_ports
FROM meant m"""


def box_occupancy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy ports of every access box at each month's end, with the ports taken and released in the month."""
    x = Extracts(spark, data_dir)
    return port_log.box_occupancy_by_month(x.port_history, x.ports, x.devices)


BOX_OCCUPANCY_BY_MONTH_SQL = r"""
WITH log AS (
  SELECT DISTINCT h.*, p.device_id FROM port_history h JOIN ports p ON p.port_id = h.port_id
  JOIN devices d ON d.device_id = p.device_id AND d.type_id = 3
),
span AS (
  SELECT device_id, CAST(unnest(generate_series(date_trunc('month', min(changed_at)),
         (SELECT date_trunc('month', max(changed_at)) FROM port_history), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM log GROUP BY device_id
),
state_at AS (
  SELECT s.device_id, s.month, l.port_id,
         arg_max(coalesce(upper(l.state) IN ('RESERVADO', 'OCUPADO'), false), (l.changed_at, l.change_id)) AS busy
  FROM span s JOIN log l ON l.device_id = s.device_id AND l.changed_at < s.month + INTERVAL 1 MONTH
  GROUP BY ALL
),
compared AS (
  SELECT *, coalesce(lag(busy) OVER (PARTITION BY port_id, device_id ORDER BY month), false) AS was FROM state_at
)
SELECT c.device_id, c.month, d.label AS nap, count(*) AS ports, count(*) FILTER (busy) AS busy_ports,
       count(*) FILTER (busy AND NOT was) AS taken, count(*) FILTER (was AND NOT busy) AS released
FROM compared c JOIN devices d ON d.device_id = c.device_id
GROUP BY ALL"""


def tickets_by_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Help-desk tickets on the access boxes their customers were connected to when they called."""
    x = Extracts(spark, data_dir)
    return port_log.tickets_by_box(x.tickets, x.port_history, x.ports, x.devices)


TICKETS_ON_BOXES_CTE = r"""
held AS (
  SELECT p.device_id, CASE WHEN upper(h.seal) LIKE '%BWA%' THEN 'B' WHEN h.seal IS NOT NULL THEN 'W' END AS system,
         CASE WHEN regexp_full_match(h.customer_code, '[0-9]+') THEN TRY_CAST(h.customer_code AS BIGINT) END AS code,
         h.changed_at AS since, h.until
  FROM (SELECT *, lead(changed_at) OVER (PARTITION BY port_id ORDER BY changed_at, change_id) AS until
        FROM (SELECT DISTINCT * FROM port_history)) h
  JOIN ports p ON p.port_id = h.port_id
),
hits AS (
  SELECT DISTINCT h.device_id, t.ticket_id, t.system, t.customer_code, t.opened_at
  FROM tickets t JOIN held h ON h.system = t.system AND h.code = t.customer_code
       AND t.opened_at >= h.since AND (h.until IS NULL OR t.opened_at < h.until)
)"""

TICKETS_BY_BOX_SQL = f"""WITH {TICKETS_ON_BOXES_CTE}
SELECT d.device_id, d.label AS nap, count(h.ticket_id) AS tickets,
       count(DISTINCT (h.system, h.customer_code)) FILTER (h.ticket_id IS NOT NULL) AS customers, max(h.opened_at) AS last_opened
FROM devices d LEFT JOIN hits h ON h.device_id = d.device_id
WHERE d.type_id = 3 GROUP BY d.device_id, d.label"""


def customer_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken stay of a customer on an access box, with the box before, to tell moves from losses."""
    x = Extracts(spark, data_dir)
    return port_log.customer_connections(x.port_history, x.ports, x.devices)


CUSTOMER_CONNECTIONS_SQL = r"""
WITH held AS (
  SELECT p.device_id, CASE WHEN upper(h.seal) LIKE '%BWA%' THEN 'B' WHEN h.seal IS NOT NULL THEN 'W' END AS system,
         CASE WHEN regexp_full_match(h.customer_code, '[0-9]+') THEN TRY_CAST(h.customer_code AS BIGINT) END AS customer_code,
         h.changed_at AS since, coalesce(h.until, TIMESTAMP '9999-01-01') AS until
  FROM (SELECT *, lead(changed_at) OVER (PARTITION BY port_id ORDER BY changed_at, change_id) AS until
        FROM (SELECT DISTINCT * FROM port_history)) h
  JOIN ports p ON p.port_id = h.port_id JOIN devices d ON d.device_id = p.device_id AND d.type_id = 3
),
known AS (
  SELECT *, max(until) OVER (PARTITION BY device_id, system, customer_code ORDER BY since, until
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
  FROM held WHERE system IS NOT NULL AND customer_code IS NOT NULL AND until > since
),
stays AS (
  SELECT *, count(*) FILTER (covered IS NULL OR since > covered)
            OVER (PARTITION BY device_id, system, customer_code ORDER BY since, until ROWS UNBOUNDED PRECEDING) AS stay
  FROM known
),
united AS (
  SELECT system, customer_code, device_id, min(since) AS connected_at, nullif(max(until), TIMESTAMP '9999-01-01') AS disconnected_at
  FROM stays GROUP BY system, customer_code, device_id, stay
)
SELECT *, lag(device_id) OVER (PARTITION BY system, customer_code ORDER BY connected_at, device_id) AS previous_device_id
FROM united"""
