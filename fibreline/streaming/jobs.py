"""Streaming jobs over landing folders of extracts.

Each job reads a landing folder with ``readStream`` (one Parquet file per
landed chunk), keeps its progress in a checkpoint folder and writes changed
keys to a ``ChangeLogTable``. ``run_until_caught_up`` processes what has
landed and stops (``availableNow``); run again later, it resumes from the
checkpoint. State lives in Spark's state store: the seen movement ids of the
dedup step and one row per aggregate key.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline import config
from fibreline.functions import is_resolved_tech_change, signed_bill_amount
from fibreline.operators import fx, network, port_log, wholesale
from fibreline.operators.merge import last_by_key
from fibreline.session import cut_lineage
from fibreline.sources.schemas import RAW_SCHEMAS, column_names
from fibreline.streaming.changelog import ChangeLogTable


@dataclass
class StreamPaths:
    """Where a stream job reads from and keeps its state and output, and how many files a micro-batch takes."""

    landing: str
    work: str
    files_per_batch: int = 16

    @property
    def checkpoint(self) -> str:
        return f"{self.work}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.work}/tables/{name}"


def read_landing(spark: SparkSession, table: str, paths: StreamPaths) -> DataFrame:
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", paths.files_per_batch)
        .parquet(paths.landing)
    )


def run_until_caught_up(stream: DataFrame, checkpoint: str, sink, output_mode: str = "update", name: str | None = None):
    """Run a streaming query over everything landed so far, then stop."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# Micro-batches between compactions of a change log.
COMPACT_EVERY = 50


def _sink(table: ChangeLogTable):
    """foreachBatch function appending a batch's changed keys to ``table``."""

    def write(df: DataFrame, batch_id: int) -> None:
        table.append_and_maybe_compact(df, batch_id, COMPACT_EVERY)

    return write

RATES_SCHEMA = "fecha date, compra decimal(18,4), venta decimal(18,4)"
QUARANTINE_SCHEMA = "fetched_at timestamp_ntz, payload string"


def stream_fx_rates(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Keep the rate table current from landing quote payloads; returns the current table.

    The latest payload per date is a streaming max over (fetched_at, payload),
    so a late or revised payload wins by its own fetch time, whatever order it
    lands in; invalid payloads go to a quarantine folder.
    """
    rates = ChangeLogTable(spark, paths.table("dolar_oficial"), ["fecha"], RATES_SCHEMA)
    quarantine_path = paths.table("dolar_oficial_quarantine")
    parsed = fx.parse_quotes(read_landing(spark, "fx_quotes", paths))
    latest = (
        parsed.filter("valid")
        .groupBy("fecha")
        .agg(F.max(F.struct("fetched_at", "payload", "compra", "venta")).alias("w"))
        .select("fecha", F.col("w.compra").alias("compra"), F.col("w.venta").alias("venta"))
    )
    run_until_caught_up(latest, paths.checkpoint + "/rates", _sink(rates))
    invalid = parsed.filter(~F.col("valid")).select("fetched_at", "payload")

    def to_quarantine(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(quarantine_path)

    run_until_caught_up(invalid, paths.checkpoint + "/quarantine", to_quarantine, output_mode="append")
    return rates.current()


ACTIVATIONS_SCHEMA = "system string, code bigint, fecha_alta date"


def stream_activation_dates(spark: SparkSession, paths: StreamPaths, customers: DataFrame) -> DataFrame:
    """Keep each billing code's latest FTTH activation date current from the landing customer log."""
    table = ChangeLogTable(spark, paths.table("activation_dates"), ["system", "code"], ACTIVATIONS_SCHEMA)
    log = wholesale.activation_log_rows(read_landing(spark, "customer_log", paths))
    dated = (
        log.join(customers.select("customer_id", "system", "code"), "customer_id")
        .groupBy("system", "code")
        .agg(F.max("logged_at").alias("at"))
        .select("system", "code", F.col("at").cast("date").alias("fecha_alta"))
    )
    run_until_caught_up(dated, paths.checkpoint, _sink(table))
    return table.current()


TOTALS_SCHEMA = (
    "customer_id bigint, pagado decimal(38,2), facturado decimal(38,2), saldo decimal(38,2), last_movement date"
)


def _distinct_stream_movements(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Landing movements, each movement id once.

    The state store remembers every id ever seen, so a copy counts nothing and a
    movement always counts, however late either lands.
    """
    return read_landing(spark, "movements", paths).dropDuplicates(["movement_id"])


def stream_customer_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Running payments, net billing and balance per customer from landing movements."""
    table = ChangeLogTable(spark, paths.table("customer_totals"), ["customer_id"], TOTALS_SCHEMA)
    m = _distinct_stream_movements(spark, paths)
    zero = F.lit(0).cast("decimal(38,2)")
    totals = m.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "payment", F.col("amount"))), zero).cast("decimal(38,2)").alias("pagado"),
        F.coalesce(F.sum(F.when(F.col("kind") == "bill", signed_bill_amount("amount", "bill_type_id"))), zero)
        .cast("decimal(38,2)")
        .alias("facturado"),
        F.max("movement_date").alias("last_movement"),
    ).select(
        "customer_id",
        "pagado",
        "facturado",
        (F.col("pagado") - F.col("facturado")).cast("decimal(38,2)").alias("saldo"),
        "last_movement",
    )
    run_until_caught_up(totals, paths.checkpoint, _sink(table))
    return table.current()


MONTHLY_SCHEMA = "month date, bills bigint, net_billed decimal(38,2), payments bigint, paid decimal(38,2)"


def stream_monthly_billing(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Monthly bill and payment totals by movement date, late movements included.

    No watermark closes a month: a movement recorded months after its date
    still updates its month, whose state is one row.
    """
    table = ChangeLogTable(spark, paths.table("monthly_billing"), ["month"], MONTHLY_SCHEMA)
    m = _distinct_stream_movements(spark, paths)
    bill, pay = F.col("kind") == "bill", F.col("kind") == "payment"
    zero = F.lit(0).cast("decimal(38,2)")
    monthly = m.groupBy(F.trunc("movement_date", "month").alias("month")).agg(
        F.count(F.when(bill, 1)).alias("bills"),
        F.coalesce(F.sum(F.when(bill, signed_bill_amount("amount", "bill_type_id"))), zero).cast("decimal(38,2)").alias("net_billed"),
        F.count(F.when(pay, 1)).alias("payments"),
        F.coalesce(F.sum(F.when(pay, F.col("amount"))), zero).cast("decimal(38,2)").alias("paid"),
    )
    run_until_caught_up(monthly, paths.checkpoint, _sink(table))
    return table.current()


TECH_SCHEMA = "system string, codigo_cliente string, cambio_tecnologia boolean, fecha_cambio_tec timestamp_ntz"


def stream_tech_changes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Each customer's latest resolved technology change, kept current as tickets land."""
    table = ChangeLogTable(spark, paths.table("tech_changes"), ["system", "codigo_cliente"], TECH_SCHEMA)
    t = read_landing(spark, "tickets", paths).filter(
        is_resolved_tech_change("category_id", "state") & F.col("customer_code").isNotNull()
    )
    latest = t.groupBy("system", "customer_code").agg(
        F.count(F.lit(1)).alias("n"), F.count("closed_at").alias("closed"), F.max("closed_at").alias("last")
    ).select(
        "system",
        F.col("customer_code").cast("string").alias("codigo_cliente"),
        F.lit(True).alias("cambio_tecnologia"),
        F.when(F.col("closed") == F.col("n"), F.col("last")).alias("fecha_cambio_tec"),
    )
    run_until_caught_up(latest, paths.checkpoint, _sink(table))
    return table.current()


PORT_STATE_SCHEMA = "port_id bigint, device_id bigint, state string, updated_at timestamp_ntz"
BOX_SCHEMA = (
    "device_id bigint, nap string, capacity int, ports bigint, busy_ports bigint, free_ports bigint, "
    "unknown_ports bigint, fill_ratio double"
)


def stream_port_occupancy(spark: SparkSession, paths: StreamPaths, devices: DataFrame) -> DataFrame:
    """Per-box occupancy kept current from landing port records; a later record replaces a port's earlier one.

    The latest record per port is a streaming max over updated_at. Each batch
    recounts only the boxes whose ports changed, from the current port table.
    """
    ports = ChangeLogTable(spark, paths.table("port_state"), ["port_id"], PORT_STATE_SCHEMA)
    box_table = ChangeLogTable(spark, paths.table("box_fill"), ["device_id"], BOX_SCHEMA)
    records = read_landing(spark, "ports", paths)
    latest = records.groupBy("port_id").agg(F.max(F.struct("updated_at", "device_id", "state")).alias("w")).select(
        "port_id", F.col("w.device_id").alias("device_id"), F.col("w.state").alias("state"), F.col("w.updated_at").alias("updated_at")
    )
    boxes = network.boxes(devices)

    def sink(changed: DataFrame, batch_id: int) -> None:
        ports.append(changed, batch_id)
        log = ports.log()
        landed = log.filter(F.col("batch_id") == batch_id).select("port_id", "device_id")
        before = log.filter(F.col("batch_id") < batch_id).join(landed.select("port_id"), "port_id", "left_semi")
        earlier = last_by_key(before, ["port_id"], ["batch_id"])
        touched = landed.select("device_id").union(earlier.select("device_id")).distinct()
        # A port now on a touched box has its latest record there, so only ports
        # ever recorded on a touched box need their latest record worked out.
        candidates = log.join(touched, "device_id", "left_semi").select("port_id").distinct()
        latest = last_by_key(log.join(candidates, "port_id", "left_semi"), ["port_id"], ["batch_id"])
        current = latest.join(touched, "device_id", "left_semi").select(*column_names(PORT_STATE_SCHEMA))
        fill = network.box_fill(boxes.join(touched, "device_id", "left_semi"), current)
        box_table.append_and_maybe_compact(fill, batch_id, COMPACT_EVERY)
        if COMPACT_EVERY and batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            ports.compact(batch_id)

    if box_table.current().limit(1).isEmpty():
        box_table.append(network.box_fill(boxes, spark.createDataFrame([], PORT_STATE_SCHEMA)), -1)
    run_until_caught_up(latest, paths.checkpoint, sink)
    return box_table.current()




EARLY_SCHEMA = "ticket_id bigint, system string, customer_code bigint, opened_at timestamp_ntz, activated_at timestamp_ntz"


def stream_early_tickets(spark: SparkSession, paths: StreamPaths, customers: DataFrame) -> DataFrame:
    """Tickets opened within 30 days of their customer's latest fibre activation: installations that may be faulty.

    Tickets and the customer log land in folders of their own, ``tickets`` and ``customer_log``. Either side may
    come first, however late, so the join's state keeps both; it holds only activations and the tickets' columns
    used here. A ticket that meets several activations is written once for each, and the latest counts.
    """
    table = ChangeLogTable(spark, paths.table("early_tickets"), ["ticket_id"], EARLY_SCHEMA, order=["activated_at"])
    landed = lambda name: read_landing(spark, name, replace(paths, landing=f"{paths.landing}/{name}"))
    opened = (
        landed("tickets")
        .filter((F.col("category_id") != config.TECH_CHANGE_CATEGORY) & F.col("customer_code").isNotNull())
        .select("ticket_id", "system", "customer_code", "opened_at")
    )
    activated = (
        wholesale.activation_log_rows(landed("customer_log"))
        .join(customers.select("customer_id", "system", F.col("code").alias("customer_code")), "customer_id")
        .select("system", "customer_code", F.col("logged_at").alias("activated_at"))
        .dropDuplicates()
    )
    soon = "opened_at >= activated_at and opened_at <= activated_at + interval 720 hours"
    early = opened.join(activated, ["system", "customer_code"]).filter(soon)
    run_until_caught_up(early, paths.checkpoint, _sink(table), output_mode="append")
    return table.current()


ON_BOXES_SCHEMA = "device_id bigint, ticket_id bigint, system string, customer_code bigint, opened_at timestamp_ntz"
OUTAGES_SCHEMA = (
    "device_id bigint, outages array<struct<started_at timestamp_ntz, last_opened timestamp_ntz, tickets bigint, customers bigint>>"
)


def stream_box_outages(spark: SparkSession, paths: StreamPaths, port_history: DataFrame, ports: DataFrame, devices: DataFrame) -> DataFrame:
    """Likely outages, kept current as tickets land: several customers of a box calling within a day of each other.

    A late ticket may lengthen an outage or join two, so each batch works out anew all outages of the boxes that
    its tickets fall on, and a box's outages are stored as one row that replaces the one before.
    """
    on_boxes = ChangeLogTable(spark, paths.table("tickets_on_boxes"), ["device_id", "ticket_id"], ON_BOXES_SCHEMA)
    table = ChangeLogTable(spark, paths.table("box_outages"), ["device_id"], OUTAGES_SCHEMA)
    spans = cut_lineage(port_log.connected_spans(port_history, ports, devices))
    faults = read_landing(spark, "tickets", paths).filter(F.col("category_id") != config.TECH_CHANGE_CATEGORY)

    def sink(landed: DataFrame, batch_id: int) -> None:
        on_boxes.append(landed, batch_id)
        log = on_boxes.log()
        touched = log.filter(F.col("batch_id") == batch_id).select("device_id").distinct()
        found = port_log.box_outages(log.drop("batch_id").join(touched, "device_id", "left_semi"))
        outage = F.struct("started_at", "last_opened", "tickets", "customers")
        per_box = found.groupBy("device_id").agg(F.collect_list(outage).alias("outages"))
        table.append_and_maybe_compact(touched.join(per_box, "device_id", "left"), batch_id, COMPACT_EVERY)
        if COMPACT_EVERY and batch_id > 0 and batch_id % COMPACT_EVERY == 0:
            on_boxes.compact(batch_id)

    run_until_caught_up(port_log.tickets_on_boxes(faults, spans), paths.checkpoint, sink, output_mode="append")
    return table.current().select("device_id", F.inline("outages"))
