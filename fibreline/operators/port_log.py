"""What the log of port changes tells about the past: occupancy, connections, and tickets by box.

A port's values hold from one log record to the next; of several records at one instant the
greatest change id counts. Repeated records are equal rows and change nothing here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibreline.functions import brand_of_seal, busy_port, code_value, first_of_month
from fibreline.operators.network import boxes


def _box_ports(ports: DataFrame, devices: DataFrame) -> DataFrame:
    return ports.select("port_id", "device_id").distinct().join(boxes(devices).select("device_id").distinct(), "device_id")


def box_occupancy_by_month(port_history: DataFrame, ports: DataFrame, devices: DataFrame) -> DataFrame:
    """device_id, month, nap, ports, busy_ports, taken, released at the end of each month.

    The log is reduced to one row per port and month before anything is joined or sorted. Boxes
    have a row for every month from their first record to the log's last month.
    """
    month = first_of_month(F.col("changed_at").cast("date"))
    busy = F.coalesce(busy_port("state"), F.lit(False)).cast("int")
    last = F.max(F.struct("changed_at", "change_id", busy.alias("busy"))).alias("last")
    month_ends = port_history.groupBy("port_id", month.alias("month")).agg(last).select("port_id", "month", "last.busy")
    of_port = Window.partitionBy("port_id").orderBy("month")
    before = F.lag("busy").over(of_port)
    moves = month_ends.select(
        "port_id", "month", before.isNull().cast("int").alias("new"), (F.col("busy") - F.coalesce(before, F.lit(0))).alias("move")
    )
    changes = moves.join(_box_ports(ports, devices), "port_id").groupBy("device_id", "month").agg(
        F.sum("new").alias("new"),
        F.count(F.when(F.col("move") > 0, 1)).alias("taken"),
        F.count(F.when(F.col("move") < 0, 1)).alias("released"),
    )
    log_end = port_history.agg(F.max(month)).scalar()
    calendar = changes.groupBy("device_id").agg(F.min("month").alias("first")).select(
        "device_id", F.explode(F.sequence("first", log_end, F.expr("interval 1 month"))).alias("month")
    )
    so_far = Window.partitionBy("device_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(changes, ["device_id", "month"], "left").na.fill(0, ["new", "taken", "released"])
    return filled.join(boxes(devices).select("device_id", F.col("label").alias("nap")), "device_id").select(
        "device_id",
        "month",
        "nap",
        F.sum("new").over(so_far).alias("ports"),
        F.sum(F.col("taken") - F.col("released")).over(so_far).alias("busy_ports"),
        "taken",
        "released",
    )


def connected_spans(port_history: DataFrame, ports: DataFrame, devices: DataFrame) -> DataFrame:
    """device_id, system, customer_code, since, until: when a box had a port of a customer.

    The spans of one customer on one box neither overlap nor touch, however many ports they had
    there. A span that still lasts has no ``until``.
    """
    of_port = Window.partitionBy("port_id").orderBy("changed_at", "change_id")
    held = (
        port_history.distinct()
        .select(
            "port_id",
            brand_of_seal("seal").alias("system"),
            code_value("customer_code").alias("customer_code"),
            F.col("changed_at").alias("since"),
            F.lead("changed_at").over(of_port).alias("until"),
        )
        .filter("system is not null and customer_code is not null and (until is null or until > since)")
        .join(_box_ports(ports, devices), "port_id")
    )
    edges = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))))
    customer = ["device_id", "system", "customer_code"]
    steps = held.select(*customer, edges.alias("edge")).select(*customer, "edge.*").filter("at is not null")
    in_time = Window.partitionBy(*customer).orderBy("at")
    held = steps.groupBy(*customer, "at").agg(F.sum("step").alias("step")).withColumn("held", F.sum("step").over(in_time) > 0)
    turns = held.withColumn("was", F.lag("held", 1, False).over(in_time)).filter("held != was")
    return turns.select(*customer, F.col("at").alias("since"), F.lead("at").over(in_time).alias("until"), "held").filter("held").drop("held")


def customer_connections(port_history: DataFrame, ports: DataFrame, devices: DataFrame) -> DataFrame:
    """system, customer_code, device_id, connected_at, disconnected_at, previous_device_id: stays on access boxes.

    A customer's stays are put in the order in which they began; a stay whose ``previous_device_id`` is
    another box is a move or a further connection, and one that ended without a later one a loss.
    """
    customer = ["system", "customer_code"]
    stays = Window.partitionBy(*customer).orderBy("since", "device_id")
    return connected_spans(port_history, ports, devices).select(
        *customer,
        "device_id",
        F.col("since").alias("connected_at"),
        F.col("until").alias("disconnected_at"),
        F.lag("device_id").over(stays).alias("previous_device_id"),
    )


def tickets_by_box(tickets: DataFrame, port_history: DataFrame, ports: DataFrame, devices: DataFrame) -> DataFrame:
    """device_id, nap, tickets, customers, last_opened for every access box.

    A ticket falls on the boxes where its customer had a port when it was opened. Spans and tickets
    are never paired: the tickets of a span are those opened before its end less those before its
    start, both read from running totals. The totals run within a month and over months, so a
    customer with very many tickets is still spread over tasks.
    """
    customer = ["system", "customer_code"]
    month = first_of_month(F.col("at").cast("date")).alias("month")
    opened = (
        tickets.filter("customer_code is not null")
        .groupBy(*customer, F.col("opened_at").alias("at"))
        .agg(F.count("*").alias("n"))
        .select(*customer, "at", month, "n")
    )
    end = F.coalesce("until", F.lit("9999-12-31").cast("timestamp_ntz"))
    edges = F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(-1).alias("sign"), F.lit(None).cast("timestamp_ntz").alias("since")),
        F.struct(end.alias("at"), F.lit(1).alias("sign"), F.col("since").alias("since")),
    ))
    points = (
        connected_spans(port_history, ports, devices)
        .select("device_id", *customer, edges.alias("edge"))
        .select("device_id", *customer, "edge.*")
        .withColumn("month", month)
    )
    earlier = Window.partitionBy(*customer).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (
        opened.select(*customer, "month", "n", "at")
        .unionByName(points.select(*customer, "month").distinct(), allowMissingColumns=True)
        .groupBy(*customer, "month")
        .agg(F.sum("n").alias("n"), F.max("at").alias("at"))
        .select(*customer, "month", F.sum("n").over(earlier).alias("n_earlier"), F.max("at").over(earlier).alias("at_earlier"))
    )
    # Points come before the tickets of the same instant, so only tickets opened before a point count.
    within = Window.partitionBy(*customer, "month").orderBy("at", F.col("sign").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    opened_at = F.when(F.col("sign").isNull(), F.col("at"))
    counted = (
        points.unionByName(opened, allowMissingColumns=True)
        .withColumn("n", F.sum("n").over(within))
        .withColumn("last", F.max(opened_at).over(within))
        .filter("sign is not null")
        .join(months, [*customer, "month"])
        .withColumn("n", F.coalesce("n", F.lit(0)) + F.coalesce("n_earlier", F.lit(0)))
        .withColumn("last", F.coalesce("last", "at_earlier"))
    )
    per_customer = counted.groupBy("device_id", *customer).agg(
        F.sum(F.col("sign") * F.col("n")).alias("n"), F.max(F.when(F.col("last") >= F.col("since"), F.col("last"))).alias("last")
    )
    per_box = per_customer.filter("n > 0").groupBy("device_id").agg(
        F.sum("n").alias("tickets"), F.count("*").alias("customers"), F.max("last").alias("last_opened")
    )
    return boxes(devices).select("device_id", F.col("label").alias("nap")).join(per_box, "device_id", "left").select(
        "device_id", "nap", F.coalesce("tickets", F.lit(0)).alias("tickets"), F.coalesce("customers", F.lit(0)).alias("customers"), "last_opened"
    )


def tickets_on_boxes(tickets: DataFrame, spans: DataFrame) -> DataFrame:
    """device_id, ticket_id, system, customer_code, opened_at: each ticket on the boxes its customer was connected to.

    ``spans`` is a result of ``connected_spans``. Works on a stream of tickets too.
    """
    open_then = (F.col("opened_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("opened_at") < F.col("until")))
    return (
        tickets.select("ticket_id", "system", "customer_code", "opened_at")
        .join(spans, ["system", "customer_code"])
        .filter(open_then)
        .select("device_id", "ticket_id", "system", "customer_code", "opened_at")
    )


def box_outages(on_boxes: DataFrame) -> DataFrame:
    """device_id, started_at, last_opened, tickets, customers: runs of tickets of several customers on one box.

    A run goes on as long as the next ticket is opened within a day. ``on_boxes`` is a result of
    ``tickets_on_boxes``; repeated rows count once.
    """
    in_time = Window.partitionBy("device_id").orderBy("opened_at")
    starts = F.coalesce(F.col("opened_at") > F.lag("opened_at").over(in_time) + F.expr("interval 24 hours"), F.lit(True))
    runs = on_boxes.distinct().withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(in_time))
    per_customer = runs.groupBy("device_id", "run", "system", "customer_code").agg(
        F.min("opened_at").alias("started_at"), F.max("opened_at").alias("last_opened"), F.count("*").alias("tickets")
    )
    per_run = per_customer.groupBy("device_id", "run").agg(
        F.min("started_at").alias("started_at"), F.max("last_opened").alias("last_opened"), F.sum("tickets").alias("tickets"), F.count("*").alias("customers")
    )
    return per_run.filter("customers > 1").drop("run")
