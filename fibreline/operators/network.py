"""Network inventory: access boxes, their ports, occupancy and owners.

Occupancy is counted per (box label, capacity) over devices of any type, as
the inventory tool groups it; ports are first reduced per device so the later
joins see one row per device, not per port.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreline import config
from fibreline.functions import brand_of_seal, busy_port, clean_code, decimal_text, free_port


def numeric_port_ids(ledger: DataFrame) -> DataFrame:
    """port_id: ledger ids that are all digits, as integers."""
    return ledger.select(F.col("id").rlike(r"\A[0-9]+\z").alias("ok"), F.col("id")).filter("ok").select(
        F.col("id").try_cast("bigint").alias("port_id")
    ).filter(F.col("port_id").isNotNull())


def boxes(devices: DataFrame) -> DataFrame:
    """Devices that are access boxes."""
    return devices.filter(F.col("type_id") == F.lit(config.BOX_TYPE_ID))


def port_counts_by_device(ports: DataFrame) -> DataFrame:
    """device_id, ports, known (non-null state), busy, free and unknown port counts."""
    return ports.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("ports"),
        F.count("state").alias("known_ports"),
        F.count(F.when(busy_port("state"), 1)).alias("busy_ports"),
        F.count(F.when(free_port("state"), 1)).alias("free_ports"),
        F.count(F.when(F.col("state").isNull(), 1)).alias("unknown_ports"),
    )


def occupancy_groups(devices: DataFrame, ports: DataFrame) -> DataFrame:
    """nap, bocas, ocupacion per (label, capacity) over devices of any type.

    Only ports with a known state take part; a group exists when it has one.
    """
    per_device = port_counts_by_device(ports).filter(F.col("known_ports") > 0)
    return (
        devices.select("device_id", F.col("label").alias("nap"), F.col("capacity").alias("bocas"))
        .join(per_device, "device_id")
        .groupBy("nap", "bocas")
        .agg(F.sum("busy_ports").cast("bigint").alias("ocupacion"))
    )


def label_occupancy(devices: DataFrame, ports: DataFrame) -> DataFrame:
    """nap, ocupacion: the greatest group count of each label."""
    return occupancy_groups(devices, ports).groupBy("nap").agg(F.max("ocupacion").alias("ocupacion"))


def box_capacity(devices: DataFrame) -> DataFrame:
    """nap, bocas: the greatest capacity among access boxes with the label (null if all null)."""
    return boxes(devices).groupBy(F.col("label").alias("nap")).agg(F.max("capacity").alias("bocas"))


def label_refresh(devices: DataFrame, ports: DataFrame) -> DataFrame:
    """nap, bocas, ocupacion for every access-box label: what a refresh writes."""
    return box_capacity(devices).join(label_occupancy(devices, ports), "nap", "left").select(
        "nap", "bocas", F.coalesce("ocupacion", F.lit(0).cast("bigint")).alias("ocupacion")
    )


def nap_port_detail(devices: DataFrame, ports: DataFrame) -> DataFrame:
    """Port-level detail of access boxes, one row per (port, occupancy group of its label)."""
    box = boxes(devices).select("device_id", F.col("label").alias("nap"), F.col("capacity").alias("bocas"))
    with_ports = box.join(
        ports.select("device_id", "port_id", "seal", "customer_code"), "device_id", "left"
    )
    groups = occupancy_groups(devices, ports).select("nap", F.col("ocupacion"))
    return with_ports.join(groups, "nap", "left").select(
        "nap",
        "bocas",
        F.coalesce("ocupacion", F.lit(0).cast("bigint")).alias("ocupacion"),
        "port_id",
        clean_code("customer_code").alias("cliente"),
        F.col("seal").alias("precinto"),
    )


def inventory_rows(
    devices: DataFrame, ports: DataFrame, labels: DataFrame, occupancy: DataFrame | None = None
) -> DataFrame:
    """Ports of access boxes whose label is in ``labels.nap``, one row per port.

    ocupacion is the greatest group count of the label, 0 without a group; ``occupancy`` (nap,
    ocupacion) gives the counts if they are known already.
    """
    wanted = labels.select("nap").distinct()
    box = (
        boxes(devices)
        .select("device_id", F.col("label").alias("nap"), F.col("capacity").alias("bocas"))
        .join(wanted, "nap", "left_semi")
    )
    counts = label_occupancy(devices, ports) if occupancy is None else occupancy.select("nap", "ocupacion")
    occupancy = counts.join(wanted, "nap", "left_semi")
    return (
        box.join(ports.select("device_id", "port_id", "seal", "customer_code"), "device_id")
        .join(occupancy, "nap", "left")
        .select(
            decimal_text("port_id").alias("id"),
            "nap",
            "bocas",
            F.coalesce("ocupacion", F.lit(0).cast("bigint")).alias("ocupacion"),
            F.col("seal").alias("precinto"),
            clean_code("customer_code").alias("codigo_cliente"),
        )
    )


def box_fill(devices: DataFrame, ports: DataFrame) -> DataFrame:
    """Ports present, busy, free and unknown per access box, against its capacity."""
    counts = port_counts_by_device(ports)
    joined = boxes(devices).select("device_id", F.col("label").alias("nap"), "capacity").join(
        counts, "device_id", "left"
    )
    zero = F.lit(0).cast("bigint")
    busy = F.coalesce("busy_ports", zero)
    return joined.select(
        "device_id",
        "nap",
        "capacity",
        F.coalesce("ports", zero).alias("ports"),
        busy.alias("busy_ports"),
        F.coalesce("free_ports", zero).alias("free_ports"),
        F.coalesce("unknown_ports", zero).alias("unknown_ports"),
        F.when(F.col("capacity") != 0, busy.cast("double") / F.col("capacity")).alias("fill_ratio"),
    )


def shared_box_labels(devices: DataFrame) -> DataFrame:
    """Labels carried by two or more devices, with their distinct capacities."""
    per_label = devices.groupBy(F.col("label").alias("nap")).agg(
        F.count(F.lit(1)).alias("device_count"),
        F.count(F.when(F.col("type_id") == F.lit(config.BOX_TYPE_ID), 1)).alias("box_count"),
    ).filter(F.col("device_count") >= 2)
    capacities = (
        devices.filter(F.col("capacity").isNotNull())
        .select(F.col("label").alias("nap"), "capacity")
        .distinct()
        .join(per_label.select("nap"), "nap", "left_semi")
        .groupBy("nap")
        .agg(F.array_sort(F.collect_list("capacity")).alias("capacities"))
    )
    return per_label.join(capacities, "nap", "left").select(
        "nap",
        "device_count",
        "box_count",
        F.coalesce("capacities", F.array().cast("array<int>")).alias("capacities"),
    )


def port_brand_codes(ports: DataFrame) -> DataFrame:
    """Distinct (codigo_cliente, brand) of ports with a digits-only code and a seal."""
    return (
        ports.select(clean_code("customer_code").alias("codigo_cliente"), brand_of_seal("seal").alias("brand"))
        .filter(F.col("codigo_cliente").isNotNull() & F.col("brand").isNotNull())
        .distinct()
    )


def box_card_owner(devices: DataFrame, ports: DataFrame, labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """nap, card_id: each loaded box label owned by the lowest work id listing it."""
    loaded = (
        boxes(devices)
        .join(ports.select("device_id").distinct(), "device_id", "left_semi")
        .select(F.col("label").alias("nap"))
        .distinct()
        .join(labels.select("nap").distinct(), "nap", "left_semi")
    )
    owners = (
        pairs.filter(F.col("nap") != F.lit(""))
        .groupBy("nap")
        .agg(F.min(F.col("card_id").cast("bigint")).alias("owner"))
    )
    return loaded.join(owners, "nap").select("nap", decimal_text("owner").alias("card_id"))


def work_fill_summary(box_lists_labels: DataFrame, devices: DataFrame, ports: DataFrame) -> DataFrame:
    """Per finished work: labels listed and found, and ports and busy ports of found boxes."""
    listed = box_lists_labels.select("card_id", "nap").distinct()
    per_label = (
        boxes(devices)
        .select("device_id", F.col("label").alias("nap"))
        .join(port_counts_by_device(ports), "device_id", "left")
        .groupBy("nap")
        .agg(
            F.coalesce(F.sum("ports"), F.lit(0)).cast("bigint").alias("ports"),
            F.coalesce(F.sum("busy_ports"), F.lit(0)).cast("bigint").alias("busy_ports"),
        )
        .withColumn("found", F.lit(1))
    )
    summary = (
        listed.join(per_label, "nap", "left")
        .groupBy("card_id")
        .agg(
            F.count(F.lit(1)).alias("labels_listed"),
            F.count("found").alias("labels_found"),
            F.coalesce(F.sum("ports"), F.lit(0)).cast("bigint").alias("ports"),
            F.coalesce(F.sum("busy_ports"), F.lit(0)).cast("bigint").alias("busy_ports"),
        )
    )
    return summary.select(
        "card_id",
        "labels_listed",
        "labels_found",
        "ports",
        "busy_ports",
        F.when(F.col("ports") > 0, F.col("busy_ports").cast("double") / F.col("ports")).alias("fill_ratio"),
    )


def unknown_box_labels(labels: DataFrame, devices: DataFrame, ports: DataFrame) -> DataFrame:
    """Labels in ``labels`` (card_id, nap) that no access box has, with the label probably meant.

    Labels are alike if they are equal without spaces, dots and case. ``missing_ports`` counts the
    ports of the suggested label that no listed label covers.
    """
    alike = lambda name: F.upper(F.regexp_replace(name, "[ .]", ""))
    listed = labels.groupBy("nap").agg(F.countDistinct("card_id").alias("works"))
    box = boxes(devices).filter(F.col("label").isNotNull())
    known = box.select(F.col("label").alias("nap")).distinct()
    suggestions = known.groupBy(alike("nap").alias("form")).agg(F.count("*").alias("candidates"), F.min("nap").alias("suggested"))
    uncovered = (
        ports.join(box.select("device_id", F.col("label").alias("suggested")), "device_id")
        .groupBy("suggested")
        .agg(F.count("*").alias("missing_ports"))
        .join(listed.select(F.col("nap").alias("suggested")), "suggested", "left_anti")
    )
    unknown = listed.join(known, "nap", "left_anti").withColumn("form", F.when(alike("nap") != "", alike("nap")))
    return unknown.join(suggestions, "form", "left").join(uncovered, "suggested", "left").select(
        "nap",
        "works",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "suggested",
        F.coalesce("missing_ports", F.lit(0)).alias("missing_ports"),
    )
