"""Construction works: finished tasks, their cards, descriptions and box lists.

A task is a finished work when it has no parent and its stage, a JSON pair
``[id, "name"]``, names the finished stage ignoring case and surrounding white
space. A work's description pivots its property rows (one row per property,
one value column per type) into typed text columns; its box list is a
comma-separated text of box labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreline import config
from fibreline.functions import decimal_text, is_finished_stage, stage_id, stage_name
from fibreline.operators import nearby, network

NAPS_LABEL = config.PROPERTY_LABELS["naps"]


def new_works(finished: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Finished works without a stored description: the works a sync still has to register."""
    registered = descriptions.select(F.col("card_id").try_cast("bigint").alias("task_id"))
    return finished.join(registered, "task_id", "left_anti")


def parse_task_stages(tasks: DataFrame) -> DataFrame:
    """task_id, stage_id, stage_name, is_root per task."""
    return tasks.select(
        "task_id",
        stage_id("stage").alias("stage_id"),
        stage_name("stage").alias("stage_name"),
        F.col("parent_id").isNull().alias("is_root"),
    )


def finished_works(tasks: DataFrame) -> DataFrame:
    """task_id, name of top-level tasks in the finished stage."""
    return tasks.filter(F.col("parent_id").isNull() & is_finished_stage("stage")).select(
        "task_id", "name"
    )


def card_rows(finished: DataFrame) -> DataFrame:
    """Card layout of finished works: list id and card id are the task id as text."""
    tid = decimal_text("task_id")
    return finished.select(
        tid.alias("list_id"),
        tid.alias("card_id"),
        F.lit(config.CARD_LIST_NAME).alias("list_name"),
        F.col("name").alias("card_name"),
    )


def usable_properties(props: DataFrame) -> DataFrame:
    """Property rows with a known, non-separator type."""
    return props.filter(F.col("type").isNotNull() & (F.col("type") != F.lit(config.SEPARATOR_TYPE)))


def _property_value(column: str) -> Column:
    if column == "tipo_obra":
        return F.coalesce("selection_label", "value_text")
    if column in ("geo", "naps"):
        return F.col("value_text")
    if column == "posteo":
        return F.col("value_boolean").cast("int").cast("string")
    if column == "fecha_presupuesto":
        return F.date_format("value_date", "yyyy-MM-dd")
    if column == "valor_presupuesto":
        return F.col("value_number").cast("string")
    raise KeyError(column)


def describe_tasks(tasks: DataFrame, props: DataFrame) -> DataFrame:
    """card_description rows for every task in ``tasks`` with a usable property.

    Each attribute is the greatest text value over rows with its exact label,
    so a budget of '9.00' beats '10.00'. Properties are aggregated per task
    before the join, so the join sees one row per task.
    """
    pivoted = usable_properties(props).groupBy("task_id").agg(
        *[
            F.max(F.when(F.col("label") == F.lit(label), _property_value(column))).alias(column)
            for column, label in config.PROPERTY_LABELS.items()
        ]
    )
    joined = tasks.select("task_id", "name").join(pivoted, "task_id")
    return joined.select(
        decimal_text("task_id").alias("card_id"),
        F.col("name").alias("nombre_obra"),
        "tipo_obra",
        "geo",
        F.lit(None).cast("string").alias("cantidad"),
        "posteo",
        "fecha_presupuesto",
        "valor_presupuesto",
        "naps",
        F.lit(None).cast("string").alias("solicitado_por"),
    )


def works_without_description(finished: DataFrame, props: DataFrame) -> DataFrame:
    """Finished works without any usable property; they are new on every run."""
    return finished.join(usable_properties(props).select("task_id"), "task_id", "left_anti")


def work_box_lists(finished: DataFrame, props: DataFrame) -> DataFrame:
    """task_id, naps: each finished work's box-list text, the greatest over its rows."""
    naps = (
        usable_properties(props)
        .filter(F.col("label") == F.lit(NAPS_LABEL))
        .groupBy("task_id")
        .agg(F.max("value_text").alias("naps"))
        .filter(F.col("naps").isNotNull())
    )
    return naps.join(finished.select("task_id"), "task_id", "left_semi")


def _items(naps: Column) -> Column:
    """Box-list items split on commas, spaces removed from each; an empty text gives no item."""
    return F.when(
        naps != F.lit(""),
        F.transform(F.split(naps, ",", -1), lambda item: F.replace(item, F.lit(" "), F.lit(""))),
    )


def card_nap_pairs(box_lists: DataFrame, id_col: str = "task_id") -> DataFrame:
    """card_id, nap for every item of every list, empty items and dots kept."""
    return box_lists.select(
        decimal_text(id_col).alias("card_id"), F.explode(_items(F.col("naps"))).alias("nap")
    )


def nap_labels(box_lists: DataFrame, id_col: str = "task_id") -> DataFrame:
    """card_id, nap for every non-empty item, dots, case and repeats kept."""
    return card_nap_pairs(box_lists, id_col).filter(F.col("nap") != F.lit(""))


def nap_registry_rows(box_lists: DataFrame, id_col: str = "task_id") -> DataFrame:
    """card_id, nap: distinct labels with dots removed, owned by the lowest work id."""
    items = box_lists.select(
        F.col(id_col).cast("bigint").alias("work_id"), F.explode(_items(F.col("naps"))).alias("nap")
    ).filter(F.col("nap") != F.lit(""))
    return (
        items.select("work_id", F.replace("nap", F.lit("."), F.lit("")).alias("nap"))
        .groupBy("nap")
        .agg(F.min("work_id").alias("work_id"))
        .select(decimal_text("work_id").alias("card_id"), "nap")
    )


def property_value_text() -> Column:
    """A property row's value as text: first non-null of its typed columns."""
    return F.coalesce(
        F.col("selection_label"),
        F.col("value_text"),
        F.col("value_boolean").cast("string"),
        F.date_format("value_date", "yyyy-MM-dd"),
        F.col("value_number").cast("string"),
    )


def property_conflicts(props: DataFrame) -> DataFrame:
    """(task_id, label) pairs whose usable rows carry two or more distinct values."""
    valued = usable_properties(props).select(
        "task_id", "label", property_value_text().alias("value")
    ).filter(F.col("value").isNotNull())
    return (
        valued.groupBy("task_id", "label")
        .agg(F.countDistinct("value").alias("value_count"), F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("value_count") >= 2)
    )


def budget_by_work_type(descriptions: DataFrame) -> DataFrame:
    amount = F.col("valor_presupuesto").try_cast("decimal(38,2)")
    grouped = descriptions.groupBy("tipo_obra").agg(
        F.count(F.lit(1)).alias("works"),
        F.count("valor_presupuesto").alias("budgeted"),
        F.sum(amount).cast("decimal(38,2)").alias("total_usd"),
    )
    return grouped.select(
        "tipo_obra",
        "works",
        "budgeted",
        "total_usd",
        F.when(F.col("budgeted") > 0, F.col("total_usd").cast("double") / F.col("budgeted")).alias(
            "avg_usd"
        ),
    )


def spare_ports_near_works(tasks: DataFrame, props: DataFrame, devices: DataFrame, ports: DataFrame, k: int = 3) -> DataFrame:
    """task_id, place, near_task_id, distance_m, free_ports: the finished works with free ports nearest to each unfinished one.

    A work stands where its description says; works without a readable position are left out.
    """
    lat, lon = nearby.coordinates("geo")
    placed = describe_tasks(tasks.filter("parent_id is null"), props).select(F.col("card_id").cast("bigint").alias("id"), lat.alias("lat"), lon.alias("lon"))
    finished = finished_works(tasks)
    free_by_label = (
        network.boxes(devices)
        .join(network.port_counts_by_device(ports).filter("free_ports > 0"), "device_id")
        .groupBy(F.col("label").alias("nap"))
        .agg(F.sum("free_ports").alias("free_ports"))
    )
    free = (
        nap_labels(work_box_lists(finished, props))
        .distinct()
        .join(free_by_label, "nap")
        .groupBy(F.col("card_id").cast("bigint").alias("near_id"))
        .agg(F.sum("free_ports").alias("free_ports"))
    )
    unfinished = placed.join(finished.select(F.col("task_id").alias("id")), "id", "left_anti")
    with_room = placed.join(free.select(F.col("near_id").alias("id")), "id", "left_semi")
    return nearby.nearest_places(unfinished, with_room, k).join(free, "near_id").select(
        F.col("id").alias("task_id"), "place", F.col("near_id").alias("near_task_id"), "distance_m", "free_ports"
    )
