"""Which payment or credit note settled which bill, oldest first, without pairing them up.

Charges and credits of a customer are laid end to end by amount: each covers an interval between two
running totals. Where intervals of both kinds overlap, the credit settled the charge. All
interval ends are put in one order instead, and each piece between two neighbours belongs to the next charge
and the next credit, so the work follows the movements and not their pairs. Running totals and
orders are taken within parts of a customer, joined up by small tables of the parts, so an account with a
large share of all movements is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibreline.functions import first_of_month, signed_bill_amount
from fibreline.operators.billing import distinct_movements

#: Movements of one customer that a task orders at once, about.
PART_ROWS = 1_000_000


def _interval_ends(movements: DataFrame, as_of) -> DataFrame:
    """customer_id, side (charge or credit), movement_id, day, end: the running total up to each movement."""
    amount = F.when(F.col("kind") == "payment", -F.col("amount")).otherwise(signed_bill_amount("amount", "bill_type_id"))
    sized = (
        distinct_movements(movements)
        .filter(F.col("movement_date") <= F.lit(as_of).cast("date"))
        .withColumn("signed", amount)
        .filter("signed != 0")
        .select(
            "customer_id",
            F.when(F.col("signed") > 0, "charge").otherwise("credit").alias("side"),
            first_of_month("movement_date").alias("month"),
            "movement_id",
            F.col("movement_date").alias("day"),
            F.abs("signed").cast("decimal(38,2)").alias("value"),
        )
    )
    month = ["customer_id", "side", "month"]
    earlier = Window.partitionBy("customer_id", "side").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = sized.groupBy(*month).agg(F.sum("value").alias("value")).select(*month, F.sum("value").over(earlier).alias("before"))
    within = Window.partitionBy(*month).orderBy("day", "movement_id").rowsBetween(Window.unboundedPreceding, 0)
    end = F.coalesce("before", F.lit(0)) + F.sum("value").over(within)
    return sized.join(months, month).select("customer_id", "side", "movement_id", "day", end.cast("decimal(38,2)").alias("end"))


def settlements(movements: DataFrame, as_of, part_rows: int = PART_ROWS) -> DataFrame:
    """customer_id, charge_id, credit_id, settled, days for each charge and credit that share an amount.

    The nth cent of a customer's credits settles the nth cent of its charges. ``days`` is how long after the
    charge the credit came, negative when it was there before. Zero amounts take no part.
    """
    ends = _interval_ends(movements, as_of)
    sizes = ends.groupBy("customer_id").agg(F.max("end").alias("total"), F.ceil(F.count("*") / part_rows).alias("parts"))
    part = F.floor(F.col("end").cast("double") / F.col("total").cast("double") * F.col("parts"))
    of = lambda side: F.when(F.col("side") == side, F.struct("end", "movement_id", "day"))
    points = ends.join(sizes, "customer_id").select(
        "customer_id", part.alias("part"), "end", of("charge").alias("charge"), of("credit").alias("credit")
    )
    key = ["customer_id", "part"]
    own = points.groupBy(*key).agg(F.min("charge").alias("charge"), F.min("credit").alias("credit"), F.max("end").alias("end"))
    later = Window.partitionBy("customer_id").orderBy("part").rowsBetween(1, Window.unboundedFollowing)
    parts = own.select(
        *key,
        F.first("charge", ignorenulls=True).over(later).alias("later_charge"),
        F.first("credit", ignorenulls=True).over(later).alias("later_credit"),
        F.lag("end", 1).over(Window.partitionBy("customer_id").orderBy("part")).alias("part_start"),
    )
    is_credit = F.col("charge").isNull()
    order = Window.partitionBy(*key).orderBy("end", is_credit.desc())
    # The same order from its end back, so that a task keeps one row and not all that follow.
    back = Window.partitionBy(*key).orderBy(F.desc("end"), is_credit).rowsBetween(Window.unboundedPreceding, 0)
    latest = lambda side: F.last(side, ignorenulls=True).over(back)
    pieces = points.select(
        *key, "end", F.lag("end").over(order).alias("start"), latest("charge").alias("charge"), latest("credit").alias("credit")
    )
    met = pieces.join(parts, key).select(
        "customer_id",
        F.coalesce("charge", "later_charge").alias("charge"),
        F.coalesce("credit", "later_credit").alias("credit"),
        (F.col("end") - F.coalesce("start", "part_start", F.lit(0))).cast("decimal(38,2)").alias("settled"),
    )
    return met.filter("settled > 0 and charge is not null and credit is not null").select(
        "customer_id",
        F.col("charge.movement_id").alias("charge_id"),
        F.col("credit.movement_id").alias("credit_id"),
        "settled",
        F.datediff("credit.day", "charge.day").alias("days"),
    )
