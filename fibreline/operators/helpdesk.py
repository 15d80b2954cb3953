"""Help-desk tickets: technology changes and open backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fibreline.functions import first_of_month, is_resolved_tech_change, lower_median, strip_white_space


def _whole_hours(span: Column) -> Column:
    """Whole hours of a time span between local times, free of any time zone."""
    days, hours, minutes, seconds = (F.extract(F.lit(unit), span) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return F.floor(days * 24 + hours + (minutes * 60 + seconds) / 3600)


def tech_change_monthly(tickets: DataFrame) -> DataFrame:
    """Resolved technology-change tickets per system and month of closing, with median hours open."""
    t = tickets.filter(
        is_resolved_tech_change("category_id", "state") & F.col("closed_at").isNotNull()
    ).select(
        "system",
        first_of_month("closed_at").alias("month"),
        "customer_code",
        _whole_hours(F.col("closed_at") - F.col("opened_at")).alias("hours"),
    )
    return t.groupBy("system", "month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.countDistinct("customer_code").alias("customers"),
        lower_median("hours").cast("bigint").alias("median_hours"),
    )


def ticket_backlog(tickets: DataFrame, period_end) -> DataFrame:
    """Open tickets per system and category at ``period_end``, oldest and median age in days."""
    open_ = tickets.filter(
        F.col("closed_at").isNull() & ~F.lower(strip_white_space("state")).startswith("cerrado")
    ).select(
        "system",
        "category_id",
        "opened_at",
        F.datediff(F.lit(period_end).cast("date"), F.to_date("opened_at")).alias("age"),
    )
    return open_.groupBy("system", "category_id").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.min("opened_at").alias("oldest_opened"),
        lower_median("age").cast("int").alias("median_age_days"),
    )
