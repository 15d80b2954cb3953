"""Reports on help-desk tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibreline import config
from fibreline.operators import helpdesk
from fibreline.sources.extracts import Extracts


def tech_change_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved technology-change tickets per system and month of closing."""
    return helpdesk.tech_change_monthly(Extracts(spark, data_dir).tickets)


TECH_CHANGE_MONTHLY_SQL = r"""
SELECT system, date_trunc('month', closed_at)::DATE AS month, count(*) AS tickets,
       count(DISTINCT customer_code) AS customers,
       CAST(quantile_disc(floor((epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0), 0.5) AS BIGINT) AS median_hours
FROM tickets
WHERE category_id = 137 AND state = 'cerrado (resuelto)' AND closed_at IS NOT NULL
GROUP BY 1, 2"""


def ticket_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tickets per system and category at the end of the period, with their age."""
    return helpdesk.ticket_backlog(Extracts(spark, data_dir).tickets, config.PERIOD_END)


TICKET_BACKLOG_SQL = r"""
SELECT system, category_id, count(*) AS open_tickets, min(opened_at) AS oldest_opened,
       CAST(quantile_disc(DATE '2026-12-28' - CAST(opened_at AS DATE), 0.5) AS INTEGER) AS median_age_days
FROM tickets
WHERE closed_at IS NULL AND NOT starts_with(lower(regexp_replace(state, '^\s+|\s+$', '', 'g')), 'cerrado')
GROUP BY system, category_id"""
