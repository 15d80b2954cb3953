"""Reports on the official dollar quote series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline import config
from fibreline.operators import billing, fx
from fibreline.sources.extracts import Extracts


def parse_fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed quote payload parsed into date, buy and sell rate, with a validity flag."""
    parsed = fx.parse_quotes(Extracts(spark, data_dir).fx_quotes)
    return parsed.select("fetched_at", "fecha", "compra", "venta", "valid")


def rate_series(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The date-keyed rate table from all landed payloads (one date when ``run_date`` is given)."""
    rates = fx.latest_rates(fx.parse_quotes(Extracts(spark, data_dir).fx_quotes))
    if run_date is not None:
        rates = rates.filter(F.col("fecha") == F.date_sub(F.lit(run_date).cast("date"), 1))
    return rates


RATES_CTE = r"""
parsed AS (
  SELECT fetched_at, payload, TRY_CAST(payload AS JSON) AS j FROM fx_quotes
),
typed AS (
  SELECT fetched_at, payload,
    json_type(j) = 'OBJECT'
      AND json_type(j, '$.fecha') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(j, '$.fecha'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_STRPTIME(json_extract_string(j, '$.fecha'), '%Y-%m-%d') IS NOT NULL
      AND coalesce(json_type(j, '$.compra'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
      AND coalesce(json_type(j, '$.venta'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS ok,
    j
  FROM parsed
),
quotes AS (
  SELECT fetched_at, payload, coalesce(ok, false) AS valid,
    CASE WHEN ok THEN CAST(TRY_STRPTIME(json_extract_string(j, '$.fecha'), '%Y-%m-%d') AS DATE) END AS fecha,
    CASE WHEN ok THEN CAST(CAST(json_extract_string(j, '$.compra') AS DECIMAL(38,10)) AS DECIMAL(18,4)) END AS compra,
    CASE WHEN ok THEN CAST(CAST(json_extract_string(j, '$.venta') AS DECIMAL(38,10)) AS DECIMAL(18,4)) END AS venta
  FROM typed
),
rates AS (
  SELECT fecha, compra, venta FROM (
    SELECT *, row_number() OVER (PARTITION BY fecha ORDER BY fetched_at DESC, payload DESC) AS rn
    FROM quotes WHERE valid) WHERE rn = 1
)"""

PARSE_FX_QUOTES_SQL = f"WITH {RATES_CTE} SELECT fetched_at, fecha, compra, venta, valid FROM quotes"

LOAD_FX_RATES_SQL = f"WITH {RATES_CTE} SELECT fecha, compra, venta FROM rates"


def fx_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly average buy and sell rates, quoted days and sell-rate range."""
    return fx.monthly_average(rate_series(spark, data_dir))


FX_MONTHLY_AVERAGE_SQL = f"""WITH {RATES_CTE}
SELECT date_trunc('month', fecha)::DATE AS month, count(*) AS quoted_days,
       avg(CAST(compra AS DOUBLE)) AS avg_compra, avg(CAST(venta AS DOUBLE)) AS avg_venta,
       min(venta) AS min_venta, max(venta) AS max_venta
FROM rates GROUP BY 1"""


def fx_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays without a valid quote and the date a conversion falls back to."""
    return fx.series_gaps(rate_series(spark, data_dir))


FX_SERIES_GAPS_SQL = f"""WITH {RATES_CTE},
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT min(fecha) AS lo, max(fecha) AS hi FROM rates) b, range(b.lo, b.hi, INTERVAL 1 DAY) t(d)
  WHERE CAST(d AS DATE) > b.lo
)
SELECT day AS fecha,
       (SELECT max(fecha) FROM rates r WHERE r.fecha < day AND r.venta IS NOT NULL) AS fallback_fecha,
       CAST(day - (SELECT max(fecha) FROM rates r WHERE r.fecha < day AND r.venta IS NOT NULL) AS INTEGER) AS days_back
FROM days
WHERE isodow(day) <= 5 AND day NOT IN (SELECT fecha FROM rates WHERE venta IS NOT NULL)"""


def fx_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-linear trend of the official sell rate over time."""
    return fx.trend_fit(rate_series(spark, data_dir), config.FX_TREND_ORIGIN)


FX_TREND_FIT_SQL = f"""WITH {RATES_CTE},
pts AS (SELECT CAST(fecha - DATE '2019-01-01' AS DOUBLE) AS x, ln(CAST(venta AS DOUBLE)) AS y FROM rates WHERE venta > 0)
SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
       exp(regr_slope(y, x)) - 1 AS daily_growth
FROM pts"""


def billing_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net billing per billing system in local currency and in dollars.

    Bills are first reduced to one row per system and day; each day takes the
    sell rate in force on it (the latest quote on or before it), so the as-of
    lookup runs over days, not over bills.
    """
    x = Extracts(spark, data_dir)
    rates = rate_series(spark, data_dir)
    daily = billing.daily_totals(x.movements).filter(F.col("bills") > 0)
    per_day = daily.join(x.customers.select("customer_id", "system"), "customer_id", "left").groupBy(
        "system", "movement_date"
    ).agg(F.sum("net_billed").alias("net"), F.sum("bills").alias("bills"))
    in_force = fx.rates_in_force(rates, per_day.select(F.col("movement_date").alias("day")))
    joined = per_day.join(in_force.select(F.col("day").alias("movement_date"), "venta"), "movement_date", "left")
    return joined.groupBy(F.trunc("movement_date", "month").alias("month"), "system").agg(
        F.sum("net").cast("decimal(38,2)").alias("net_local"),
        F.sum(F.when(F.col("venta").isNotNull(), F.col("net").cast("double") / F.col("venta").cast("double"))).alias(
            "net_usd"
        ),
        F.coalesce(F.sum(F.when(F.col("venta").isNull(), F.col("bills"))), F.lit(0)).cast("bigint").alias("unconverted"),
    )


BILLING_IN_USD_SQL = f"""WITH {RATES_CTE},
mv AS (SELECT DISTINCT movement_id, customer_id, kind, bill_type_id, amount, movement_date FROM movements),
bills AS (
  SELECT m.movement_date, c.system,
         CASE WHEN coalesce(m.bill_type_id IN (4, 8, 11, 15, 17), false) THEN -m.amount ELSE m.amount END AS amt
  FROM mv m LEFT JOIN customers c ON c.customer_id = m.customer_id WHERE m.kind = 'bill'
),
quoted AS (SELECT fecha, venta FROM rates WHERE venta IS NOT NULL),
conv AS (SELECT b.*, q.venta FROM bills b ASOF LEFT JOIN quoted q ON b.movement_date >= q.fecha)
SELECT date_trunc('month', movement_date)::DATE AS month, system,
       CAST(sum(amt) AS DECIMAL(38,2)) AS net_local,
       sum(CASE WHEN venta IS NOT NULL THEN CAST(amt AS DOUBLE) / CAST(venta AS DOUBLE) END) AS net_usd,
       count(CASE WHEN venta IS NULL THEN 1 END) AS unconverted
FROM conv GROUP BY 1, 2"""
