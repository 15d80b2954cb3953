"""Official dollar quotes: payload parsing, the date-keyed rate table and its uses.

Payloads land as raw JSON text. A payload is a quote when it is a JSON object
whose ``fecha`` is a ``yyyy-MM-dd`` text naming a real date and whose
``compra`` and ``venta`` are numbers or null. Rates are read from the parsed
JSON as exact decimals, so rounding to four places is half-up on the digits
the service sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibreline.functions import first_of_month, strict_json

RATE_TYPE = "decimal(18,4)"
_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


def _number_or_null(v: Column, field: str) -> Column:
    t = F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))
    return t.isNull() | (t == F.lit("VOID")) | t.rlike(_NUMBER_TYPE)


def _rate(v: Column, field: str) -> Column:
    t = F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))
    return F.when(t.rlike(_NUMBER_TYPE), F.try_variant_get(v, f"$.{field}", RATE_TYPE))


def parse_quotes(fx_quotes: DataFrame) -> DataFrame:
    """fetched_at, payload, fecha, compra, venta, valid for every landed payload."""
    v = strict_json("payload")
    parsed = fx_quotes.select("fetched_at", "payload", v.alias("v"))
    v = F.col("v")
    fecha_type = F.schema_of_variant(F.variant_get(v, "$.fecha", "variant"))
    fecha_text = F.variant_get(v, "$.fecha", "string")
    fecha = F.when(
        (fecha_type == F.lit("STRING")) & fecha_text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.try_to_date(fecha_text, "yyyy-MM-dd"),
    )
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    valid = F.coalesce(
        is_object & fecha.isNotNull() & _number_or_null(v, "compra") & _number_or_null(v, "venta"),
        F.lit(False),
    )
    return parsed.select(
        "fetched_at",
        "payload",
        F.when(valid, fecha).alias("fecha"),
        F.when(valid, _rate(v, "compra")).alias("compra"),
        F.when(valid, _rate(v, "venta")).alias("venta"),
        valid.alias("valid"),
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """fecha, fetched_at, payload, compra, venta: per date the quote fetched last, ties to the greatest text."""
    last = F.max(F.struct("fetched_at", "payload", "compra", "venta")).alias("w")
    return quotes.groupBy("fecha").agg(last).select("fecha", "w.*")


def latest_rates(parsed: DataFrame) -> DataFrame:
    """fecha, compra, venta of each date's latest valid quote."""
    return latest_quotes(parsed.filter("valid")).select("fecha", "compra", "venta")


def monthly_average(rates: DataFrame) -> DataFrame:
    return rates.groupBy(first_of_month("fecha").alias("month")).agg(
        F.count(F.lit(1)).alias("quoted_days"),
        F.avg(F.col("compra").cast("double")).alias("avg_compra"),
        F.avg(F.col("venta").cast("double")).alias("avg_venta"),
        F.min("venta").alias("min_venta"),
        F.max("venta").alias("max_venta"),
    )


def rates_in_force(rates: DataFrame, days: DataFrame) -> DataFrame:
    """day, venta: for each day of ``days`` the latest non-null sell rate on or before it.

    An as-of lookup turned into an equi-join key: callers join on ``day``.
    The window runs over distinct days only, so its size follows the span of
    the calendar, not the data volume.
    """
    quoted = rates.filter(F.col("venta").isNotNull()).select(F.col("fecha").alias("day"), "venta")
    axis = days.select("day").union(quoted.select("day")).distinct()
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return axis.join(quoted, "day", "left").select("day", F.last("venta", ignorenulls=True).over(w).alias("venta"))


def series_gaps(rates: DataFrame) -> DataFrame:
    """Weekdays strictly inside the series without a valid sell rate, with their fallback date."""
    inner = rates.agg(F.date_add(F.min("fecha"), 1).alias("s"), F.date_sub(F.max("fecha"), 1).alias("e"))
    days = inner.filter(F.col("s") <= F.col("e")).select(F.explode(F.sequence("s", "e")).alias("day"))
    quoted = rates.filter(F.col("venta").isNotNull()).select(F.col("fecha").alias("day"), F.col("fecha").alias("q"))
    axis = days.unionByName(quoted.select("day")).distinct()
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    marked = axis.join(quoted, "day", "left").select(
        "day", "q", F.last("q", ignorenulls=True).over(w).alias("fallback")
    )
    missing = marked.join(days, "day", "left_semi").filter(F.dayofweek("day").between(2, 6) & F.col("q").isNull())
    return missing.select(
        F.col("day").alias("fecha"),
        F.col("fallback").alias("fallback_fecha"),
        F.datediff("day", "fallback").alias("days_back"),
    )


def trend_fit(rates: DataFrame, origin) -> DataFrame:
    """Least-squares fit of log(venta) on days since ``origin``, as one aggregate row."""
    pts = rates.filter(F.col("venta") > 0).select(
        F.datediff("fecha", F.lit(origin).cast("date")).cast("double").alias("x"),
        F.log(F.col("venta").cast("double")).alias("y"),
    )
    s = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    slope = F.col("cxy") / F.col("vx")
    return s.select(
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        (F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
        (F.exp(slope) - 1).alias("daily_growth"),
    )
