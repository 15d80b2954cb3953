"""Wholesale registrations of ports by operators, and activation dates.

An operator registration is keyed by the connector (port) it reserves. When a
connector carries several installed registrations, the greatest by
(date_from, date_cancel, company) wins, nulls lowest, as a max over a struct:
the aggregate combines map-side, so a heavily used operator or connector
never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fibreline import config
from fibreline.functions import (
    brand_of_seal,
    clean_code,
    code_value,
    decimal_text,
    first_of_month,
    is_installed,
    lower_median,
)


def installed(registrations: DataFrame) -> DataFrame:
    return registrations.filter(is_installed("state"))


def installed_reservations(registrations: DataFrame, ports: DataFrame) -> DataFrame:
    """Installed registrations whose connector id or item id is a known port, with how they matched.

    The OR is two equi-joins against the distinct port ids instead of one
    join on a disjunction, which would be a nested loop.
    """
    port_ids = ports.select(F.col("port_id")).distinct()
    regs = installed(registrations).select(
        "registration_id", "connector_id", "item_id", "company", "date_from", "date_cancel"
    )
    by_connector = port_ids.select(F.col("port_id").alias("connector_id"), F.lit(True).alias("__c"))
    by_item = port_ids.select(F.col("port_id").alias("item_id"), F.lit(True).alias("__i"))
    joined = regs.join(by_connector, "connector_id", "left").join(by_item, "item_id", "left")
    c, i = F.col("__c").isNotNull(), F.col("__i").isNotNull()
    return joined.filter(c | i).select(
        "registration_id",
        "connector_id",
        "item_id",
        "company",
        "date_from",
        "date_cancel",
        F.when(c & i, F.lit("both")).when(c, F.lit("connector")).otherwise(F.lit("item")).alias("matched_by"),
    )


def chosen_registrations(registrations: DataFrame) -> DataFrame:
    """connector_id, registration_id, company, date_from, date_cancel, registrations, companies.

    One row per connector with an installed registration: the greatest by
    (date_from, date_cancel, company, registration_id), nulls lowest.
    """
    regs = installed(registrations).filter(F.col("connector_id").isNotNull())
    return regs.groupBy("connector_id").agg(
        F.max(F.struct("date_from", "date_cancel", "company", "registration_id")).alias("w"),
        F.count(F.lit(1)).alias("registrations"),
        F.countDistinct("company").alias("companies"),
    ).select(
        "connector_id",
        F.col("w.registration_id").alias("registration_id"),
        F.col("w.company").alias("company"),
        F.col("w.date_from").alias("date_from"),
        F.col("w.date_cancel").alias("date_cancel"),
        "registrations",
        "companies",
    )


def port_operators(registrations: DataFrame, port_ids: DataFrame) -> DataFrame:
    """port_id, empresa, fecha_alta, fecha_baja for ports of ``port_ids`` with an installed registration."""
    chosen = chosen_registrations(registrations)
    return chosen.join(
        port_ids.select(F.col("port_id").alias("connector_id")).distinct(), "connector_id", "left_semi"
    ).select(
        F.col("connector_id").alias("port_id"),
        F.col("company").alias("empresa"),
        F.col("date_from").alias("fecha_alta"),
        F.col("date_cancel").alias("fecha_baja"),
    )


def connector_conflicts(registrations: DataFrame) -> DataFrame:
    return chosen_registrations(registrations).filter(F.col("registrations") >= 2).select(
        "connector_id", "registrations", "companies", F.col("registration_id").alias("chosen_registration_id")
    )


def activation_log_rows(customer_log: DataFrame) -> DataFrame:
    """Log rows that move a customer to an FTTH node."""
    return customer_log.filter(
        F.lower("action").contains(config.NODE_ACTION_MARK)
        & F.lower("new_value").contains(config.FTTH_MARK)
    )


def activation_dates(customers: DataFrame, customer_log: DataFrame) -> DataFrame:
    """system, code, fecha_alta: the date of the latest activation row per billing code.

    The log is reduced to one row per customer before the join, so a customer
    with a long log costs one row downstream.
    """
    latest = activation_log_rows(customer_log).groupBy("customer_id").agg(F.max("logged_at").alias("at"))
    return (
        customers.select("customer_id", "system", "code")
        .join(latest, "customer_id")
        .groupBy("system", "code")
        .agg(F.max("at").cast("date").alias("fecha_alta"))
    )


def fill_activation_dates(ledger: DataFrame, activations: DataFrame, brands=config.BRANDS) -> DataFrame:
    """Fill activation dates from billing logs, one pass per brand in order.

    ``ledger`` has ``codigo_cliente`` (digits-only text), ``precinto`` and
    ``fecha_alta``. In a pass for brand X the codes of undated ports of brand
    X are looked up by integer value among X's activations; every port whose
    code text equals the found value (no leading zeros) then takes the date,
    dated or not, of either brand. All passes are worked out per code, from one
    aggregate of the ledger.
    """
    plain = F.col("codigo_cliente") == decimal_text(code_value("codigo_cliente"))
    seal_brand = brand_of_seal("precinto")
    undated = ledger.filter(F.col("fecha_alta").isNull()).groupBy(code_value("codigo_cliente").alias("code")).agg(
        *[F.bool_or(plain & (seal_brand == brand)).alias(f"plain_{brand}") for brand in brands],
        *[F.bool_or(~plain & (seal_brand == brand)).alias(f"padded_{brand}") for brand in brands],
    )
    known = activations.groupBy("code").agg(
        *[F.max(F.when(F.col("system") == brand, F.col("fecha_alta"))).alias(f"log_{brand}") for brand in brands]
    )
    # Ports of the plain code are dated from the first pass that finds them; padded codes stay undated.
    date = F.lit(None).cast("date")
    for brand in brands:
        asked = F.col(f"padded_{brand}") | (F.col(f"plain_{brand}") & date.isNull())
        date = F.when(asked & F.col(f"log_{brand}").isNotNull(), F.col(f"log_{brand}")).otherwise(date)
    found = undated.join(known, "code").select(decimal_text("code").alias("__code"), date.alias("__new")).filter("__new is not null")
    # A port without a code gets one of many short keys that match nothing, so such ports don't meet in one task.
    no_code = F.concat(F.lit("-"), F.pmod(F.xxhash64(*ledger.columns), F.lit(10_000)).cast("string"))
    joined = ledger.withColumn("__code", F.coalesce("codigo_cliente", no_code)).join(found, "__code", "left")
    return joined.withColumn("fecha_alta", F.coalesce("__new", "fecha_alta")).select(ledger.columns)


def port_activation_dates(
    ports: DataFrame, registrations: DataFrame, activations: DataFrame
) -> DataFrame:
    """port_id, codigo_cliente, fecha_alta for ports with a digits-only code.

    Starts from the operator activation date and fills the rest from the
    billing logs, brand W first and then brand B.
    """
    taking_part = ports.select(
        "port_id", clean_code("customer_code").alias("codigo_cliente"), F.col("seal").alias("precinto")
    ).filter(F.col("codigo_cliente").isNotNull())
    operators = port_operators(registrations, taking_part.select("port_id")).select("port_id", "fecha_alta")
    start = taking_part.join(operators, "port_id", "left")
    return fill_activation_dates(start, activations).select("port_id", "codigo_cliente", "fecha_alta")


def monthly_activations(registrations: DataFrame) -> DataFrame:
    regs = installed(registrations).filter(F.col("date_from").isNotNull())
    return regs.groupBy(first_of_month("date_from").alias("month"), "company").agg(
        F.count(F.lit(1)).alias("activations"), F.countDistinct("connector_id").alias("connectors")
    )


def monthly_cancellations(registrations: DataFrame) -> DataFrame:
    """Cancellations per month and operator, those before their activation apart, with median tenure."""
    regs = registrations.filter(F.col("date_cancel").isNotNull()).select(
        first_of_month("date_cancel").alias("month"),
        "company",
        (F.col("date_from") > F.col("date_cancel")).alias("before"),
        F.when(
            F.col("date_from").isNotNull() & (F.col("date_cancel") >= F.col("date_from")),
            F.datediff("date_cancel", "date_from"),
        ).alias("tenure"),
    )
    return regs.groupBy("month", "company").agg(
        F.count(F.lit(1)).alias("cancellations"),
        F.count(F.when(F.col("before"), 1)).alias("before_start"),
        lower_median("tenure").cast("int").alias("median_tenure_days"),
    )


def operator_port_share(registrations: DataFrame, period_end) -> DataFrame:
    """Installed, distinct connectors, still active and share of all installations per operator.

    The per-company rows are few (one per operator), so the total is summed
    over that small result.
    """
    regs = installed(registrations)
    active = F.col("date_cancel").isNull() | (F.col("date_cancel") > F.lit(period_end).cast("date"))
    per_company = regs.groupBy("company").agg(
        F.count(F.lit(1)).alias("installed"),
        F.countDistinct("connector_id").alias("connectors"),
        F.count(F.when(active, 1)).alias("active"),
    )
    total = F.sum("installed").over(Window.partitionBy())
    return per_company.select(
        "company", "installed", "connectors", "active", (F.col("installed") / total).alias("share")
    )


def port_days(registrations: DataFrame, period_end) -> DataFrame:
    """month, company, connectors, port_days, disputed_days: how long each operator held ports.

    A registration holds its connector from ``date_from`` to the day before ``date_cancel``, and to
    ``period_end`` at most. The days of a month are the bits of a number, so overlapping
    registrations unite in a map-side aggregate and no row per day is ever made. A day is disputed
    when another company holds the connector too.
    """
    last = F.least(F.date_sub("date_cancel", 1), F.lit(period_end).cast("date"))
    held = installed(registrations).filter(F.col("connector_id").isNotNull() & (F.col("date_from") <= last))
    months = held.select(
        "company",
        "connector_id",
        "date_from",
        last.alias("last"),
        F.explode(F.sequence(first_of_month("date_from"), first_of_month(last), F.expr("interval 1 month"))).alias("month"),
    )
    from_day = F.dayofmonth(F.greatest("date_from", "month"))
    to_day = F.dayofmonth(F.least("last", F.last_day("month")))
    days = months.withColumns({"from_day": from_day, "to_day": to_day}).select(
        "company", "connector_id", "month", F.expr("shiftleft(1L, to_day) - shiftleft(1L, from_day - 1)").alias("days")
    )
    per_port = days.groupBy("month", "connector_id", "company").agg(F.bit_or("days").alias("days"))
    port = Window.partitionBy("month", "connector_id")
    others = [
        F.coalesce(F.bit_or("days").over(port.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        for order in (F.asc("company"), F.desc("company"))
    ]
    disputed = F.col("days").bitwiseAND(others[0].bitwiseOR(others[1]))
    return per_port.withColumn("disputed", disputed).groupBy("month", "company").agg(
        F.count("*").alias("connectors"),
        F.sum(F.bit_count("days")).alias("port_days"),
        F.sum(F.bit_count("disputed")).alias("disputed_days"),
    )


def registration_survival(registrations: DataFrame, period_end) -> DataFrame:
    """company, days, at_risk, ended, survival: the share of an operator's registrations still held after so many days.

    The product-limit estimate: registrations that are open at ``period_end`` count as held for as long as
    they have lasted. Those cancelled on or before their start take no part. Registrations are added up by
    length first, so the order within an operator covers its different lengths only.
    """
    end = F.lit(period_end).cast("date")
    ended = F.coalesce(F.col("date_cancel") <= end, F.lit(False))
    held = installed(registrations).filter((F.col("date_from") <= end) & (F.col("date_cancel").isNull() | (F.col("date_cancel") > F.col("date_from"))))
    lengths = (
        held.select("company", F.datediff(F.when(ended, F.col("date_cancel")).otherwise(end), "date_from").alias("days"), ended.cast("int").alias("ended"))
        .groupBy("company", "days")
        .agg(F.count("*").alias("held"), F.sum("ended").alias("ended"))
    )
    company = Window.partitionBy("company")
    at_risk = F.sum("held").over(company.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0))
    so_far = company.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (
        lengths.withColumn("at_risk", at_risk)
        .filter("ended > 0")
        .select("company", "days", "at_risk", "ended", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far).alias("survival"))
    )


def activation_cohorts(activations: DataFrame, customers: DataFrame, payments: DataFrame, rates: DataFrame) -> DataFrame:
    """system, cohort, month, customers, paying, paid_usd: how those activated in a month went on paying.

    ``activations`` has system, code and fecha_alta, ``payments`` customer_id, day and paid, one row for each
    customer and day, ``rates`` day and venta. Every month from the cohort's own to that of the last
    payment has a row.
    """
    code = ["system", "code"]
    cohort = activations.select(*code, "fecha_alta", first_of_month("fecha_alta").alias("cohort"))
    usd = F.sum(F.col("paid").cast("double") / F.col("venta").cast("double"))
    paid = (
        payments.join(rates, "day", "left")
        .join(customers.select("customer_id", *code), "customer_id")
        .join(cohort, code)
        .filter(F.col("day") >= F.col("fecha_alta"))
        .groupBy(*code, "cohort", first_of_month("day").alias("month"))
        .agg(usd.alias("usd"))
        .groupBy("system", "cohort", "month")
        .agg(F.count("*").alias("paying"), F.sum("usd").alias("paid_usd"))
    )
    last = first_of_month(payments.agg(F.max("day")).scalar())
    months = F.explode(F.sequence("cohort", last, F.expr("interval 1 month")))
    sizes = cohort.groupBy("system", "cohort").agg(F.count("*").alias("customers")).filter(F.col("cohort") <= last)
    calendar = sizes.select("system", "cohort", months.alias("month"), "customers")
    return calendar.join(paid, ["system", "cohort", "month"], "left").select(
        "system", "cohort", "month", "customers", F.coalesce("paying", F.lit(0)).alias("paying"), F.coalesce("paid_usd", F.lit(0.0)).alias("paid_usd")
    )
