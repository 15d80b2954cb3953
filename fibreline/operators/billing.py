"""Billing: contracts, movements, snapshots and amounts since a start date.

Movements are the largest table. Landed copies share a movement id, so they
are removed first; then movements are reduced to one row per customer and
day. Every "since a start date" sum is read off a running total over those
days, from the latest back to the start, so an account with many contracts
costs one row for each day and each start, not one for each pair of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibreline import config
from fibreline.functions import brand_of_seal, code_value, decimal_text, is_resolved_tech_change, signed_bill_amount


def _zero():
    return F.lit(0).cast("decimal(38,2)")


_MOVEMENT = ["movement_id", "customer_id", "kind", "bill_type_id", "amount", "movement_date"]


def distinct_movements(movements: DataFrame, columns: list[str] = _MOVEMENT) -> DataFrame:
    """Movements with landed copies removed; copies are equal rows, so equal in any columns.

    ``columns`` must hold the movement id. Filters on the result reach the scan.
    """
    return movements.select(*columns).distinct()


def _is_payment():
    return F.col("kind") == F.lit("payment")


def _is_bill():
    return F.col("kind") == F.lit("bill")


def _totals(m: DataFrame, *keys: str) -> DataFrame:
    return m.groupBy(*keys).agg(
        F.sum(F.when(_is_payment(), F.col("amount"))).alias("paid"),
        F.count(F.when(_is_payment(), 1)).alias("payments"),
        F.sum(F.when(_is_bill(), signed_bill_amount("amount", "bill_type_id"))).alias("net_billed"),
        F.count(F.when(_is_bill(), 1)).alias("bills"),
    )


def daily_totals(movements: DataFrame) -> DataFrame:
    """customer_id, movement_date, paid, payments, net_billed, bills over distinct movements."""
    return _totals(distinct_movements(movements), "customer_id", "movement_date")


def customer_net_position(movements: DataFrame) -> DataFrame:
    m = distinct_movements(movements)
    per = m.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(_is_payment(), F.col("amount"))), _zero()).cast("decimal(38,2)").alias("pagado"),
        F.coalesce(F.sum(F.when(_is_bill(), signed_bill_amount("amount", "bill_type_id"))), _zero())
        .cast("decimal(38,2)")
        .alias("facturado"),
        F.max("movement_date").alias("last_movement"),
    )
    return per.select(
        "customer_id",
        "pagado",
        "facturado",
        (F.col("pagado") - F.col("facturado")).cast("decimal(38,2)").alias("saldo"),
        "last_movement",
    )


def contract_end_dates(contracts: DataFrame, details: DataFrame, *others: str) -> DataFrame:
    """contract_id, customer_id, cont_estado, fin_contrato, and the ``others`` columns of the contracts.

    Cancelled contracts (status containing the cancelled mark, any case) end
    at their latest line end; all others, null status included, at their own
    end date.
    """
    latest_line = details.groupBy("contract_id").agg(F.max("to_date").alias("line_end"))
    cancelled = F.lower("status").contains(config.CANCELLED_STATUS_MARK)
    return contracts.join(latest_line, "contract_id", "left").select(
        "contract_id",
        "customer_id",
        F.col("status").alias("cont_estado"),
        F.when(F.coalesce(cancelled, F.lit(False)), F.col("line_end"))
        .otherwise(F.col("to_date"))
        .alias("fin_contrato"),
        *others,
    )


def _distinct_categories():
    return F.array_distinct(F.filter("categories", lambda c: c.isNotNull()))


def customer_categories(customers: DataFrame) -> DataFrame:
    """customer_id, cus_categoria: distinct non-null categories per customer."""
    return customers.select(
        "customer_id",
        F.explode(_distinct_categories()).alias("cus_categoria"),
    )


def brand_customers_for_codes(customers: DataFrame, codes: DataFrame, brand: str) -> DataFrame:
    """Customers of ``brand`` whose code equals the integer value of a code text."""
    values = codes.select(F.col("codigo_cliente").try_cast("bigint").alias("code")).filter(
        F.col("code").isNotNull()
    ).distinct()
    return customers.filter(F.col("system") == F.lit(brand)).join(values, "code", "left_semi")


def contract_snapshot(
    codes: DataFrame,
    customers: DataFrame,
    contracts: DataFrame,
    details: DataFrame,
    brand: str,
    run_date,
) -> DataFrame:
    """History rows of one brand's connected customers, dated ``run_date``.

    One row per customer, contract (an all-null one when none) and distinct
    category (null when none). The balance is repeated on every row, so
    summing amounts over a snapshot counts them several times.
    """
    chosen = brand_customers_for_codes(customers, codes, brand).select(
        "customer_id", "code", "total_payed", "total_credit", F.explode_outer(_distinct_categories()).alias("cus_categoria")
    )
    rows = chosen.join(contract_end_dates(contracts, details, "from_date"), "customer_id", "left")
    return rows.select(
        F.lit(run_date).cast("date").alias("fecha"),
        decimal_text("code").alias("codigo_cliente"),
        F.col("from_date").alias("inicio_contrato"),
        F.col("total_payed").cast("decimal(18,2)").alias("monto_abonado"),
        F.col("total_credit").cast("decimal(18,2)").alias("monto_facturado"),
        "cont_estado",
        "fin_contrato",
        "cus_categoria",
        F.lit(None).cast("boolean").alias("cambio_tecnologia"),
        F.lit(None).cast("timestamp_ntz").alias("fecha_cambio_tec"),
    )


def latest_tech_change(tickets: DataFrame) -> DataFrame:
    """system, codigo_cliente, cambio_tecnologia, fecha_cambio_tec.

    A resolved ticket without a close time ranks above every date, so one
    such ticket makes the result null.
    """
    t = tickets.filter(
        is_resolved_tech_change("category_id", "state") & F.col("customer_code").isNotNull()
    )
    per = t.groupBy("system", "customer_code").agg(
        F.count(F.lit(1)).alias("n"), F.count("closed_at").alias("closed"), F.max("closed_at").alias("last")
    )
    return per.select(
        "system",
        decimal_text("customer_code").alias("codigo_cliente"),
        F.lit(True).alias("cambio_tecnologia"),
        F.when(F.col("closed") == F.col("n"), F.col("last")).alias("fecha_cambio_tec"),
    )


def billing_start_dates(port_dates: DataFrame, history: DataFrame) -> DataFrame:
    """codigo_cliente, fecha_inicio: later of port activation and matched contract start.

    Both sides are reduced to distinct (code, date) pairs before the join so a
    code on many ports or snapshots does not multiply rows.
    """
    ports = (
        port_dates.filter(F.col("codigo_cliente").isNotNull() & (F.col("codigo_cliente") != F.lit("")))
        .select("codigo_cliente", "fecha_alta")
        .distinct()
    )
    starts = history.select("codigo_cliente", "inicio_contrato").distinct()
    return (
        ports.join(starts, "codigo_cliente", "left")
        .select("codigo_cliente", F.greatest("fecha_alta", "inicio_contrato").alias("fecha_inicio"))
        .filter(F.col("fecha_inicio").isNotNull())
        .distinct()
    )


_DAILY = ["paid", "payments", "net_billed", "bills"]


def totals_since(starts: DataFrame, daily: DataFrame, start: str) -> DataFrame:
    """The rows of ``starts`` with the sums of ``daily_totals`` from their date ``start`` on, joined by customer_id.

    Days and starts of a customer are put in one order, latest first and a day before the starts
    on it, and each start takes the running total. Sums are null without a movement.
    """
    days = daily.select("customer_id", F.col("movement_date").alias("day"), *_DAILY, F.lit(None).cast(starts.select(F.struct("*")).schema[0].dataType).alias("of"))
    asked = starts.select("customer_id", F.col(start).alias("day"), *(F.lit(None).cast(daily.schema[c].dataType).alias(c) for c in _DAILY), F.struct("*").alias("of"))
    back = Window.partitionBy("customer_id").orderBy(F.col("day").desc(), F.col("of").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    running = days.unionAll(asked).select("of", *(F.sum(c).over(back).alias(c) for c in _DAILY))
    return running.filter("of is not null").select("of.*", *_DAILY)


def possible_starts(port_dates: DataFrame, customers: DataFrame, contracts: DataFrame) -> DataFrame:
    """customer_id, starts: every date that ``billing_start_dates`` can give a customer whose code is in ``port_dates``.

    These are the activations of the code's ports and the contract starts of all customers with the code.
    """
    ports = port_dates.select(F.col("codigo_cliente").try_cast("bigint").alias("code"), F.col("fecha_alta").alias("day"), F.lit(True).alias("connected"))
    signed = customers.select("customer_id", "code").join(contracts.select("customer_id", F.col("from_date").alias("day")), "customer_id")
    by_code = (
        ports.unionByName(signed.select("code", "day", F.lit(False).alias("connected")))
        .groupBy("code")
        .agg(F.collect_set("day").alias("starts"), F.bool_or("connected").alias("connected"))
        .filter("connected")
    )
    owners = customers.select("customer_id", "code").join(by_code, "code")
    return owners.groupBy("customer_id").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"))


def totals_between_starts(movements: DataFrame, starts: DataFrame) -> DataFrame:
    """``daily_totals`` with the days from one of a customer's ``starts`` to the next added up under that start.

    Sums since any of the starts stay the same, over far fewer rows. Movements before the first start
    and those of customers without one are left out before copies are removed.
    """
    known = starts.withColumn("first", F.array_min("starts")).hint("shuffle_hash")
    latest = F.array_max(F.filter("starts", lambda start: start <= F.col("movement_date")))
    counted = movements.join(known, "customer_id").filter(F.col("movement_date") >= F.col("first")).withColumn("start", latest)
    # Copies share customer and day; dealt by both, the movements of a large account are spread over tasks.
    m = distinct_movements(counted.repartition("customer_id", "movement_date"), [*_MOVEMENT, "start"])
    return _totals(m, "customer_id", "start").withColumnRenamed("start", "movement_date")


def paid_vs_billed(starts: DataFrame, customers: DataFrame, daily: DataFrame, brand: str) -> DataFrame:
    """codigo_cliente, fecha_inicio, monto_abonado, monto_facturado for one brand.

    A row exists only when the customers of the code have a payment and a bill
    on or after the start.
    """
    keyed = starts.select(F.col("codigo_cliente").try_cast("bigint").alias("code"), "fecha_inicio").filter(
        F.col("code").isNotNull()
    ).distinct()
    owners = customers.filter(F.col("system") == F.lit(brand)).select("customer_id", "code").join(keyed, "code")
    sums = totals_since(owners, daily, "fecha_inicio").groupBy("code", "fecha_inicio").agg(
        F.sum("paid").alias("paid"),
        F.sum("payments").alias("payments"),
        F.sum("net_billed").alias("billed"),
        F.sum("bills").alias("bills"),
    )
    return sums.filter((F.col("payments") > 0) & (F.col("bills") > 0)).select(
        decimal_text("code").alias("codigo_cliente"),
        "fecha_inicio",
        F.col("paid").cast("decimal(38,2)").alias("monto_abonado"),
        F.col("billed").cast("decimal(38,2)").alias("monto_facturado"),
    )


def sums_since_contract_start(contracts: DataFrame, daily: DataFrame, kind: str) -> DataFrame:
    """contract_id, customer_id, from_date, total, count of ``kind`` movements on or after the start."""
    amount, count = ("paid", "payments") if kind == "payment" else ("net_billed", "bills")
    started = contracts.filter(F.col("from_date").isNotNull()).select("contract_id", "customer_id", "from_date")
    return totals_since(started, daily, "from_date").select(
        "contract_id",
        "customer_id",
        "from_date",
        F.coalesce(amount, _zero()).cast("decimal(38,2)").alias("total"),
        F.coalesce(count, F.lit(0)).cast("bigint").alias("count"),
    )


def top_billed_customers(movements: DataFrame, customers: DataFrame, start, end, limit: int = 100) -> DataFrame:
    """The ``limit`` customers with the highest net billing between two dates, ranked.

    ``orderBy(...).limit`` plans a per-partition top-k and a merge of those,
    so no task sorts all customers.
    """
    bills = distinct_movements(movements).filter(
        _is_bill() & F.col("movement_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    per = bills.groupBy("customer_id").agg(
        F.sum(signed_bill_amount("amount", "bill_type_id")).cast("decimal(38,2)").alias("facturado")
    )
    top = per.orderBy(F.col("facturado").desc(), F.col("customer_id").asc()).limit(limit)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("facturado").desc(), F.col("customer_id").asc()))
    )
    systems = customers.select("customer_id", "system")
    return ranked.join(systems, "customer_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "system", "facturado"
    )


def receivables_aging(movements: DataFrame, as_of) -> DataFrame:
    """What each customer still owes at ``as_of``, by the age of the open bills.

    Payments and credit notes settle the oldest charges first. Charges of one day age alike, so
    they are added up before the running sum, and a customer has one row per day at most there.
    """
    end = F.lit(as_of).cast("date")
    signed = F.when(_is_payment(), -F.col("amount")).otherwise(signed_bill_amount("amount", "bill_type_id"))
    days = distinct_movements(movements).filter(F.col("movement_date") <= end).groupBy("customer_id", "movement_date").agg(
        F.coalesce(F.sum(F.when(signed > 0, signed)), _zero()).alias("charged"),
        F.coalesce(F.sum(F.when(signed < 0, -signed)), _zero()).alias("credited"),
    )
    whole = Window.partitionBy("customer_id")
    running = whole.orderBy("movement_date").rowsBetween(Window.unboundedPreceding, 0)
    left = F.sum("charged").over(running) - F.sum("credited").over(whole)
    open_days = days.withColumn("left", left).withColumn("open", F.greatest(_zero(), F.least("charged", "left")))
    age = F.datediff(end, "movement_date")
    due = lambda low, high: F.coalesce(F.sum(F.when(age.between(low, high), F.col("open"))), _zero()).cast("decimal(38,2)")
    return open_days.groupBy("customer_id").agg(
        due(0, 30).alias("due_30"),
        due(31, 60).alias("due_60"),
        due(61, 90).alias("due_90"),
        due(91, 1 << 30).alias("due_older"),
        F.greatest(_zero(), F.sum("credited") - F.sum("charged")).cast("decimal(38,2)").alias("unapplied"),
        F.min(F.when(F.col("open") > 0, F.col("movement_date"))).alias("oldest_open"),
    )


def work_payback(budgets: DataFrame, ledger: DataFrame, customers: DataFrame, movements: DataFrame, rates: DataFrame) -> DataFrame:
    """card_id, budget_usd, ports, collected_usd, payback_date: when a work's customers had paid its budget.

    ``budgets`` has card_id and budget_usd, ``rates`` day and venta. A payment is shared equally by
    all ledger ports that its customer had on that day. Payments are first added up per billing
    code and day, and ports per code, work and dates, so what meets in the join is at most a row
    per day for each work a customer is connected through.
    """
    billed = ["system", "code"]
    spans = (
        ledger.select(
            brand_of_seal("precinto").alias("system"), code_value("codigo_cliente").alias("code"), "card_id", "fecha_alta", "fecha_baja"
        )
        .filter("system is not null and code is not null and fecha_alta is not null")
        .groupBy(*billed, "card_id", "fecha_alta", "fecha_baja")
        .agg(F.count("*").alias("ports"))
    )
    per_customer = (
        distinct_movements(movements, ["movement_id", "customer_id", "kind", "amount", "movement_date"])
        .filter(_is_payment())
        .groupBy("customer_id", F.col("movement_date").alias("day"))
        .agg(F.sum("amount").alias("paid"))
    )
    paid = (
        per_customer.join(customers.select("customer_id", *billed), "customer_id")
        .groupBy(*billed, "day")
        .agg(F.sum("paid").alias("paid"))
        .join(rates.filter("venta is not null"), "day")
        .select(*billed, "day", (F.col("paid").cast("double") / F.col("venta").cast("double")).alias("usd"))
    )
    active = (F.col("day") >= F.col("fecha_alta")) & (F.col("fecha_baja").isNull() | (F.col("day") < F.col("fecha_baja")))
    shares = (
        paid.join(spans, billed)
        .filter(active)
        .groupBy(*billed, "day", "card_id")
        .agg(F.first("usd").alias("usd"), F.sum("ports").alias("ports"))
        .withColumn("usd", F.col("usd") * F.col("ports") / F.sum("ports").over(Window.partitionBy(*billed, "day")))
    )
    by_day = Window.partitionBy("card_id").orderBy("day")
    collected = (
        shares.groupBy("card_id", "day")
        .agg(F.sum("usd").alias("usd"))
        .withColumn("so_far", F.sum("usd").over(by_day))
        .join(budgets, "card_id")
        .groupBy("card_id")
        .agg(F.sum("usd").alias("collected_usd"), F.min(F.when(F.col("so_far") >= F.col("budget_usd"), F.col("day"))).alias("payback_date"))
    )
    ports = ledger.groupBy("card_id").agg(F.count("*").alias("ports"))
    return budgets.join(ports, "card_id", "left").join(collected, "card_id", "left").select(
        "card_id",
        "budget_usd",
        F.coalesce("ports", F.lit(0)).alias("ports"),
        F.coalesce("collected_usd", F.lit(0.0)).alias("collected_usd"),
        "payback_date",
    )


def _close_of(day: Column) -> Column:
    """The first close day on or after a day."""
    month = F.trunc(day, "month")
    late = F.dayofmonth(day) > config.CLOSE_DAY
    return F.date_add(F.when(late, F.add_months(month, 1)).otherwise(month), config.CLOSE_DAY - 1)


def monthly_closes(movements: DataFrame, customers: DataFrame) -> DataFrame:
    """run_date, period, system, bills, net_billed, payments, paid: what each monthly close books.

    A movement belongs to the period that its date falls in, and is booked by the first close after it was
    recorded; rows with a later ``run_date`` than ``period`` correct a period closed before. So what a close
    books never depends on anything recorded after it. Movements are added up per customer before they meet the
    customers' systems.
    """
    day = F.col("movement_date")
    per_customer = (
        distinct_movements(movements, [*_MOVEMENT, "recorded_at"])
        .groupBy("customer_id", _close_of(F.greatest(day, F.col("recorded_at").cast("date"))).alias("run_date"), _close_of(day).alias("period"))
        .agg(
            F.count(F.when(_is_bill(), 1)).alias("bills"),
            F.sum(F.when(_is_bill(), signed_bill_amount("amount", "bill_type_id"))).alias("net_billed"),
            F.count(F.when(_is_payment(), 1)).alias("payments"),
            F.sum(F.when(_is_payment(), F.col("amount"))).alias("paid"),
        )
    )
    total = lambda name: F.coalesce(F.sum(name), _zero()).cast("decimal(38,2)").alias(name)
    return per_customer.join(customers.select("customer_id", "system"), "customer_id", "left").groupBy("run_date", "period", "system").agg(
        F.sum("bills").alias("bills"), total("net_billed"), F.sum("payments").alias("payments"), total("paid")
    )
