"""Payments: liveness, deduplication, currency conversion and per-order revenue.

The payments extract is the largest table and is skewed: one consolidated
account charge can hold a large share of all rows.  Per-order revenue is
therefore aggregated per charge *before* the join to charges, so the join sees
one row per charge and the hot charge never concentrates in one task.  The
sign split stays per payment because every rate is positive: the sign of the
USD amount is the sign of the stored amount, and rate x sum equals the sum of
rate x amount exactly in decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysplit.config import Period, RunConfig
from paysplit.functions.money import (
    as_double, fx_rate, negative_part, positive_part, to_usd, zero_if_null,
)
from paysplit.functions.text import moment, period_filter
from paysplit.operators.skew import SALTS, salted_join

CHARGE_TOTAL = T.DecimalType(30, 2)
CHARGE_USD = T.DecimalType(38, 6)


def live_payments(payments: DataFrame, period: Period | None = None,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """Payments not soft-deleted (or deleted only at/after ``as_of``), optionally in a period.

    Copies of one apply_id are not removed here; callers deduplicate where the
    shuffle they already do allows it.
    """
    alive = F.col("deleted_at").isNull()
    if as_of is not None:
        alive = alive | (F.col("deleted_at") >= moment(as_of))
    df = payments.filter(alive)
    if period is not None:
        df = df.filter(period_filter(F.col("created_at"), period))
    return df


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per apply_id; rows sharing an apply_id are identical copies."""
    return payments.dropDuplicates(["apply_id"])


def currency_code(currency):
    """Charge currency as compared to the rate table: lower-cased, not trimmed."""
    return F.lower(currency)


def payments_usd(payments: DataFrame, charges: DataFrame, cfg: RunConfig,
                 salts: int = SALTS) -> DataFrame:
    """Live payments of the period with order, currency, USD amount and sign parts.

    This is a per-payment result, so payments meet charges row by row; the payments
    of one charge are spread over up to ``salts`` tasks.
    """
    pays = distinct_payments(live_payments(payments, cfg.period)).select(
        "apply_id", "charge_id", "amount", "created_at")
    ch = charges.select("charge_id", "order_id", currency_code(F.col("currency")).alias("currency"))
    df = salted_join(pays, ch, "charge_id", "apply_id", "left", salts)
    usd = to_usd(F.col("amount"), fx_rate(F.col("currency"), cfg.fx_rates))
    return df.select(
        "apply_id", "charge_id", "order_id", "currency",
        as_double(F.col("amount")).alias("amount"), "created_at",
        as_double(usd).alias("amount_usd"),
        as_double(positive_part(usd)).alias("payment_part"),
        as_double(negative_part(usd)).alias("refund_part"),
    )


def amount_totals() -> list:
    """Sums of the positive, the negative and all amounts, and the number of payments."""
    amount = F.col("amount")
    return [F.sum(F.when(amount >= 0, amount)).cast(CHARGE_TOTAL).alias("positive"),
            F.sum(F.when(amount < 0, amount)).cast(CHARGE_TOTAL).alias("negative"),
            F.sum(amount).cast(CHARGE_TOTAL).alias("amount_total"),
            F.count(F.lit(1)).alias("payments")]


def charge_totals(payments: DataFrame, *extra_keys: str) -> DataFrame:
    """Per charge (and extra keys): sums of positive and negative amounts and the count.

    Each apply_id counts once.  Copies share their charge, so deduplicating on
    (charge_id, apply_id) is the same as on apply_id and spreads a hot charge
    evenly; the per-charge sum then collapses it map-side.
    """
    keys = ["charge_id", *extra_keys]
    once = (payments.filter(F.col("charge_id").isNotNull())
            .groupBy(*keys, "apply_id").agg(F.first("amount").alias("amount")))
    return once.groupBy(*keys).agg(*amount_totals())


def revenue_of_totals(totals: DataFrame, charges: DataFrame, cfg: RunConfig, *keys: str) -> DataFrame:
    """Revenue in USD per order (and extra keys) from totals per charge."""
    rate = fx_rate(currency_code(F.col("currency")), cfg.fx_rates)
    joined = totals.join(charges.select("charge_id", "order_id", rate.alias("rate")), "charge_id")
    pay = (F.col("positive") * F.col("rate")).cast(CHARGE_USD)
    ref = (F.col("negative") * F.col("rate")).cast(CHARGE_USD)
    return joined.groupBy(*keys, "order_id").agg(
        F.sum(zero_if_null(pay)).cast(CHARGE_USD).alias("revenue_payment"),
        F.sum(zero_if_null(ref)).cast(CHARGE_USD).alias("revenue_refund"),
        F.sum("payments").alias("payments"),
    )


def order_revenue_exact(payments: DataFrame, charges: DataFrame, cfg: RunConfig,
                        period: Period | None = ..., as_of: dt.datetime | None = None,
                        by_month: bool = False, with_unlinked: bool = False) -> DataFrame:
    """order_id, revenue_payment, revenue_refund (decimals), payments, for one period.

    With ``by_month`` every calendar month of the window is its own period and
    the result carries a ``month`` key (first day of the month): one scan of the
    payments serves all months.  With ``with_unlinked`` charges that bill no order
    add a row with a NULL order_id.
    """
    window = cfg.period if period is ... else period
    live = live_payments(payments, window, as_of)
    keys: tuple[str, ...] = ()
    if by_month:
        live = live.withColumn("month", F.trunc(F.col("created_at"), "month"))
        keys = ("month",)
    billed = charges if with_unlinked else charges.filter(F.col("order_id").isNotNull())
    return revenue_of_totals(charge_totals(live, *keys), billed, cfg, *keys)


def order_revenue(payments: DataFrame, charges: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per order of the period: sum of USD payment parts and of USD refund parts."""
    df = order_revenue_exact(payments, charges, cfg)
    return df.select("order_id", as_double(F.col("revenue_payment")).alias("revenue_payment"),
                     as_double(F.col("revenue_refund")).alias("revenue_refund"))


def orphan_payments(payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Live payments (any date) that reach no order, with the reason.

    The referenced charges are resolved once per distinct charge id; only the
    payments of problem charges are then fetched again, by a join that spreads
    the payments of one charge over many tasks.
    """
    live = live_payments(payments)
    used = live.filter(F.col("charge_id").isNotNull()).select("charge_id").distinct()
    known = charges.select("charge_id", "order_id")
    problem = (used.join(known.withColumn("_found", F.lit(True)), "charge_id", "left")
               .filter(F.col("_found").isNull() | F.col("order_id").isNull())
               .select("charge_id",
                       F.when(F.col("_found").isNull(), F.lit("unknown_charge"))
                       .otherwise(F.lit("no_order")).alias("reason")))
    with_charge = salted_join(live, problem, "charge_id", "apply_id", "inner")
    no_charge = live.filter(F.col("charge_id").isNull()).withColumn("reason", F.lit("no_charge"))
    cols = ["apply_id", "charge_id", "amount", "created_at", "reason"]
    out = distinct_payments(with_charge.select(*cols).unionByName(no_charge.select(*cols)))
    return out.select("apply_id", "charge_id", as_double(F.col("amount")).alias("amount"),
                      "created_at", "reason")


def unknown_currency_payments(payments: DataFrame, charges: DataFrame, cfg: RunConfig) -> DataFrame:
    """Live payments whose charge currency has no rate, grouped by the stored currency text."""
    totals = charge_totals(live_payments(payments))
    known_codes = list(cfg.fx_rates)
    code = currency_code(F.col("currency"))
    unknown = charges.filter(code.isNull() | ~code.isin(*known_codes)).select("charge_id", "currency")
    return (totals.join(unknown, "charge_id")
            .groupBy("currency")
            .agg(F.sum("payments").alias("payments"),
                 as_double(F.sum("amount_total")).alias("amount_total")))


def duplicate_payment_rows(payments: DataFrame) -> DataFrame:
    """apply_id values that occur in more than one row of the raw extract."""
    return (payments.groupBy("apply_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def currency_mix_by_month(payments: DataFrame, charges: DataFrame, cfg: RunConfig) -> DataFrame:
    """Monthly count, stored total and USD total of live payments per charge currency."""
    month = F.trunc(F.col("created_at"), "month").alias("month")
    live = live_payments(payments).select("apply_id", "charge_id", "amount", month)
    totals = charge_totals(live, "month")
    ch = charges.select("charge_id", currency_code(F.col("currency")).alias("currency"))
    joined = totals.join(ch, "charge_id")
    usd = (F.col("amount_total") * fx_rate(F.col("currency"), cfg.fx_rates)).cast(CHARGE_USD)
    return (joined.groupBy("month", "currency")
            .agg(F.sum("payments").alias("payments"),
                 as_double(F.sum("amount_total")).alias("amount_total"),
                 as_double(F.sum(usd)).alias("usd_total")))
