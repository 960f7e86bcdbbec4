"""Audit and trend views over payments, orders and commissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysplit.config import RunConfig
from paysplit.functions.money import as_double, fx_rate, zero_if_null
from paysplit.functions.text import customer_name, period_filter
from paysplit.operators.payments import charge_totals, currency_code, live_payments, revenue_of_totals
from paysplit.operators.stats import kth_smallest
from paysplit.session import materialize

ORDER_USD = "decimal(38,6)"


def _charge_usd(totals: DataFrame, charges: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per-charge totals joined to their order, with USD payment and refund parts (unknown rate: 0)."""
    ch = charges.select("charge_id", "order_id",
                        fx_rate(currency_code(F.col("currency")), cfg.fx_rates).alias("rate"))
    joined = totals.join(ch, "charge_id")
    return joined.select(
        "*",
        zero_if_null(F.col("positive") * F.col("rate")).cast(ORDER_USD).alias("paid_usd"),
        zero_if_null(F.col("negative") * F.col("rate")).cast(ORDER_USD).alias("refund_usd"))


def vanished_shares(commissions: DataFrame, roster: DataFrame) -> DataFrame:
    """Shares paid to role 0 or to roles with no roster row: nobody's summary receives them."""
    parts = commissions.select(F.explode(F.array(
        F.struct(F.col("senior_sales_id").alias("recipient_role"),
                 F.col("commission_paid_to_senior").alias("amount")),
        F.struct(F.lit(0).cast("bigint").alias("recipient_role"),
                 (F.col("commission_paid_total") - F.col("commission_paid_to_senior")).alias("amount")),
    )).alias("p")).select("p.*").filter(F.col("recipient_role").isNotNull())
    listed = roster.select(F.col("sales_id").alias("recipient_role")).filter(F.col("recipient_role") != 0)
    grouped = (parts.join(listed, "recipient_role", "left_anti")
               .groupBy("recipient_role")
               .agg(as_double(F.sum("amount")).alias("amount"),
                    F.count_if(F.col("amount") != 0).alias("orders")))
    return grouped.filter((F.col("amount") != 0) | (F.col("orders") > 0))


def rule_coverage(commissions: DataFrame) -> DataFrame:
    """Per rep and rule kind (specific, general, none): kept non-sandbox orders, base and shares."""
    return (commissions.filter(~F.col("is_sandbox"))
            .groupBy("sales_user_id", "rule_kind")
            .agg(F.count(F.lit(1)).alias("orders"),
                 as_double(F.sum("commission_from_revenue")).alias("base"),
                 as_double(F.sum("commission_paid_total")).alias("given")))


def rep_customer_revenue(commissions: DataFrame) -> DataFrame:
    """Net direct revenue and final commission per rep and customer."""
    return (commissions.filter(F.col("customer_id").isNotNull())
            .groupBy("sales_user_id", "customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 as_double(F.sum(F.col("revenue_payment") + F.col("revenue_refund"))).alias("net_revenue"),
                 as_double(F.sum("commission_final")).alias("commission_final")))


def paid_order_ids(payments: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct orders with at least one live payment of any date (refunds and zeros count)."""
    used = live_payments(payments).filter(F.col("charge_id").isNotNull()).select("charge_id").distinct()
    return (used.join(charges.filter(F.col("order_id").isNotNull()).select("charge_id", "order_id"), "charge_id")
            .select("order_id").distinct())


def unpaid_orders(sales_orders: DataFrame, payments: DataFrame, charges: DataFrame,
                  cfg: RunConfig) -> DataFrame:
    """Orders created in the period with no live payment at any date."""
    created = sales_orders.filter(period_filter(F.col("created_date"), cfg.period))
    return (created.join(paid_order_ids(payments, charges), "order_id", "left_anti")
            .select("order_id", "customer_id", "charge_method", "created_date"))


def refund_rate_by_customer(payments: DataFrame, charges: DataFrame, sales_orders: DataFrame,
                            cfg: RunConfig) -> DataFrame:
    """Per customer over all dates: USD paid, USD refunded and the refunded share."""
    per_charge = _charge_usd(charge_totals(live_payments(payments)), charges, cfg)
    per_order = (per_charge.filter(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.sum("paid_usd").alias("paid"), F.sum("refund_usd").alias("refund")))
    cust = sales_orders.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    per_customer = (per_order.join(cust, "order_id").groupBy("customer_id")
                    .agg(F.sum("paid").alias("paid"), (-F.sum("refund")).alias("refunded")))
    return per_customer.select(
        "customer_id", as_double(F.col("paid")).alias("paid_usd"),
        as_double(F.col("refunded")).alias("refunded_usd"),
        F.when(F.col("paid") != 0, as_double(F.col("refunded")) / as_double(F.col("paid"))).alias("refund_rate"))


def partner_profit_by_customer(with_profit: DataFrame) -> DataFrame:
    """Per customer: partner orders (each once), known profit total, failed lookups, missing barcodes."""
    per_order = with_profit.dropDuplicates(["order_id"])
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("profit").alias("profit_total"),
        F.count_if(F.col("api_failed")).alias("failed"),
        F.count_if(F.col("barcode").isNull()).alias("no_barcode"))


def late_refunds(payments: DataFrame, charges: DataFrame, sales_orders: DataFrame,
                 cfg: RunConfig) -> DataFrame:
    """Orders refunded in a later calendar month than created, with USD amounts.

    Refunds are pre-aggregated per (charge, month of refund) before meeting the
    charges and orders, so a hot charge is collapsed map-side.
    """
    refunds = (live_payments(payments).filter(F.col("amount") < 0)
               .withColumn("pay_month", F.trunc("created_at", "month")))
    once = (refunds.filter(F.col("charge_id").isNotNull())
            .groupBy("charge_id", "pay_month", "apply_id")
            .agg(F.first("amount").alias("amount"), F.first("created_at").alias("created_at")))
    per_charge = once.groupBy("charge_id", "pay_month").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("refunds"),
        F.max("created_at").alias("last_refund_at"))
    ch = charges.filter(F.col("order_id").isNotNull()).select(
        "charge_id", "order_id", fx_rate(currency_code(F.col("currency")), cfg.fx_rates).alias("rate"))
    orders = sales_orders.select("order_id", F.trunc("created_date", "month").alias("order_month"))
    joined = (per_charge.join(ch, "charge_id").join(orders, "order_id")
              .filter(F.col("order_month") < F.col("pay_month")))
    return joined.groupBy("order_id", "order_month").agg(
        F.sum("refunds").alias("refunds"),
        as_double(F.sum(zero_if_null(F.col("amount") * F.col("rate")))).alias("refund_usd"),
        F.max("last_refund_at").alias("last_refund_at"))


def customer_revenue_top(revenue: DataFrame, direct_candidates: DataFrame, customers: DataFrame,
                         cfg: RunConfig, k: int = 20) -> DataFrame:
    """The k customers with the highest direct net revenue of the period (top-k is the feature)."""
    net = (F.col("revenue_payment") + F.col("revenue_refund"))
    orders = direct_candidates.filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    per_customer = (revenue.join(orders, "order_id").groupBy("customer_id")
                    .agg(F.sum(net).alias("net"), F.count(F.lit(1)).alias("orders")))
    top = per_customer.orderBy(F.col("net").desc(), F.col("customer_id").asc()).limit(k)
    names = customers.select("customer_id", customer_name(F.col("first_name"), F.col("last_name")).alias("name"))
    # The limit above keeps k rows (each task keeps its own top k first), so ranking them in one
    # window partition stays bounded by k.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.partitionBy(F.lit(1)).orderBy(F.col("net").desc(), F.col("customer_id").asc())))
    return (ranked.join(names, "customer_id", "left")
            .select(F.col("rank").cast("int").alias("rank"), "customer_id",
                    F.coalesce(F.col("name"), F.lit(cfg.direct_customer_default)).alias("customer_name"),
                    as_double(F.col("net")).alias("net_revenue_usd"), "orders"))


def senior_inflow_ranking(direct: DataFrame, partner: DataFrame) -> DataFrame:
    """Roles receiving shares, per channel, ranked by amount received."""
    rows = (direct.select(F.lit("direct").alias("channel"), "senior_sales_id", "commission_paid_to_senior")
            .unionByName(partner.filter(F.col("revenue_payment").isNotNull())
                         .select(F.lit("partner").alias("channel"), "senior_sales_id",
                                 "commission_paid_to_senior")))
    grouped = (rows.filter(F.col("senior_sales_id").isNotNull() & (F.col("senior_sales_id") != 0))
               .groupBy("channel", "senior_sales_id")
               .agg(F.sum("commission_paid_to_senior").alias("amount"), F.count(F.lit(1)).alias("orders")))
    order = Window.partitionBy("channel").orderBy(F.col("amount").desc(), F.col("senior_sales_id").asc())
    return grouped.select("channel", "senior_sales_id", as_double(F.col("amount")).alias("amount"), "orders",
                          F.row_number().over(order).cast("int").alias("rank"))


def clawback_orders(commissions: DataFrame) -> DataFrame:
    """Per rep: kept direct orders with negative base commission."""
    return (commissions.filter(F.col("commission_from_revenue") < 0)
            .groupBy("sales_user_id")
            .agg(F.count(F.lit(1)).alias("clawback_orders"),
                 as_double(F.sum("commission_from_revenue")).alias("clawback_base"),
                 as_double(F.sum("commission_final")).alias("clawback_final")))


def redraw_samples(direct: DataFrame, chosen: DataFrame, revenue: DataFrame) -> DataFrame:
    """Samples with several direct orders: the kept order and the revenue the others lose."""
    per_order = direct.select("sample_id", "order_id").distinct()
    multi = chosen.filter(F.col("orders_in_sample") > 1).select(
        "sample_id", F.col("orders_in_sample").alias("orders"), F.col("order_id").alias("kept_order_id"))
    net = revenue.select("order_id", (F.col("revenue_payment") + F.col("revenue_refund")).alias("net"))
    dropped = (per_order.join(multi, "sample_id")
               .filter(F.col("order_id") != F.col("kept_order_id"))
               .join(net, "order_id")
               .groupBy("sample_id").agg(F.sum("net").alias("dropped_revenue")))
    return (multi.join(dropped, "sample_id", "left")
            .select("sample_id", "orders", "kept_order_id",
                    as_double(zero_if_null(F.col("dropped_revenue"))).alias("dropped_revenue")))


def partner_barcode_reuse(sales_orders: DataFrame, cfg: RunConfig) -> DataFrame:
    """Barcodes used by more than one partner order (any date or note)."""
    rows = sales_orders.filter((F.col("charge_method") == cfg.partner_method)
                               & F.col("barcode").isNotNull() & (F.col("barcode") != ""))
    return (rows.groupBy("barcode")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
                 F.min("created_date").alias("first_created"), F.max("created_date").alias("last_created"))
            .filter(F.col("orders") > 1))


def sandbox_revenue_forgone(commissions: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Per test customer: kept orders and their adjusted revenue that sandbox zeroing removes."""
    net = adjustments.select("order_id", (F.col("revenue_payment") + F.col("revenue_refund")).alias("net"))
    return (commissions.filter(F.col("is_sandbox")).select("order_id", "customer_id")
            .join(net, "order_id")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"), as_double(F.sum("net")).alias("revenue_forgone")))


MICROS_PER_DAY = 86_400_000_000
_LAG_OFFSET = 1 << 62


def payment_lag_by_method(payments: DataFrame, charges: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Per billing method: days from order creation to first positive live payment.

    The median is exact (the ceil(n/2)-th smallest lag) and computed by radix
    refinement, so a method holding a large share of orders is never sorted in
    one task.
    """
    first_per_charge = (live_payments(payments).filter((F.col("amount") > 0) & F.col("charge_id").isNotNull())
                        .groupBy("charge_id").agg(F.min("created_at").alias("first_paid")))
    first_per_order = (first_per_charge.join(charges.select("charge_id", "order_id"), "charge_id")
                       .filter(F.col("order_id").isNotNull())
                       .groupBy("order_id").agg(F.min("first_paid").alias("first_paid")))
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("created_date"), F.col("first_paid"))
    lags = (first_per_order.join(sales_orders.select("order_id", "created_date", "charge_method"), "order_id")
            .select("charge_method", lag_micros.alias("lag")))
    # Read by the statistics and by every refinement round: computed once.
    lags = materialize(lags.sparkSession, lags)
    stats = lags.groupBy("charge_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("lag") / F.lit(MICROS_PER_DAY)).alias("mean_lag_days"),
        F.max("lag").alias("_max"))
    ranks = stats.select("charge_method", F.ceil(F.col("orders") / 2).alias("k"))
    shifted = lags.select("charge_method", (F.col("lag") + F.lit(_LAG_OFFSET)).alias("lag"))
    median = kth_smallest(shifted, "charge_method", "lag", ranks)
    return (stats.join(median, stats["charge_method"].eqNullSafe(median["charge_method"]))
            .select(stats["charge_method"], "orders", "mean_lag_days",
                    ((F.col("lag") - F.lit(_LAG_OFFSET)) / F.lit(MICROS_PER_DAY)).alias("median_lag_days"),
                    (F.col("_max") / F.lit(MICROS_PER_DAY)).alias("max_lag_days")))


def share_flows(direct: DataFrame, partner: DataFrame) -> DataFrame:
    """Commission shares moving from each giving role to each recipient role, per channel.

    The part paid to the senior goes to ``senior_sales_id``; the rest of the
    shares given away (rules naming recipient 0) goes to role 0.  Partner rows
    count when their revenue is known.  Rows moving nothing are left out.
    """
    def parts(rows: DataFrame, channel: str) -> DataFrame:
        return rows.select(F.lit(channel).alias("channel"), F.col("sales_role_id").alias("from_role"), F.explode(
            F.array(
                F.struct(F.col("senior_sales_id").alias("to_role"),
                         F.col("commission_paid_to_senior").alias("amount")),
                F.struct(F.lit(0).cast("bigint").alias("to_role"),
                         (F.col("commission_paid_total") - F.col("commission_paid_to_senior")).alias("amount")),
            )).alias("p")).select("channel", "from_role", "p.*")

    known_partner = partner.filter(F.col("revenue_payment").isNotNull())
    flows = parts(direct, "direct").unionByName(parts(known_partner, "partner"))
    return (flows.filter(F.col("to_role").isNotNull() & (F.col("amount") != 0))
            .groupBy("channel", "from_role", "to_role")
            .agg(as_double(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("orders")))


def revenue_runoff(payments: DataFrame, charges: DataFrame, sales_orders: DataFrame, cfg: RunConfig) -> DataFrame:
    """When the direct revenue of each order month is paid and refunded, in months after the order.

    Payments are added per charge and month before they meet charges and orders; the running sum then works on
    one row per pair of months.
    """
    paid = charge_totals(live_payments(payments).withColumn("month", F.trunc("created_at", "month")), "month")
    by_order = revenue_of_totals(paid, charges.filter(F.col("order_id").isNotNull()), cfg, "month")
    direct = sales_orders.filter(F.col("charge_method") != cfg.partner_method).select(
        "order_id", F.trunc("created_date", "month").alias("order_month"))
    later = F.months_between("month", "order_month").cast("int")  # both are first days of a month
    pairs = by_order.join(direct, "order_id").groupBy("order_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue_payment").alias("paid"), F.sum("revenue_refund").alias("refunded"))
    so_far = Window.partitionBy("order_month").orderBy("months_later")
    return pairs.select("order_month", "months_later", "orders", as_double(F.col("paid")).alias("payment_usd"),
                        as_double(F.col("refunded")).alias("refund_usd"),
                        as_double(F.sum(F.col("paid") + F.col("refunded")).over(so_far)).alias("cumulative_usd"))
