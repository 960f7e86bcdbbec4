"""Ready-made jobs: each takes a session and the folder of extracts and returns a DataFrame.

Every job reads the extracts it needs (``<root>/<table>.parquet``) and runs its
whole computation on Spark.  Parameters default to the standard run; pass a
``RunConfig`` to change the period, rate, exclusions or rules.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.config import Period, RunConfig
from paysplit.operators import analytics, approx, deductions, lookup, orders as orders_ops
from paysplit.operators import payments as payments_ops
from paysplit.operators import quality, splits
from paysplit.plans.direct import DirectChannel
from paysplit.plans.lookups import refresh_profit_cache
from paysplit.plans import monthly, statements
from paysplit.plans.partner import PartnerChannel
from paysplit.plans.partner import late_partner_profits as late_profits
from paysplit.session import materialize, work_dir
from paysplit.sources.reports import store_period_report
from paysplit.sources.tables import Tables

DEFAULT = RunConfig()
WHOLE_SPAN = DEFAULT.with_period(Period.everything())
RESTATEMENT_AS_OF = dt.datetime(2026, 3, 5)
CLOSED_AT = dt.datetime(2026, 3, 1)


def _tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _cfg(cfg: RunConfig | None, default: RunConfig = DEFAULT) -> RunConfig:
    return cfg if cfg is not None else default


def _report_root(spark: SparkSession, root: str) -> str:
    """The folder of the work area that holds the reports of one input folder."""
    return f"{work_dir(spark)}/reports/{hashlib.sha1(root.encode()).hexdigest()[:16]}"


# --- payments -------------------------------------------------------------------------------

def payments_usd(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Live payments of the period in USD, split into payment and refund parts."""
    t = _tables(spark, root)
    return payments_ops.payments_usd(t.payments, t.charges, _cfg(cfg))


def order_revenue(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per-order USD payments and refunds of the period."""
    t = _tables(spark, root)
    return payments_ops.order_revenue(t.payments, t.charges, _cfg(cfg))


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Live payments that reach no order, with the reason."""
    t = _tables(spark, root)
    return payments_ops.orphan_payments(t.payments, t.charges)


def unknown_currency_payments(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Live payments whose currency has no rate, per stored currency text."""
    t = _tables(spark, root)
    return payments_ops.unknown_currency_payments(t.payments, t.charges, _cfg(cfg))


def duplicate_payment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids that occur more than once in the raw extract."""
    return payments_ops.duplicate_payment_rows(_tables(spark, root).payments)


def currency_mix_by_month(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Monthly live payment volume per currency, stored and in USD."""
    t = _tables(spark, root)
    return payments_ops.currency_mix_by_month(t.payments, t.charges, _cfg(cfg))


# --- orders ---------------------------------------------------------------------------------

def _direct_orders_of(t: Tables, cfg: RunConfig) -> DataFrame:
    revenue = payments_ops.order_revenue_exact(t.payments, t.charges, cfg)
    return orders_ops.direct_orders(t.sales_orders, t.customers, t.order_owner, revenue, cfg)


def _partner_orders_of(t: Tables, cfg: RunConfig) -> DataFrame:
    return orders_ops.partner_orders(t.sales_orders, t.customers, t.order_owner, t.staff, cfg)


def direct_orders(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Direct orders paid in the period, one row per ownership row."""
    return _direct_orders_of(_tables(spark, root), _cfg(cfg))


def partner_orders(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Partner orders created in the period with owner and role, one row per ownership row."""
    return _partner_orders_of(_tables(spark, root), _cfg(cfg))


def sandbox_ids(spark: SparkSession, root: str) -> DataFrame:
    """Numeric ids of the test-customer list."""
    return orders_ops.sandbox_ids(_tables(spark, root).sandbox_customers)


def commission_rosters(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Sales staff reported by each channel's summary."""
    t, c = _tables(spark, root), _cfg(cfg)
    return orders_ops.commission_rosters(DirectChannel(t, c).orders, PartnerChannel(t, c).orders, t.staff, c)


def first_order_per_sample(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """The direct order that keeps each sample's revenue."""
    chosen = orders_ops.first_order_per_sample(_direct_orders_of(_tables(spark, root), _cfg(cfg)))
    return chosen.select("sample_id", "order_id", "sales_user_id", "orders_in_sample")


def multi_owner_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders matched by two or more ownership rows."""
    t = _tables(spark, root)
    owners = orders_ops.partner_owner_rows(t.order_owner)
    per_order = owners.groupBy(F.col("_owner_order").alias("order_id")).agg(
        F.count(F.lit(1)).alias("owner_rows"), F.count_distinct("sales_user_id").alias("distinct_users"))
    return (t.sales_orders.select("order_id", "charge_method")
            .join(per_order.filter(F.col("owner_rows") >= 2), "order_id"))


def shared_role_ids(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Role ids held by more than one sales user."""
    staff = orders_ops.sales_staff(_tables(spark, root).staff, _cfg(cfg))
    return (staff.groupBy("role_id")
            .agg(F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
            .filter(F.col("users") >= 2))


def partner_barcode_reuse(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Barcodes shared by several partner orders."""
    return analytics.partner_barcode_reuse(_tables(spark, root).sales_orders, _cfg(cfg))


def unpaid_orders(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Orders created in the period with no live payment."""
    t = _tables(spark, root)
    return analytics.unpaid_orders(t.sales_orders, t.payments, t.charges, _cfg(cfg))


# --- deductions -----------------------------------------------------------------------------

def order_item_classes(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Special product classes and total markup of every order."""
    return deductions.order_item_classes(_tables(spark, root).order_items, _cfg(cfg)).select(
        "order_id", "has_30001", "has_30003", "has_other_special",
        F.col("total_markup").cast("double").alias("total_markup"))


def consultation_fees(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Newest consultation fee of every order, with a validity flag."""
    return deductions.consultation_fees(_tables(spark, root).order_attrs, _cfg(cfg))


def fee_value_violations(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Consultation-fee rows whose value is not a number."""
    return deductions.fee_value_violations(_tables(spark, root).order_attrs, _cfg(cfg))


def concierge_fee_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Newest concierge fee of every order."""
    return deductions.concierge_fee_by_order(_tables(spark, root).concierge_fees)


def direct_order_adjustments(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Direct order revenue after product rules and fees, with the deduction comment."""
    channel = DirectChannel(_tables(spark, root), _cfg(cfg))
    fees = quality.fee_violations_of(channel.fee_violations, channel.orders)
    quality.require_none({"fee_value": fees}, channel.cfg.offenders_shown)
    return channel.adjustments.select(
        "order_id", "revenue_payment", "revenue_refund", "special_deduction", "total_markup",
        "consultation_fee", "concierge_fee", "comment")


# --- split rules ----------------------------------------------------------------------------

def compiled_split_rules(spark: SparkSession, root: str) -> DataFrame:
    """Split rules reduced per giving role and customer."""
    return splits.compiled_split_rules(_tables(spark, root).split_rules)


def senior_of_role(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Displayed senior of every sales role."""
    t = _tables(spark, root)
    return splits.senior_of_role(t.staff, t.split_rules, _cfg(cfg))


def split_rule_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Roles reachable through general split rules, with the fewest steps."""
    return splits.split_rule_reachability(spark, _tables(spark, root).split_rules)


def split_rule_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Roles whose general split rules lead back to themselves."""
    return splits.split_rule_cycles(split_rule_reachability(spark, root))


# --- direct channel -------------------------------------------------------------------------

def _validated_direct(spark: SparkSession, root: str, cfg: RunConfig | None) -> DirectChannel:
    channel = DirectChannel(_tables(spark, root), _cfg(cfg))
    channel.validate()
    return channel


def direct_order_commissions(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per kept direct order: adjusted revenue, sandbox zeroing and the commission split."""
    return _validated_direct(spark, root, cfg).commissions


def _stored_report(spark: SparkSession, root: str, name: str, cfg: RunConfig, report: DataFrame,
                   out_root: str | None) -> DataFrame:
    """Writes a report's table for the period, replacing only that period, and returns what was stored."""
    path = f"{out_root or _report_root(spark, root)}/{name}"
    return store_period_report(spark, report, path, cfg.period.start.date())


def direct_commission_details(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                              out_root: str | None = None) -> DataFrame:
    """Writes and returns the direct details report of the period."""
    channel = _validated_direct(spark, root, cfg)
    return _stored_report(spark, root, "direct_commission_details", channel.cfg, channel.details(), out_root)


def direct_commission_summary(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                              out_root: str | None = None) -> DataFrame:
    """Writes and returns the direct summary report of the period."""
    channel = _validated_direct(spark, root, cfg)
    return _stored_report(spark, root, "direct_commission_summary", channel.cfg, channel.summary(), out_root)


def vanished_shares(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Shares given away that no summary row receives."""
    channel = _validated_direct(spark, root, cfg)
    return analytics.vanished_shares(channel.commissions_exact, channel.roster)


def rule_coverage(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Kept orders per rep by the kind of split rule applied."""
    return analytics.rule_coverage(_validated_direct(spark, root, cfg).commissions_exact)


def rep_customer_revenue(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Net direct revenue per rep and customer."""
    return analytics.rep_customer_revenue(_validated_direct(spark, root, cfg).commissions_exact)


def clawback_orders(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per rep, kept orders with negative commission base."""
    return analytics.clawback_orders(_validated_direct(spark, root, cfg).commissions_exact)


def sandbox_revenue_forgone(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Adjusted revenue of test customers zeroed by the sandbox rule."""
    channel = _validated_direct(spark, root, cfg)
    return analytics.sandbox_revenue_forgone(channel.commissions_exact, channel.adjustments_exact)


def redraw_samples(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Samples with several direct orders: kept order and revenue lost by the others."""
    channel = DirectChannel(_tables(spark, root), _cfg(cfg))
    return analytics.redraw_samples(channel.orders, channel.chosen, channel.revenue)


def customer_revenue_top(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                         k: int = 20) -> DataFrame:
    """The k customers with the most direct net revenue in the period."""
    t, c = _tables(spark, root), _cfg(cfg)
    revenue = payments_ops.order_revenue_exact(t.payments, t.charges, c)
    candidates = t.sales_orders.filter(F.col("charge_method").isNotNull()
                                       & (F.col("charge_method") != c.partner_method))
    return analytics.customer_revenue_top(revenue, candidates, t.customers, c, k)


# --- partner channel ------------------------------------------------------------------------

def _partner_channel(spark: SparkSession, root: str, cfg: RunConfig | None,
                     validate: bool = True) -> PartnerChannel:
    t, c = _tables(spark, root), _cfg(cfg)
    channel = PartnerChannel(t, c)
    channel.cache = refresh_profit_cache(t, c, period_orders=channel.orders)
    if validate:
        channel.validate()
    return channel


def parse_profit_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Profit read from every distinct successful lookup body."""
    return lookup.parse_profit_bodies(_tables(spark, root).profit_responses)


def lookup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Final lookup outcome per barcode under the retry rules."""
    return lookup.lookup_outcomes(_tables(spark, root).profit_responses)


def load_profit_cache(spark: SparkSession, root: str) -> DataFrame:
    """Exports the lookup outcomes as a cache file and imports it back as rows."""
    from paysplit.sources.profit_cache import load_cache_file, write_cache_file
    import uuid
    path = f"{work_dir(spark)}/cache_files/{uuid.uuid4().hex}"
    write_cache_file(lookup.lookup_outcomes(_tables(spark, root).profit_responses), path)
    return load_cache_file(spark, path)


def uncached_barcodes(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Barcodes of the period's partner orders missing from the cache at the period start."""
    from paysplit.plans.lookups import replayed_cache_before
    t, c = _tables(spark, root), _cfg(cfg)
    return lookup.uncached_barcodes(_partner_orders_of(t, c), replayed_cache_before(t, c))


def profit_lookup_refresh(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """The profit cache after looking up every uncached barcode of the period once."""
    return refresh_profit_cache(_tables(spark, root), _cfg(cfg))


def lookup_stats(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Cache entry counts and partner order rows by revenue state, after a refresh."""
    channel = _partner_channel(spark, root, cfg, validate=False)
    return lookup.lookup_stats(channel.cache, channel.with_profit)


def partner_order_commissions(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Per partner order row: looked-up profit, failure flag and commission split."""
    return _partner_channel(spark, root, cfg).commissions


def late_partner_profits(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                         as_of: dt.datetime = CLOSED_AT) -> DataFrame:
    """Partner orders whose profit became known only after the period was closed, with the commission owed."""
    return late_profits(_tables(spark, root), _cfg(cfg), as_of)


def partner_commission_details(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                               out_root: str | None = None) -> DataFrame:
    """Writes and returns the partner details report of the period."""
    channel = _partner_channel(spark, root, cfg)
    return _stored_report(spark, root, "partner_commission_details", channel.cfg, channel.details(), out_root)


def partner_commission_summary(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                               out_root: str | None = None) -> DataFrame:
    """Writes and returns the partner summary report of the period (roster of both channels)."""
    channel = _partner_channel(spark, root, cfg)
    return _stored_report(spark, root, "partner_commission_summary", channel.cfg,
                          channel.summary(_direct_orders_of(channel.t, channel.cfg)), out_root)


def partner_profit_by_customer(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Looked-up partner profit per customer, with unknown and failed counts."""
    return analytics.partner_profit_by_customer(_partner_channel(spark, root, cfg, validate=False).with_profit)


def senior_inflow_ranking(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Roles receiving commission shares, ranked per channel."""
    direct = _validated_direct(spark, root, cfg).commissions_exact
    partner = _partner_channel(spark, root, cfg).commissions_exact
    return analytics.senior_inflow_ranking(direct, partner)


def share_flows(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Commission shares moving between roles in the period, per channel."""
    direct = _validated_direct(spark, root, cfg).commissions_exact
    partner = _partner_channel(spark, root, cfg).commissions_exact
    return analytics.share_flows(direct, partner)


# --- quality checks -------------------------------------------------------------------------

def missing_owner(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Partner orders without a selling user."""
    return quality.missing_owner(_partner_orders_of(_tables(spark, root), _cfg(cfg, WHOLE_SPAN)))


def _both_channels(spark: SparkSession, root: str, cfg: RunConfig | None):
    """Both channels' order rows, each computed once (several checks read them)."""
    t, c = _tables(spark, root), _cfg(cfg, WHOLE_SPAN)
    return t, c, DirectChannel(t, c).orders, PartnerChannel(t, c).orders


def placeholder_owner(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Orders owned by a negative placeholder user, either channel."""
    _, _, direct, partner = _both_channels(spark, root, cfg)
    return quality.placeholder_owner_rows(direct, partner).distinct()


def unresolved_role(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Orders whose user has no sales role, either channel."""
    t, c, direct, partner = _both_channels(spark, root, cfg)
    return quality.unresolved_role_rows(direct, partner, t.staff, c).distinct()


def missing_customer(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Commission rows that need a customer for the split rules but have none."""
    t, c, direct, partner = _both_channels(spark, root, cfg)
    chosen = orders_ops.first_order_per_sample(direct)
    known = lookup.lookup_outcomes(t.profit_responses).filter(~F.col("failed")).select("barcode")
    partner_known = partner.join(known, "barcode", "left_semi")
    return quality.missing_customer_rows(chosen, partner_known).distinct()


def empty_inputs(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Row counts of the inputs whose emptiness ends a run early."""
    t, c = _tables(spark, root), _cfg(cfg)
    usd = payments_ops.payments_usd(t.payments, t.charges, c)
    return quality.empty_inputs(usd, _partner_orders_of(t, c))


def offender_sample(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """First 50 offenders and the row total of each ownership problem."""
    t, c, direct, partner = _both_channels(spark, root, cfg)
    problems = {
        "missing_owner": quality.missing_owner_rows(partner).select(
            F.lit("partner").alias("channel"), "order_id", "sales_user_id"),
        "placeholder_owner": quality.placeholder_owner_rows(direct, partner),
        "unresolved_role": quality.unresolved_role_rows(direct, partner, t.staff, c),
    }
    return quality.offender_sample(problems, c.offenders_shown)


def missing_samples(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                    samples: DataFrame | None = None) -> DataFrame:
    """Direct orders whose sample id is absent from the sample registry (the ``samples`` table by default)."""
    t, c = _tables(spark, root), _cfg(cfg)
    registry = t.samples if samples is None else samples
    return (_direct_orders_of(t, c).select("order_id", "sample_id").distinct()
            .join(registry.select("sample_id"), "sample_id", "left_anti"))


# --- months and restatements ----------------------------------------------------------------

def rep_commission_by_month(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Direct summary for every month of the data; unresolvable orders left out."""
    return monthly.rep_commission_by_month(_tables(spark, root), _cfg(cfg))


def partner_commission_by_month(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Partner summary for every month of the data; unresolvable rows left out."""
    return monthly.partner_commission_by_month(_tables(spark, root), _cfg(cfg))


def rep_month_over_month(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Month-over-month change of each rep's final direct commission."""
    return monthly.rep_month_over_month(rep_commission_by_month(spark, root, cfg))


def commission_restatement(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                           as_of: dt.datetime = RESTATEMENT_AS_OF) -> DataFrame:
    """Change of each rep's direct commission once later deletions are taken out."""
    return monthly.commission_restatement(_tables(spark, root), _cfg(cfg), as_of)


def late_refunds(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Orders refunded in a later month than created."""
    t = _tables(spark, root)
    return analytics.late_refunds(t.payments, t.charges, t.sales_orders, _cfg(cfg))


def revenue_runoff(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """How the direct revenue of each order month arrives and is refunded over the months after."""
    t = _tables(spark, root)
    return analytics.revenue_runoff(t.payments, t.charges, t.sales_orders, _cfg(cfg))


def refund_rate_by_customer(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Refunded share of each customer's USD payments."""
    t = _tables(spark, root)
    return analytics.refund_rate_by_customer(t.payments, t.charges, t.sales_orders, _cfg(cfg))


def payment_lag_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Days from order creation to first payment, per billing method."""
    t = _tables(spark, root)
    return analytics.payment_lag_by_method(t.payments, t.charges, t.sales_orders)


def monthly_commission_run(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                           out_root: str | None = None) -> DataFrame:
    """Validates, refreshes the cache and writes the four reports of the period.

    Without ``out_root`` the reports go to a folder of the work area kept per input folder.
    """
    return monthly.monthly_commission_run(_tables(spark, root), _cfg(cfg), out_root or _report_root(spark, root))


def _month(year: int, month: int, **rates: str) -> RunConfig:
    cfg = DEFAULT.with_period(Period.month(year, month))
    return replace(cfg, fx_rates={code: Decimal(rate) for code, rate in rates.items()}) if rates else cfg


# Months closed by the catch-up unless others are given, with month-end rates to USD.
CATCH_UP_MONTHS = (
    _month(2026, 1, usd="1", eur="1.20", gbp="1.38", chf="1.31", nok="0.104", sek="0.114", mxn="0.058",
           jpy="0.0066", dkk="0.16"),
    _month(2026, 2),
)


def commission_catch_up(spark: SparkSession, root: str, months: tuple[RunConfig, ...] = CATCH_UP_MONTHS,
                        out_root: str | None = None) -> DataFrame:
    """Closes several months in order, each with its own rates, one lasting profit cache and a sample check."""
    t = _tables(spark, root)
    return monthly.commission_catch_up(t, months, out_root or f"{_report_root(spark, root)}/catch_up", samples=t.samples)


def commission_report_export(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                             out_root: str | None = None) -> DataFrame:
    """Exports the period's four reports as CSV files, under ``csv`` in the report folder."""
    out = out_root or _report_root(spark, root)
    return monthly.commission_report_export(_tables(spark, root), _cfg(cfg), out, f"{out}/csv")


def commission_revenue_bridge(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """From all payments of the period to the direct revenue that earns commission."""
    return statements.commission_revenue_bridge(_tables(spark, root), _cfg(cfg))


def commission_statements(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """The orders behind every user's final commission, per channel."""
    t, c = _tables(spark, root), _cfg(cfg)
    return statements.commission_statements(t, c, refresh_profit_cache(t, c))


def split_plan_simulation(spark: SparkSession, root: str, cfg: RunConfig | None = None,
                          proposed_rules: DataFrame | None = None) -> DataFrame:
    """Final commissions under proposed split rules (by default, every general share halved)."""
    t, c = _tables(spark, root), _cfg(cfg)
    rules = statements.halved_general_rules(t.split_rules) if proposed_rules is None else proposed_rules
    return statements.split_plan_simulation(t, c, refresh_profit_cache(t, c), rules)


# --- estimates ------------------------------------------------------------------------------

def approx_distinct_patients_by_rep(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Estimated distinct patients per selling user among the period's direct orders."""
    return approx.approx_distinct_patients_by_rep(_direct_orders_of(_tables(spark, root), _cfg(cfg)))


def approx_order_revenue_quantiles(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Estimated quantiles of net order revenue per billing method."""
    t, c = _tables(spark, root), _cfg(cfg)
    return approx.approx_order_revenue_quantiles(
        payments_ops.order_revenue_exact(t.payments, t.charges, c), t.sales_orders)


def approx_frequent_charges(spark: SparkSession, root: str) -> DataFrame:
    """Charges holding a large share of all payment rows."""
    return approx.approx_frequent_charges(_tables(spark, root).payments)


# --- streams --------------------------------------------------------------------------------

# Layout version of the stream state and sinks; a new version starts from new folders, since a
# checkpoint written with another layout cannot be resumed.
STREAM_STATE_VERSION = 3


def _stream_dir(spark: SparkSession, root: str, name: str, cfg: RunConfig | None = None) -> str:
    """The checkpoint and sink folder of one stream job over one input folder and configuration (resumable)."""
    key = hashlib.sha1(f"{root}|{STREAM_STATE_VERSION}|{cfg}".encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/streams/{name}/{key}"


def stream_payment_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated payment feed maintained from the payment stream."""
    from paysplit.sources.tables import table_path
    from paysplit.streaming.payments import run_payment_dedup
    return run_payment_dedup(spark, table_path(root, "payments"),
                             _stream_dir(spark, root, "payment_dedup")).select(
        "apply_id", "charge_id", F.col("amount").cast("double").alias("amount"), "created_at", "deleted_at")


def stream_order_revenue(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Running per-order revenue maintained from the payment stream."""
    from paysplit.sources.tables import table_path
    from paysplit.streaming.payments import run_order_revenue
    t = _tables(spark, root)
    return run_order_revenue(spark, table_path(root, "payments"), t.charges, _cfg(cfg),
                             _stream_dir(spark, root, "order_revenue", _cfg(cfg)))


def stream_daily_rep_revenue(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Daily direct net revenue per selling user maintained from the payment stream."""
    from paysplit.sources.tables import table_path
    from paysplit.streaming.payments import run_daily_rep_revenue
    t = _tables(spark, root)
    return run_daily_rep_revenue(spark, table_path(root, "payments"), t.charges, t.sales_orders, t.order_owner,
                                 _cfg(cfg), _stream_dir(spark, root, "daily_rep_revenue", _cfg(cfg)))


def stream_lookup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Profit lookup outcomes maintained from the stream of recorded attempts."""
    from paysplit.sources.tables import table_path
    from paysplit.streaming.lookups import run_lookup_outcomes
    return run_lookup_outcomes(spark, table_path(root, "profit_responses"),
                               _stream_dir(spark, root, "lookup_outcomes"))


def billing_extract_ingest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Typed snapshot tables of the twelve extracts, with the rows stored per table."""
    from paysplit.sources.ingest import ingest
    out = out_root or f"{work_dir(spark)}/extracts/{hashlib.sha1(root.encode()).hexdigest()[:16]}"
    return ingest(spark, root, out)


# --- models ---------------------------------------------------------------------------------

def refund_propensity_model(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Learned chance of a refund after the period's start for every order paid by then, trained 60 days earlier."""
    from paysplit.operators import models
    t, c = _tables(spark, root), _cfg(cfg)
    past, current = (materialize(spark, models.order_refund_features(
        t.payments, t.charges, t.sales_orders, t.order_items, c, known_at))
        for known_at in (c.period.start - dt.timedelta(days=60), c.period.start))
    return models.refund_propensity_model(past, current)


def rep_revenue_forecast(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Learned next-month direct revenue of every selling user from their monthly history."""
    from paysplit.operators import models
    t, c = _tables(spark, root), _cfg(cfg)
    revenue = payments_ops.order_revenue_exact(t.payments, t.charges, c, period=None, by_month=True)
    direct = orders_ops.direct_orders(t.sales_orders, t.customers, t.order_owner, revenue, c, ("month",))
    staffed = direct.join(orders_ops.sales_staff(t.staff, c).select(F.col("user_id").alias("sales_user_id")),
                          "sales_user_id", "left_semi")
    net = (staffed.select("month", "order_id", "sales_user_id")
           .join(revenue.select("month", "order_id",
                                (F.col("revenue_payment") + F.col("revenue_refund")).cast("double").alias("net")),
                 ["month", "order_id"]))
    return models.rep_revenue_forecast(materialize(spark, models.monthly_rep_revenue(net)))


def lookup_failure_model(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Learned chance that the profit lookup fails, for barcodes that come with the period or later."""
    from paysplit.operators import models
    t, c = _tables(spark, root), _cfg(cfg)
    features = materialize(spark, models.barcode_features(t.sales_orders,
                                                          lookup.lookup_outcomes(t.profit_responses), c))
    return models.lookup_failure_model(features, c.period.start)


def payment_anomaly_scores(spark: SparkSession, root: str, cfg: RunConfig | None = None) -> DataFrame:
    """Unsupervised anomaly score of every live payment."""
    from paysplit.operators import models
    t, c = _tables(spark, root), _cfg(cfg)
    features = materialize(spark, models.payment_features(t.payments, t.charges, t.sales_orders, c))
    return models.payment_anomaly_scores(features)
