"""Partner channel: orders created in the period -> looked-up profit -> commissions.

No currency conversion, deductions or per-sample selection: each ownership row
is a commission row, and the profit comes from the barcode cache, refreshed
first so that every barcode of the period has an entry.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.config import RunConfig
from paysplit.functions.money import REVENUE, as_double
from paysplit.functions.text import moment
from paysplit.operators import lookup, orders, quality, reports, splits
from paysplit.plans.direct import MONEY_COLUMNS
from paysplit.session import materialize
from paysplit.sources.tables import Tables

PARTNER_COLUMNS = [
    "order_id", "sample_id", "customer_id", "patient_id", "created_date", "customer_name", "barcode",
    "sales_user_id", "sales_role_id", "is_sandbox", "api_failed", "revenue_payment", "revenue_refund",
    "commission_from_revenue", "commission_paid_total", "commission_paid_to_senior", "senior_sales_id",
    "commission_final", "comment",
]


class PartnerChannel:
    """The partner channel of one period, over a given profit cache."""

    def __init__(self, tables: Tables, cfg: RunConfig, cache: DataFrame | None = None,
                 checkpoint: bool = True, reuse_commissions: bool = False,
                 strict: bool = True, by_month: bool = False):
        self.t = tables
        self.cfg = cfg
        self._cache = cache
        self.checkpoint = checkpoint
        # Set when several outputs read the commission rows (details and summary of one run).
        self.reuse_commissions = reuse_commissions
        # Without strict, rows that would stop a run are left out instead.
        self.strict = strict
        # With by_month, each calendar month of the period is its own period, keyed by ``month``.
        self.keys: tuple[str, ...] = ("month",) if by_month else ()

    @cached_property
    def orders(self) -> DataFrame:
        df = orders.partner_orders(self.t.sales_orders, self.t.customers, self.t.order_owner,
                                   self.t.staff, self.cfg)
        if self.keys:
            df = df.withColumn("month", F.trunc("created_date", "month"))
        if not self.strict:
            df = df.filter(F.col("sales_user_id").isNotNull() & (F.col("sales_user_id") >= 0)
                           & F.col("sales_role_id").isNotNull())
        return materialize(self.t.spark, df) if self.checkpoint else df

    @property
    def cache(self) -> DataFrame:
        if self._cache is None:
            raise RuntimeError("the partner channel needs a refreshed profit cache")
        return self._cache

    @cache.setter
    def cache(self, cache: DataFrame) -> None:
        """Attaches the profit cache (for caches derived from this channel's own orders)."""
        self._cache = cache

    @cached_property
    def with_profit(self) -> DataFrame:
        return lookup.partner_revenue(self.orders, self.cache)

    def problems(self) -> dict[str, DataFrame]:
        rows = self.orders
        known = self.with_profit.filter(F.col("profit").isNotNull())
        return {
            "missing_owner": quality.missing_owner_rows(rows).select(
                F.lit("partner").alias("channel"), "order_id", "sales_user_id"),
            "placeholder_owner": quality.placeholder_owner_rows(None, rows),
            "unresolved_role": quality.unresolved_role_rows(None, rows, self.t.staff, self.cfg),
            "missing_customer": quality.missing_customer_rows(None, known),
        }

    def validate(self) -> None:
        quality.require_none(self.problems(), self.cfg.offenders_shown)

    @cached_property
    def commissions_exact(self) -> DataFrame:
        rows = self.with_profit
        if not self.strict:
            rows = rows.filter(F.col("customer_id").isNotNull() | F.col("profit").isNull())
        df = orders.flag_sandbox(rows, orders.sandbox_ids(self.t.sandbox_customers))
        profit = F.col("profit").cast(REVENUE)
        sandbox = F.col("is_sandbox")
        df = df.select(
            *[c for c in df.columns if c != "profit"],
            F.when(sandbox, F.lit(0)).otherwise(F.when(profit >= 0, profit).when(profit < 0, F.lit(0)))
            .cast(REVENUE).alias("revenue_payment"),
            F.when(sandbox, F.lit(0)).otherwise(F.when(profit < 0, profit).when(profit >= 0, F.lit(0)))
            .cast(REVENUE).alias("revenue_refund"),
            F.when(sandbox, F.lit(self.cfg.sandbox_comment)).otherwise(F.lit("")).alias("comment"),
            profit.isNotNull().alias("_known"),
        )
        compiled = splits.compile_rules_exact(self.t.split_rules)
        out = splits.split_commission(df, compiled, self.cfg, known=F.col("_known"))
        out = out.select(*self.keys, *PARTNER_COLUMNS, "_known")
        return materialize(self.t.spark, out) if self.checkpoint and self.reuse_commissions else out

    @cached_property
    def commissions(self) -> DataFrame:
        df = self.commissions_exact
        return df.select(*self.keys, *[as_double(F.col(c)).alias(c) if c in MONEY_COLUMNS else F.col(c)
                                       for c in PARTNER_COLUMNS])

    def roster(self, direct_orders: DataFrame) -> DataFrame:
        users = self.orders.select(*self.keys, "sales_user_id").unionByName(
            direct_orders.select(*self.keys, "sales_user_id")).distinct()
        return orders.channel_roster(users, self.t.staff, self.cfg, "partner", self.keys)

    def details(self) -> DataFrame:
        return reports.detail_report(self.commissions_exact, with_failures=True)

    @cached_property
    def counted(self) -> DataFrame:
        """The commission rows that count in the summary: those with a known profit."""
        return self.commissions_exact.filter(~F.col("api_failed") & F.col("_known"))

    def summary(self, direct_orders: DataFrame) -> DataFrame:
        seniors = splits.senior_of_role(self.t.staff, self.t.split_rules, self.cfg)
        return reports.summary_report(self.counted, self.roster(direct_orders), seniors, self.cfg, self.keys)


def late_partner_profits(tables: Tables, cfg: RunConfig, as_of: dt.datetime) -> DataFrame:
    """Partner orders of a closed period whose profit was unknown at ``as_of`` and is known now, with the commission owed.

    Outcomes come from the recorded answers, those received before ``as_of`` for the view then; the stored cache
    and reports are neither read nor changed.
    """
    channel = PartnerChannel(tables, cfg)
    barcodes = lookup.partner_barcodes(channel.orders)
    responses = tables.profit_responses.join(barcodes, "barcode", "left_semi")
    now = materialize(tables.spark, lookup.answer_from_outcomes(barcodes, lookup.lookup_outcomes(responses)))
    channel.cache = now
    channel.validate()
    known_then = lookup.lookup_outcomes(responses.filter(F.col("received_at") < moment(as_of))).filter(~F.col("failed"))
    late = now.filter(~F.col("failed")).join(known_then.select("barcode"), "barcode", "left_anti").select("barcode", "profit")
    return channel.commissions_exact.join(late, "barcode").groupBy("order_id", "sales_user_id", "barcode", "profit").agg(
        as_double(F.sum("commission_from_revenue")).alias("commission_from_revenue"),
        as_double(F.sum("commission_final")).alias("commission_final")).select(
        "order_id", "sales_user_id", "barcode", "profit", "commission_from_revenue", "commission_final")
