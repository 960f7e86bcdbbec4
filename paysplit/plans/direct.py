"""Direct channel: payments of the period -> adjusted order revenue -> commissions.

Order of steps: validate -> product rule -> fees -> one order per sample ->
sandbox zeroing -> commission split.  Stages are lazy DataFrames; the stage
that both the checks and the outputs read (the period's direct orders) is
checkpointed once to the shared folder, so it is computed a single time and
survives executor loss.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.config import RunConfig
from paysplit.functions.money import as_double
from paysplit.operators import deductions, orders, payments, quality, reports, splits
from paysplit.session import materialize
from paysplit.sources.tables import Tables

COMMISSION_COLUMNS = [
    "order_id", "sample_id", "customer_id", "patient_id", "created_date", "customer_name",
    "sales_user_id", "sales_role_id", "is_sandbox", "revenue_payment", "revenue_refund",
    "commission_from_revenue", "commission_paid_total", "commission_paid_to_senior",
    "senior_sales_id", "commission_final", "comment",
]
MONEY_COLUMNS = ["revenue_payment", "revenue_refund", "commission_from_revenue",
                 "commission_paid_total", "commission_paid_to_senior", "commission_final"]


class DirectChannel:
    """The direct channel of one period.

    ``strict`` runs the checks and raises on offenders; otherwise offending rows
    are left out (for multi-month trend reports that must not stop).
    """

    def __init__(self, tables: Tables, cfg: RunConfig, strict: bool = True,
                 checkpoint: bool = True, as_of=None, by_month: bool = False,
                 reuse_commissions: bool = False):
        self.t = tables
        self.cfg = cfg
        self.strict = strict
        self.checkpoint = checkpoint
        # Set when several outputs read the commission rows (details and summary of one run).
        self.reuse_commissions = reuse_commissions
        self.as_of = as_of
        # With by_month, each calendar month of the period is its own period, keyed by ``month``.
        self.keys: tuple[str, ...] = ("month",) if by_month else ()

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(self.t.spark, df) if self.checkpoint else df

    @cached_property
    def revenue(self) -> DataFrame:
        """Exact per-order revenue of the period (decimals), computed once."""
        return self._keep(payments.order_revenue_exact(self.t.payments, self.t.charges, self.cfg,
                                                       as_of=self.as_of, by_month=bool(self.keys)))

    @cached_property
    def all_orders(self) -> DataFrame:
        """direct_orders rows: one per ownership row of an order with revenue in the period."""
        df = orders.direct_orders(self.t.sales_orders, self.t.customers, self.t.order_owner,
                                  self.revenue, self.cfg, self.keys)
        return self._keep(orders.attach_role(df, self.t.staff, self.cfg))

    @cached_property
    def fee_violations(self) -> DataFrame:
        return deductions.fee_value_violations(self.t.order_attrs, self.cfg)

    def problems(self) -> dict[str, DataFrame]:
        direct = self.all_orders
        return {
            "placeholder_owner": quality.placeholder_owner_rows(direct, None),
            "unresolved_role": quality.unresolved_role_rows(direct, None, self.t.staff, self.cfg),
            "fee_value": quality.fee_violations_of(self.fee_violations, direct),
            "missing_customer": quality.missing_customer_rows(self.chosen, None),
        }

    def validate(self) -> None:
        quality.require_none(self.problems(), self.cfg.offenders_shown)

    @cached_property
    def orders(self) -> DataFrame:
        """direct_orders rows that take part: all of them, or in lenient mode the clean ones."""
        if self.strict:
            return self.all_orders
        # attach_role leaves the role of users without a sales role NULL.
        clean = (self.all_orders.where("sales_user_id >= 0 and sales_role_id is not null and customer_id is not null")
                 .join(self.fee_violations.select("order_id"), "order_id", "left_anti"))
        return self._keep(clean)

    @cached_property
    def adjustments_exact(self) -> DataFrame:
        """Per distinct order: adjusted decimal revenue, deductions and the comment."""
        keys = self.orders.select("order_id").distinct()
        rev = (self.revenue.join(self.orders.select(*self.keys, "order_id"), [*self.keys, "order_id"], "left_semi")
               .select(*self.keys, "order_id", "revenue_payment", "revenue_refund"))
        classes = deductions.order_item_classes(
            self.t.order_items.join(keys, "order_id", "left_semi"), self.cfg)
        consult = deductions.consultation_fees_exact(
            self.t.order_attrs.join(keys, "order_id", "left_semi"), self.cfg)
        concierge = deductions.concierge_fees_exact(
            self.t.concierge_fees.join(keys, "order_id", "left_semi"))
        return deductions.apply_adjustments(rev, classes, consult, concierge, self.cfg, self.keys)

    @cached_property
    def adjustments(self) -> DataFrame:
        return deductions.adjustments_as_double(self.adjustments_exact)

    @cached_property
    def chosen(self) -> DataFrame:
        """One direct_orders row per sample: the smallest order id (then user id)."""
        return orders.first_order_per_sample(self.orders, self.keys)

    @cached_property
    def commissions_exact(self) -> DataFrame:
        """Per kept order: sandbox-zeroed revenue and the commission split (decimals)."""
        adjusted = self.adjustments_exact.select(*self.keys, "order_id", "revenue_payment",
                                                 "revenue_refund", "comment")
        rows = self.chosen.drop("orders_in_sample").join(adjusted, [*self.keys, "order_id"])
        rows = orders.flag_sandbox(rows, orders.sandbox_ids(self.t.sandbox_customers))
        sandbox = F.col("is_sandbox")
        rows = rows.select(
            *[c for c in rows.columns if c not in ("revenue_payment", "revenue_refund", "comment")],
            F.when(sandbox, F.lit(0)).otherwise(F.col("revenue_payment")).cast("decimal(24,6)").alias("revenue_payment"),
            F.when(sandbox, F.lit(0)).otherwise(F.col("revenue_refund")).cast("decimal(24,6)").alias("revenue_refund"),
            F.when(sandbox, F.lit(self.cfg.sandbox_comment)).otherwise(F.col("comment")).alias("comment"),
        )
        compiled = splits.compile_rules_exact(self.t.split_rules)
        out = splits.split_commission(rows, compiled, self.cfg).select(*self.keys, *COMMISSION_COLUMNS, "rule_kind")
        return self._keep(out) if self.reuse_commissions else out

    @cached_property
    def commissions(self) -> DataFrame:
        return as_double_money(self.commissions_exact).select(*self.keys, *COMMISSION_COLUMNS)

    @cached_property
    def roster(self) -> DataFrame:
        users = self.orders.select(*self.keys, "sales_user_id").distinct()
        return orders.channel_roster(users, self.t.staff, self.cfg, "direct", self.keys)

    def details(self) -> DataFrame:
        return reports.detail_report(self.commissions_exact)

    def summary(self) -> DataFrame:
        seniors = splits.senior_of_role(self.t.staff, self.t.split_rules, self.cfg)
        return reports.summary_report(self.commissions_exact, self.roster, seniors, self.cfg, self.keys)


def as_double_money(df: DataFrame) -> DataFrame:
    return df.select(*[as_double(F.col(c)).alias(c) if c in MONEY_COLUMNS else F.col(c) for c in df.columns])
