"""Explaining a period's commissions: revenue bridge, itemised statements and trial split rules."""

from __future__ import annotations

import copy
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.config import RunConfig
from paysplit.functions.money import REVENUE, as_double
from paysplit.operators import payments
from paysplit.plans.direct import DirectChannel
from paysplit.plans.partner import PartnerChannel
from paysplit.session import materialize
from paysplit.sources.tables import Tables


def commission_revenue_bridge(tables: Tables, cfg: RunConfig) -> DataFrame:
    """From all payments of the period to the direct revenue that earns commission, in ten lines.

    Payments are summed per order first.  An order's sum is then taken out by the first rule that applies to
    it, or goes through the changes of product rules, fees and test customers; lines 1 to 9 add up to line 10.
    """
    paid = materialize(tables.spark, payments.order_revenue_exact(
        tables.payments, tables.charges, cfg, with_unlinked=True))
    channel = DirectChannel(tables, cfg, reuse_commissions=True)
    channel.revenue = paid.where(F.col("order_id").isNotNull())
    channel.validate()

    def net(name: str):
        return (F.col("revenue_payment").cast(REVENUE) + F.col("revenue_refund").cast(REVENUE)).alias(name)

    known = tables.sales_orders.select("order_id", "charge_method", "sample_id", F.lit(True).alias("known"))
    adjusted = channel.adjustments_exact.select("order_id", net("after_fees"), "fees_deducted")
    kept = channel.commissions_exact.select("order_id", net("final"))
    df = (paid.select("order_id", net("paid")).join(known, "order_id", "left")
          .join(adjusted, "order_id", "left").join(kept, "order_id", "left"))

    method, sample = F.col("charge_method"), F.col("sample_id")
    leaves = (F.when(F.col("known").isNull(), 2)
              .when(method.isNull() | (method == cfg.partner_method), 3)
              .when(sample.isNull() | sample.isin(*cfg.excluded_direct_samples), 4)
              .when(F.col("after_fees").isNull(), 5)
              .when(F.col("final").isNull(), 6))
    df = df.withColumn("leaves", leaves)
    products = F.col("after_fees") + F.col("fees_deducted") - F.col("paid")
    stays = F.col("leaves").isNull()
    lines = [("payments", F.lit(True), F.col("paid"))]
    lines += [(name, F.col("leaves") == step, -F.col("paid"))
              for step, name in enumerate(("no order", "not direct", "no sample", "no rep", "redraw"), 2)]
    lines += [(name, stays & (change != 0), change) for name, change in (
        ("products", products), ("fees", -F.col("fees_deducted")), ("sandbox", F.col("final") - F.col("after_fees")))]
    lines += [("commissionable", stays, F.col("final"))]
    sums = df.agg(*[F.struct(
        F.lit(step).alias("step"), F.lit(name).alias("line"),
        F.count_if(applies & F.col("order_id").isNotNull()).alias("orders"),
        as_double(F.coalesce(F.sum(F.when(applies, amount)), F.lit(0))).alias("amount"),
    ).alias(f"line{step}") for step, (name, applies, amount) in enumerate(lines, 1)])
    return sums.select(F.inline(F.array(*sums.columns)))


def _statement_lines(commissions: DataFrame, roster: DataFrame) -> DataFrame:
    """What each order row adds to or takes from the users of a roster."""
    users = roster.select("channel", "new_sales_id", "sales_id")
    columns = ["channel", "new_sales_id", "order_id", F.col("sales_role_id").alias("giving_role"), "created_date",
               "customer_name"]
    own = commissions.join(users, F.col("sales_user_id") == F.col("new_sales_id")).select(*columns, F.inline(F.array(
        F.struct(F.lit("own").alias("kind"), F.col("commission_from_revenue").cast("decimal(35,16)").alias("amount")),
        F.struct(F.lit("given").alias("kind"), (-F.col("commission_paid_total")).alias("amount")))))
    received = commissions.join(users, F.col("senior_sales_id") == F.col("sales_id")).select(
        *columns, F.lit("received").alias("kind"), F.col("commission_paid_to_senior").alias("amount"))
    return own.unionByName(received)


def commission_statements(tables: Tables, cfg: RunConfig, profit_cache: DataFrame) -> DataFrame:
    """The orders behind each user's final commission, per channel: earned, given away and received.

    A user's amounts in a channel add up to the summary's final commission.  Every user of a role that
    receives a share gets it in full.
    """
    direct, partner = _validated(tables, cfg, profit_cache)
    lines = _statement_lines(direct.commissions_exact, direct.roster).unionByName(
        _statement_lines(partner.counted, partner.roster(direct.orders)))
    amount = F.sum("amount")
    return (lines.groupBy("channel", "new_sales_id", "kind", "order_id", "giving_role")
            .agg(F.min("created_date").alias("created_date"), F.min("customer_name").alias("customer_name"),
                 amount.alias("amount"))
            .where((F.col("kind") == "own") | (F.col("amount") != 0))
            .withColumn("amount", as_double(F.col("amount"))))


def split_plan_simulation(tables: Tables, cfg: RunConfig, profit_cache: DataFrame,
                          proposed_rules: DataFrame) -> DataFrame:
    """Each user's final commission under the current and under proposed split rules; nothing is stored."""
    direct, partner = _validated(tables, cfg, profit_cache)

    def finals(d: DirectChannel, p: PartnerChannel, name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            summary.select(F.lit(channel).alias("channel"), "new_sales_id", "sales_id", F.col("commission_final").alias(name))
            for channel, summary in (("direct", d.summary()), ("partner", p.summary(d.orders)))])

    current = finals(direct, partner, "final_current")
    proposed = finals(_under_rules(direct, proposed_rules), _under_rules(partner, proposed_rules), "final_proposed")
    return (current.join(proposed.drop("sales_id"), ["channel", "new_sales_id"])
            .withColumn("change", F.col("final_proposed") - F.col("final_current")))


def halved_general_rules(split_rules: DataFrame) -> DataFrame:
    """A plan that halves every share not tied to a customer."""
    ratio = F.col("ratio").cast("decimal(9,4)")
    return split_rules.withColumn("ratio", F.when(F.col("customer_id").isNull(), ratio * F.lit(0.5).cast("decimal(2,1)"))
                                  .otherwise(ratio).cast("decimal(9,4)"))


def _validated(tables: Tables, cfg: RunConfig, profit_cache: DataFrame) -> tuple[DirectChannel, PartnerChannel]:
    direct = DirectChannel(tables, cfg, reuse_commissions=True)
    partner = PartnerChannel(tables, cfg, profit_cache, reuse_commissions=True)
    direct.validate()
    partner.validate()
    return direct, partner


def _under_rules(channel, split_rules: DataFrame):
    """The same channel under other split rules; stages before the split are shared."""
    other = copy.copy(channel)
    other.t = channel.t.with_table("split_rules", split_rules)
    for stage in ("commissions_exact", "commissions", "counted"):
        other.__dict__.pop(stage, None)
    return other
