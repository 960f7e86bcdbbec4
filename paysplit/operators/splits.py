"""Commission split rules: compilation, resolution, shares, seniors and rule-graph checks.

Rules are percents of an order's base commission.  Per giving role there is a
general group (customer NULL) and optional customer-specific groups; a
specific group replaces the general one.  Percents are not capped.  All shares
to others are paid to the *last* recipient by rule order, while the summaries
display the *first* general recipient as the rep's senior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysplit.config import RunConfig
from paysplit.functions.money import COMMISSION, SHARE, as_double, commission_base, percent_share

PERCENT = T.DecimalType(12, 6)


def compile_rules_exact(split_rules: DataFrame) -> DataFrame:
    """One row per (role_id, customer_id) group with total and paid-out percents and recipients."""
    to_other = F.col("to_sales") != 0
    return split_rules.groupBy("role_id", "customer_id").agg(
        F.sum("ratio").cast(PERCENT).alias("total_percent"),
        F.coalesce(F.sum(F.when(to_other, F.col("ratio"))), F.lit(0)).cast(PERCENT).alias("percent_to_others"),
        F.max(F.when(to_other, F.struct("seq", "to_sales")))["to_sales"].alias("last_recipient"),
        F.min(F.when(to_other, F.struct("seq", "to_sales")))["to_sales"].alias("first_recipient"),
        F.count(F.lit(1)).alias("rules"),
    )


def compiled_split_rules(split_rules: DataFrame) -> DataFrame:
    df = compile_rules_exact(split_rules)
    return df.select("role_id", "customer_id",
                     as_double(F.col("total_percent")).alias("total_percent"),
                     as_double(F.col("percent_to_others")).alias("percent_to_others"),
                     "last_recipient", "first_recipient", "rules")


def resolve_rules(df: DataFrame, compiled: DataFrame) -> DataFrame:
    """Adds the rule group that applies to each row (by sales_role_id, customer_id).

    Adds ``rule_kind`` ('specific', 'general' or 'none'), ``total_percent``,
    ``percent_to_others`` and ``last_recipient``.
    """
    fields = ["total_percent", "percent_to_others", "last_recipient"]
    specific = compiled.filter(F.col("customer_id").isNotNull()).select(
        F.col("role_id").alias("_s_role"), F.col("customer_id").alias("_s_customer"),
        F.struct(*fields).alias("_specific"))
    general = compiled.filter(F.col("customer_id").isNull()).select(
        F.col("role_id").alias("_g_role"), F.struct(*fields).alias("_general"))
    joined = (df.join(specific, (F.col("sales_role_id") == F.col("_s_role"))
                      & (F.col("customer_id") == F.col("_s_customer")), "left")
              .join(general, F.col("sales_role_id") == F.col("_g_role"), "left"))
    chosen = F.when(F.col("_specific").isNotNull(), F.col("_specific")).otherwise(F.col("_general"))
    kind = (F.when(F.col("_specific").isNotNull(), F.lit("specific"))
            .when(F.col("_general").isNotNull(), F.lit("general")).otherwise(F.lit("none")))
    return (joined.withColumn("_rules", chosen).withColumn("rule_kind", kind)
            .select(*df.columns, "rule_kind",
                    F.col("_rules.total_percent").alias("total_percent"),
                    F.col("_rules.percent_to_others").alias("percent_to_others"),
                    F.col("_rules.last_recipient").alias("last_recipient")))


def split_commission(df: DataFrame, compiled: DataFrame, cfg: RunConfig,
                     known: F.Column | None = None) -> DataFrame:
    """Base commission, shares given away, the paid senior and the final commission.

    Expects decimal revenue_payment / revenue_refund, sales_role_id, customer_id
    and is_sandbox.  Sandbox rows get zeros and senior 0.  Rows where ``known``
    is false (revenue unknown) get NULL for every commission column.
    """
    resolved = resolve_rules(df, compiled)
    base = commission_base(F.col("revenue_payment") + F.col("revenue_refund"), cfg.commission_rate)
    paid_total = F.coalesce(percent_share(base, F.col("total_percent")), F.lit(0).cast(SHARE))
    paid_senior = F.coalesce(percent_share(base, F.col("percent_to_others")), F.lit(0).cast(SHARE))
    sandbox = F.col("is_sandbox")
    known = F.lit(True) if known is None else known

    def money(expr):
        return F.when(sandbox, F.lit(0)).when(~known, F.lit(None)).otherwise(expr)

    out = resolved.select(
        *df.columns, "rule_kind",
        money(base).cast(COMMISSION).alias("commission_from_revenue"),
        money(paid_total).cast(SHARE).alias("commission_paid_total"),
        money(paid_senior).cast(SHARE).alias("commission_paid_to_senior"),
        F.when(sandbox, F.lit(0)).when(~known, F.lit(None))
        .otherwise(F.col("last_recipient")).cast("bigint").alias("senior_sales_id"),
    )
    return out.withColumn(
        "commission_final",
        (F.col("commission_from_revenue") - F.col("commission_paid_total")).cast(SHARE))


def senior_of_role(staff: DataFrame, split_rules: DataFrame, cfg: RunConfig) -> DataFrame:
    """Displayed senior of every sales role: itself for root roles, else its first general recipient, else 0."""
    roles = (staff.filter((F.col("role") == cfg.sales_role) & F.col("role_id").isNotNull())
             .select("role_id").distinct())
    first = (compile_rules_exact(split_rules).filter(F.col("customer_id").isNull())
             .select(F.col("role_id").alias("_rule_role"), "first_recipient"))
    joined = roles.join(first, F.col("role_id") == F.col("_rule_role"), "left")
    senior = (F.when(F.col("role_id").isin(*cfg.root_roles), F.col("role_id"))
              .otherwise(F.coalesce(F.col("first_recipient"), F.lit(0))))
    return joined.select("role_id", senior.cast("bigint").alias("senior_sales_id"))


def rule_edges(split_rules: DataFrame) -> DataFrame:
    """Distinct edges role_id -> to_sales of the general rules that pay someone."""
    return (split_rules.filter(F.col("customer_id").isNull() & (F.col("to_sales") != 0))
            .select(F.col("role_id").alias("src"), F.col("to_sales").alias("dst")).distinct())


def split_rule_reachability(spark: SparkSession, split_rules: DataFrame,
                            max_steps: int | None = None) -> DataFrame:
    """(role_id, reaches, hops): every role reachable through general rules, fewest edges.

    Breadth-first search as a fixpoint of joins: each round extends the newest
    frontier by one edge and keeps pairs not seen before.  The loop runs once per
    path length (the graph's diameter), never per row; each round's result is
    checkpointed so lineage stays short.
    """
    from paysplit.session import materialize

    edges = materialize(spark, rule_edges(split_rules))
    known = materialize(spark, edges.select(F.col("src").alias("role_id"), F.col("dst").alias("reaches"),
                                            F.lit(1).alias("hops")))
    frontier = known
    step = 1
    while max_steps is None or step < max_steps:
        step += 1
        nxt = (frontier.join(edges, F.col("reaches") == F.col("src"))
               .select("role_id", F.col("dst").alias("reaches"), F.lit(step).alias("hops"))
               .distinct()
               .join(known, ["role_id", "reaches"], "left_anti"))
        nxt = materialize(spark, nxt)
        if nxt.isEmpty():
            break
        known = materialize(spark, known.unionByName(nxt))
        frontier = nxt
    return known.select("role_id", "reaches", F.col("hops").cast("int").alias("hops"))


def split_rule_cycles(reachability: DataFrame) -> DataFrame:
    """Roles that reach themselves, with the shortest cycle length."""
    return (reachability.filter(F.col("role_id") == F.col("reaches"))
            .select("role_id", F.col("hops").alias("cycle_length")))
