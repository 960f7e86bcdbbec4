"""The details and summary reports of a channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysplit.config import RunConfig
from paysplit.functions.money import TOTAL, as_double, round_money
from paysplit.functions.text import order_day

DETAIL_KEYS = ["sample_id", "patient_id", "customer_id", "customer_name", "order_time"]
DETAIL_MONEY = ["revenue_payment", "revenue_refund", "commission_from_revenue", "commission_final"]
SUMMARY_MONEY = ["revenue", "commission_from_self", "commission_from_others",
                 "commission_to_others", "commission_final"]
SUM_REVENUE = T.DecimalType(30, 6)


def detail_report(commissions: DataFrame, with_failures: bool = False) -> DataFrame:
    """Per (sample, patient, customer, name, day): money sums, role and comment of the first order.

    Rows with a NULL grouping key are left out (they still count in the
    summary).  With ``with_failures`` a group holding a failed lookup shows
    NULL money and ``api_failed`` true.
    """
    df = commissions.withColumn("order_time", order_day(F.col("created_date")))
    for key in DETAIL_KEYS:
        df = df.filter(F.col(key).isNotNull())
    first = F.min(F.struct("order_id", "sales_user_id", "sales_role_id", "comment"))
    aggs = [F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in DETAIL_MONEY]
    aggs.append(first.alias("_first"))
    if with_failures:
        aggs.append(F.bool_or("api_failed").alias("api_failed"))
    grouped = df.groupBy(*DETAIL_KEYS).agg(*aggs)
    masked = (lambda c: F.when(F.col("api_failed"), F.lit(None)).otherwise(F.col(c))) if with_failures \
        else (lambda c: F.col(c))
    cols = [*DETAIL_KEYS, F.col("_first.sales_role_id").alias("sales_id"),
            *[as_double(masked(c)).alias(c) for c in DETAIL_MONEY],
            F.col("_first.comment").alias("comment")]
    if with_failures:
        cols.append("api_failed")
    return grouped.select(*cols)


def summary_report(commissions: DataFrame, roster: DataFrame, seniors: DataFrame,
                   cfg: RunConfig, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per roster rep: revenue, own commission, shares received and given, final; cents, half-even.

    ``commissions`` must already hold only the rows that count.  Per-rep sums
    and the per-role inflow are aggregated before they meet the small roster,
    so reps or seniors with many orders never gather rows in one task.
    """
    net = (F.col("revenue_payment") + F.col("revenue_refund")).cast(SUM_REVENUE)
    per_user = commissions.groupBy(*keys, F.col("sales_user_id").alias("new_sales_id")).agg(
        F.sum(net).cast(SUM_REVENUE).alias("revenue"),
        (-F.sum("commission_paid_total")).cast(TOTAL).alias("commission_to_others"))
    inflow = (commissions.filter(F.col("senior_sales_id").isNotNull())
              .groupBy(*keys, F.col("senior_sales_id").alias("sales_id"))
              .agg(F.sum("commission_paid_to_senior").cast(TOTAL).alias("commission_from_others")))
    senior = seniors.select(F.col("role_id").alias("sales_id"), "senior_sales_id")
    df = (roster.select(*keys, "new_sales_id", "sales_id", "sales_name")
          .join(per_user, [*keys, "new_sales_id"], "left")
          .join(inflow, [*keys, "sales_id"], "left")
          .join(senior, "sales_id", "left"))
    revenue = F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM_REVENUE)
    own = (revenue * F.lit(cfg.commission_rate)).cast(TOTAL)
    received = F.coalesce(F.col("commission_from_others"), F.lit(0)).cast(TOTAL)
    given = F.coalesce(F.col("commission_to_others"), F.lit(0)).cast(TOTAL)
    final = (own + received + given).cast(TOTAL)
    senior_id = F.coalesce(F.col("senior_sales_id"),
                           F.when(F.col("sales_id").isin(*cfg.root_roles), F.col("sales_id")),
                           F.lit(0))
    return df.select(
        *keys, "new_sales_id", "sales_id", senior_id.cast("bigint").alias("senior_sales_id"), "sales_name",
        as_double(round_money(revenue)).alias("revenue"),
        as_double(round_money(own)).alias("commission_from_self"),
        as_double(round_money(received)).alias("commission_from_others"),
        as_double(round_money(given)).alias("commission_to_others"),
        as_double(round_money(final)).alias("commission_final"),
    )
