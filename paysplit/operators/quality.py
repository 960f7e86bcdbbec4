"""Data-quality checks.  Each returns its violating rows; ``require_none`` stops a run.

When a run stops, it reports the first offenders (distinct, in a stable order)
and the total number of offending rows, computed by Spark; only that bounded
sample reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysplit.config import RunConfig
from paysplit.operators.orders import sales_staff

OFFENDER_COLUMNS = ["channel", "order_id", "sales_user_id"]


class ValidationError(RuntimeError):
    """A check found rows that must not reach the reports."""

    def __init__(self, problem: str, offenders: list, total: int):
        self.problem = problem
        self.offenders = offenders
        self.total = total
        lines = "\n".join(str(tuple(r)) for r in offenders)
        super().__init__(f"{problem}: {total} offending rows; first {len(offenders)}:\n{lines}")


def missing_owner_rows(partner: DataFrame) -> DataFrame:
    """Partner order rows without a selling user."""
    return partner.filter(F.col("sales_user_id").isNull())


def missing_owner(partner: DataFrame) -> DataFrame:
    return (missing_owner_rows(partner)
            .select("order_id", "barcode", "customer_id", "created_date").dropDuplicates(["order_id"]))


def _tagged(direct: DataFrame | None, partner: DataFrame | None, *extra: str) -> DataFrame:
    """Rows of both channels as (channel, order_id, sales_user_id, *extra)."""
    parts = [rows.select(F.lit(channel).alias("channel"), "order_id", "sales_user_id", *extra)
             for channel, rows in (("direct", direct), ("partner", partner)) if rows is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def placeholder_owner_rows(direct: DataFrame | None, partner: DataFrame | None) -> DataFrame:
    return _tagged(direct, partner).filter(F.col("sales_user_id") < 0)


def unresolved_role_rows(direct: DataFrame | None, partner: DataFrame | None, staff: DataFrame,
                         cfg: RunConfig) -> DataFrame:
    users = sales_staff(staff, cfg).select(F.col("user_id").alias("sales_user_id"))
    return (_tagged(direct, partner)
            .filter(F.col("sales_user_id").isNotNull() & (F.col("sales_user_id") >= 0))
            .join(users, "sales_user_id", "left_anti")
            .select(*OFFENDER_COLUMNS))


def missing_sample_rows(direct: DataFrame, samples: DataFrame) -> DataFrame:
    """Direct order rows whose sample is not in the registry."""
    return (_tagged(direct, None, "sample_id").join(samples.select("sample_id"), "sample_id", "left_anti")
            .select(*OFFENDER_COLUMNS))


def missing_customer_rows(direct_chosen: DataFrame | None, partner_known: DataFrame | None) -> DataFrame:
    """Commission rows without the customer their split rules need."""
    return (_tagged(direct_chosen, partner_known, "customer_id")
            .filter(F.col("customer_id").isNull()).select(*OFFENDER_COLUMNS))


def offender_sample(problems: dict[str, DataFrame], shown: int = 50) -> DataFrame:
    """Per problem: the first ``shown`` distinct (channel, order_id, sales_user_id) and the row total.

    Each problem is ranked within its own group by a window over the distinct
    offenders; the limit is the feature (what a stopped run prints).
    """
    tagged = None
    for name, rows in problems.items():
        part = rows.select(F.lit(name).alias("problem"), *OFFENDER_COLUMNS)
        tagged = part if tagged is None else tagged.unionByName(part)
    totals = tagged.groupBy("problem").agg(F.count(F.lit(1)).alias("total"))
    distinct = tagged.distinct()
    order = Window.partitionBy("problem").orderBy(
        F.col("channel").asc_nulls_first(), F.col("order_id").asc_nulls_first(),
        F.col("sales_user_id").asc_nulls_first())
    first = (distinct.withColumn("_rank", F.row_number().over(order))
             .filter(F.col("_rank") <= shown).drop("_rank"))
    return first.join(totals, "problem")


def require_none(problems: dict[str, DataFrame], shown: int = 50) -> None:
    """Raises ValidationError for the first problem that has rows.

    One aggregation counts the rows of every problem (map-side combined); the
    offender listing is only computed when something is wrong.
    """
    if not problems:
        return
    tagged = None
    for name, rows in problems.items():
        part = rows.select(F.lit(name).alias("problem"))
        tagged = part if tagged is None else tagged.unionByName(part)
    totals = {r["problem"]: r["n"] for r in tagged.groupBy("problem").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name in problems:
        if totals.get(name):
            sample = offender_sample({name: problems[name]}, shown)
            rows = sample.orderBy(F.col("channel").asc_nulls_first(), F.col("order_id").asc_nulls_first(),
                                  F.col("sales_user_id").asc_nulls_first()).collect()
            raise ValidationError(name, [tuple(r[c] for c in OFFENDER_COLUMNS) for r in rows], totals[name])


def empty_inputs(payments_usd: DataFrame, partner: DataFrame) -> DataFrame:
    """Row counts of the inputs whose emptiness ends a run early."""
    counts = (payments_usd.agg(F.count(F.lit(1)).alias("payments"),
                               F.count_distinct("order_id").alias("order_ids")))
    partner_count = partner.agg(F.count(F.lit(1)).alias("partner_orders"))
    stacked = (counts.select(F.lit("payments").alias("input"), F.col("payments").alias("rows"))
               .unionByName(counts.select(F.lit("order_ids").alias("input"), F.col("order_ids").alias("rows")))
               .unionByName(partner_count.select(F.lit("partner_orders").alias("input"),
                                                 F.col("partner_orders").alias("rows"))))
    return stacked.withColumn("empty", F.col("rows") == 0)


def fee_violations_of(violations: DataFrame, orders: DataFrame) -> DataFrame:
    """Fee-value violations of the given orders, in offender shape."""
    return (violations.join(orders.select("order_id", "sales_user_id"), "order_id")
            .select(F.lit("direct").alias("channel"), "order_id", "sales_user_id"))
