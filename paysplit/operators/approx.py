"""Bounded-memory estimates: distinct counts, quantiles and frequent items.

Each uses a mergeable sketch aggregated map-side (a theta sketch, the
Greenwald-Khanna quantile summary, a frequent-items sketch), so memory per
task is fixed however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The distinct-count sketch is exact up to 2**DISTINCT_BITS values; above, its standard error is below 1%.
DISTINCT_BITS = 14
# Quantile accuracy: rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Items tracked by the frequent-items sketch; its count error is about 3.5 / this share of N.
FREQUENT_TRACKED = 10_000


def approx_distinct_patients_by_rep(direct: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL patients per selling user."""
    return direct.groupBy("sales_user_id").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", DISTINCT_BITS)).cast("double").alias("patients_estimate"))


def approx_order_revenue_quantiles(revenue: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Per billing method: order count and estimated p50, p90, p99 of net order revenue."""
    net = (F.col("revenue_payment") + F.col("revenue_refund")).cast("double")
    rows = revenue.join(sales_orders.select("order_id", "charge_method"), "order_id").select(
        "charge_method", net.alias("net"))
    q = F.percentile_approx("net", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("charge_method").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "charge_method", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def approx_frequent_charges(payments: DataFrame, min_share: float = 0.01,
                            max_share_missed: float = 0.005) -> DataFrame:
    """Charges holding at least ``min_share`` of the distinct payments, with estimated counts.

    Payments are counted once per apply_id (deduplicated on (charge, apply id),
    which spreads a hot charge evenly).  The sketch keeps a fixed number of
    counters; candidates are cut at the midpoint between the two shares, which
    the sketch's error bound keeps on the right side of both.
    """
    once = (payments.filter(F.col("charge_id").isNotNull())
            .groupBy("charge_id", "apply_id").agg(F.lit(1).alias("_one")).select("charge_id"))
    k = int(2 / max_share_missed)
    sketch = once.agg(F.count(F.lit(1)).alias("n"),
                      F.expr(f"approx_top_k(charge_id, {k}, {FREQUENT_TRACKED})").alias("top"))
    items = sketch.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("charge_id"), F.col("t.count").cast("double").alias("payments_estimate"))
    cut = (min_share + max_share_missed) / 2
    return (items.filter(F.col("payments_estimate") >= F.col("n") * F.lit(cut))
            .select(F.col("charge_id").cast("bigint").alias("charge_id"), "payments_estimate",
                    (F.col("payments_estimate") / F.col("n")).alias("share")))
