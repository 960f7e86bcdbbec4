"""Exact order statistics against brute force; estimates within their stated bounds."""

import math
import random

from pyspark.sql import functions as F

from paysplit import jobs
from paysplit.operators.stats import kth_smallest
from paysplit.jobs_sql import EXACT_DISTINCT_PATIENTS_BY_REP
from paysplit.testing import duckdb_rows


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([rng.randrange(0, 1 << 62), rng.randrange(0, 50)]))
            for g in ["a", "b", None] for _ in range(rng.randrange(1, 300))]
    rows += [("hot", 7)] * 500 + [("hot", 9)] * 3          # one group holds most rows
    df = spark.createDataFrame(rows, "g string, v long")
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    ks = {g: rng.randrange(1, len(vs) + 1) for g, vs in groups.items()}
    rank = spark.createDataFrame(list(ks.items()), "g string, k long")
    got = {r["g"]: r["v"] for r in kth_smallest(df, "g", "v", rank).collect()}
    assert got == {g: sorted(vs)[ks[g] - 1] for g, vs in groups.items()}


def test_distinct_patients_within_five_percent(spark, sf001):
    got = {r["sales_user_id"]: r["patients_estimate"]
           for r in jobs.approx_distinct_patients_by_rep(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, EXACT_DISTINCT_PATIENTS_BY_REP)
    assert len(got) == len(exact)
    for user, n in exact:
        assert abs(got[user] - n) <= 0.05 * n


def test_quantiles_within_rank_bounds(spark, sf001):
    quantiles = jobs.approx_order_revenue_quantiles(spark, sf001).collect()
    nets = (jobs.order_revenue(spark, sf001)
            .join(spark.read.parquet(f"{sf001}/sales_orders.parquet").select("order_id", "charge_method"), "order_id")
            .select("charge_method", (F.col("revenue_payment") + F.col("revenue_refund")).alias("net")).collect())
    for row in quantiles:
        values = [r["net"] for r in nets if r["charge_method"] == row["charge_method"]]
        n = len(values)
        assert n == row["orders"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            below = sum(1 for x in values if x <= v)
            assert abs(below - q * n) <= 0.01 * n + 1


def test_frequent_charges_bounds(spark, sf001):
    payments = spark.read.parquet(f"{sf001}/payments.parquet").filter("charge_id IS NOT NULL")
    exact = payments.select("charge_id", "apply_id").distinct().groupBy("charge_id").count()
    n = exact.agg(F.sum("count")).first()[0]
    counts = {r["charge_id"]: r["count"] for r in exact.collect()}
    got = {r["charge_id"]: r["payments_estimate"] for r in jobs.approx_frequent_charges(spark, sf001).collect()}
    for charge, c in counts.items():
        if c >= 0.01 * n:
            assert charge in got
        if c < 0.005 * n:
            assert charge not in got
    for charge, est in got.items():
        assert math.isclose(est, counts[charge], abs_tol=0.001 * n)


def test_median_lag_is_exact(spark, sf001):
    from paysplit.jobs_sql import PAYMENT_LAG_BY_METHOD_SQL
    from paysplit.testing import compare
    assert compare(jobs.payment_lag_by_method(spark, sf001), sf001, PAYMENT_LAG_BY_METHOD_SQL) == []


def test_distinct_estimates_of_small_groups(spark):
    from paysplit.operators.approx import approx_distinct_patients_by_rep

    # Made-up orders: 2,000 reps with 19 patients each, one rep with 60,000, one without any.
    small = spark.range(2000 * 38).selectExpr("id % 2000 AS sales_user_id", "(id % 2000) * 100 + id div 2000 % 19 AS patient_id")
    large = spark.range(60_000).selectExpr("5000L AS sales_user_id", "id AS patient_id")
    none = spark.range(3).selectExpr("5001L AS sales_user_id", "CAST(NULL AS bigint) AS patient_id")
    found = {r.sales_user_id: r.patients_estimate for r in
             approx_distinct_patients_by_rep(small.union(large).union(none)).collect()}
    assert abs(found.pop(5000) / 60_000 - 1) < 0.05 and found.pop(5001) == 0
    assert len(found) == 2000 and all(abs(n / 19 - 1) < 0.05 for n in found.values())
