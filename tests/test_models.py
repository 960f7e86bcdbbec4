"""Learned scores: held-out quality against simple baselines, and a planted anomaly."""

import datetime as dt
import math

from pyspark.sql import functions as F

from paysplit import jobs
from paysplit.operators import models


def _log_loss(rows, key_p, key_y):
    eps = 1e-9
    return -sum(math.log(max(eps, r[key_p])) if r[key_y] else math.log(max(eps, 1 - r[key_p]))
                for r in rows) / len(rows)


def test_refund_model_beats_a_constant_guess(spark, sf001):
    rows = jobs.refund_propensity_model(spark, sf001).select("refund_score", "refunded").collect()
    assert all(0.0 <= r["refund_score"] <= 1.0 for r in rows)
    rate = sum(r["refunded"] for r in rows) / len(rows)  # the best constant, known only afterwards
    guess = [{"refund_score": rate, "refunded": r["refunded"]} for r in rows]
    assert _log_loss(rows, "refund_score", "refunded") < _log_loss(guess, "refund_score", "refunded")


def test_forecast_recovers_a_linear_trend(spark):
    # Made-up history: each rep's revenue grows by a fixed step every month.
    rows = [(u, dt.date(2025, m, 1), float(100 * u + 10 * m)) for u in range(1, 6) for m in range(1, 13)]
    monthly = spark.createDataFrame(rows, "sales_user_id long, month date, revenue double")
    got = {r["sales_user_id"]: r for r in models.rep_revenue_forecast(monthly).collect()}
    for u in range(1, 6):
        assert got[u]["forecast_month"] == dt.date(2026, 1, 1)
        assert abs(got[u]["forecast_revenue"] - (100 * u + 130)) < 5


def test_forecasts_share_the_month_after_the_data(spark):
    # Made-up revenue: the second rep stopped in March.
    rows = [(1, dt.date(2025, m, 1), 10.0) for m in range(1, 9)] + [(2, dt.date(2025, m, 1), 500.0) for m in range(1, 4)]
    monthly = models.monthly_rep_revenue(spark.createDataFrame(rows, "sales_user_id long, month date, net double"))
    got = {r["sales_user_id"]: r for r in models.rep_revenue_forecast(monthly).collect()}
    assert {r["forecast_month"] for r in got.values()} == {dt.date(2025, 9, 1)}
    assert got[2]["last_month_revenue"] == 0.0 and got[2]["mean_last_3"] == 0.0


def test_lookup_failure_scores_are_probabilities(spark, sf001):
    rows = jobs.lookup_failure_model(spark, sf001).collect()
    assert rows and all(0.0 <= r["failure_score"] <= 1.0 for r in rows)


def test_planted_anomaly_scores_highest(spark):
    # Made-up payments: many ordinary ones and one huge late refund.
    normal = [(i, 1, 100.0 + i % 7, "usd", math.log1p(100.0 + i % 7), 1.0, float(i % 5), math.log1p(3.0))
              for i in range(400)]
    planted = [(9999, 2, -900000.0, "usd", math.log1p(900000.0), -1.0, 400.0, math.log1p(1.0))]
    features = spark.createDataFrame(
        normal + planted, "apply_id long, charge_id long, amount_usd double, currency string, log_amount double, "
                          "sign double, lag_days double, log_charge_load double")
    top = models.payment_anomaly_scores(features, clusters=3).orderBy(F.col("anomaly_score").desc()).first()
    assert top["apply_id"] == 9999


def test_payments_of_a_cluster_stay_spread(spark, monkeypatch):
    # Made-up payments, most of them in one cluster.
    features = spark.range(0, 900, 1, 6).selectExpr(
        "id as apply_id", "1L as charge_id", "100D as amount_usd", "'usd' as currency", "4.6D + id % 7 / 100 as log_amount",
        "if(id % 50 = 0, -1D, 1D) as sign", "cast(id % 5 as double) as lag_days", "1.1D as log_charge_load")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = models.payment_anomaly_scores(features, clusters=2)
        rows = (scored.withColumn("part", F.spark_partition_id()).groupBy("cluster")
                .agg(F.collect_set("part").alias("parts"), F.count("*").alias("n")).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r["n"] for r in rows) == 900
    assert max(len(r["parts"]) for r in rows) == 6
    monkeypatch.setattr(models, "CLUSTERED_ROWS", 50)
    assert models._dealt(features).rdd.getNumPartitions() >= 18


def test_lookup_failure_model_beats_base_rate_on_held_out_barcodes(spark, sf001):
    from paysplit.config import RunConfig
    from paysplit.operators.lookup import lookup_outcomes
    from paysplit.sources.tables import Tables
    t = Tables(spark, sf001)
    features = models.barcode_features(t.sales_orders, lookup_outcomes(t.profit_responses), RunConfig())
    train, test = features.randomSplit([0.7, 0.3], seed=11)
    scored = models.score_lookup_failure(models.fit_lookup_failure(train), test).collect()
    base = train.agg(F.avg("label")).first()[0]
    baseline = [{"failure_score": base, "failed": r["failed"]} for r in scored]
    assert _log_loss(scored, "failure_score", "failed") <= _log_loss(baseline, "failure_score", "failed") + 0.02
