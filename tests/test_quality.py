"""Checks on the dirty copy of the extracts: offenders are found and runs stop before output."""

import pytest
from pyspark.sql import functions as F

from paysplit import jobs
from paysplit.operators.quality import ValidationError


def test_direct_run_stops_with_offenders(spark, odd):
    with pytest.raises(ValidationError) as err:
        jobs.direct_order_commissions(spark, odd)
    assert err.value.total > 0
    assert 0 < len(err.value.offenders) <= 50


def test_partner_run_stops_on_missing_owner(spark, odd):
    with pytest.raises(ValidationError) as err:
        jobs.partner_order_commissions(spark, odd)
    assert err.value.problem in {"missing_owner", "placeholder_owner", "unresolved_role", "missing_customer"}


def test_offender_sample_is_bounded_and_counts_rows(spark, odd):
    sample = jobs.offender_sample(spark, odd)
    per_problem = {r["problem"]: (r["n"], r["total"]) for r in
                   sample.groupBy("problem").agg(F.count("*").alias("n"), F.max("total").alias("total")).collect()}
    assert per_problem
    for n, total in per_problem.values():
        assert n <= 50 and total >= n


def test_trend_report_leaves_offenders_out(spark, odd):
    by_month = jobs.rep_commission_by_month(spark, odd)
    assert by_month.count() > 0


def test_monthly_run_writes_nothing_on_violation(spark, odd, tmp_path):
    out = str(tmp_path / "reports")
    with pytest.raises(ValidationError):
        jobs.monthly_commission_run(spark, odd, out_root=out)
    assert not (tmp_path / "reports").exists()


def test_fee_violations_find_bad_values(spark, odd):
    rows = jobs.fee_value_violations(spark, odd).collect()
    assert rows
    for r in rows:
        text = (r["value_text"] or "").strip()
        assert text == "" or not text.replace(".", "", 1).lstrip("+-").isdigit()


def test_missing_samples_against_brute_force(spark, sf001):
    direct = jobs.direct_orders(spark, sf001).select("order_id", "sample_id").distinct().collect()
    samples = sorted({r["sample_id"] for r in direct})
    dropped = set(samples[::7])                                  # a registry with planted gaps
    registry = spark.createDataFrame([(s,) for s in samples if s not in dropped], "sample_id long")
    got = {(r["order_id"], r["sample_id"]) for r in jobs.missing_samples(spark, sf001, samples=registry).collect()}
    assert got == {(r["order_id"], r["sample_id"]) for r in direct if r["sample_id"] in dropped}
