"""Stream jobs resume after a stop and end with the batch result."""

from paysplit import jobs
from paysplit.config import RunConfig
from paysplit.sources.tables import read_table
from paysplit.sources.tables import SCHEMAS
from paysplit.streaming.lookups import run_lookup_outcomes
from paysplit.streaming.payments import run_order_revenue, run_payment_dedup
from paysplit.testing import compare
from paysplit.jobs_sql import STREAM_ORDER_REVENUE_SQL, LOOKUP_OUTCOMES_SQL


def _split(spark, root, table, folder, parts):
    df = read_table(spark, root, table)
    pieces = df.randomSplit([1.0] * parts, seed=3)
    return pieces


def test_order_revenue_resumes_without_double_counting(spark, sf001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    pieces = _split(spark, sf001, "payments", source, 3)
    charges = read_table(spark, sf001, "charges")
    pieces[0].write.mode("append").parquet(source)
    run_order_revenue(spark, source, charges, RunConfig(), out)
    pieces[1].write.mode("append").parquet(source)
    pieces[2].write.mode("append").parquet(source)
    pieces[0].write.mode("append").parquet(source)      # the first files arrive again
    result = run_order_revenue(spark, source, charges, RunConfig(), out, files_per_batch=1)
    assert compare(result, sf001, STREAM_ORDER_REVENUE_SQL) == []


def test_payment_dedup_emits_each_id_once(spark, sf001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    payments = read_table(spark, sf001, "payments")
    payments.write.mode("append").parquet(source)
    run_payment_dedup(spark, source, out)
    payments.write.mode("append").parquet(source)
    feed = run_payment_dedup(spark, source, out)
    assert feed.count() == feed.select("apply_id").distinct().count() == \
        payments.select("apply_id").distinct().count()


def test_lookup_outcomes_from_out_of_order_stream(spark, sf001, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    responses = read_table(spark, sf001, "profit_responses")
    late = responses.filter("attempt >= 3")
    early = responses.filter("attempt < 3")
    late.write.mode("append").parquet(source)
    run_lookup_outcomes(spark, source, out)
    early.write.mode("append").parquet(source)
    result = run_lookup_outcomes(spark, source, out, files_per_batch=1)
    assert compare(result, sf001, LOOKUP_OUTCOMES_SQL) == []


def test_stream_jobs_on_extract_folder(spark, sf001):
    assert jobs.stream_lookup_outcomes(spark, sf001).count() > 0


def test_a_payment_that_first_arrives_years_late_is_kept(spark, tmp_path):
    # Made-up payments: the second file brings an old one and a copy.
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for ids, year in (([1, 2], 2026), ([2, 3], 2019)):
        rows = spark.createDataFrame([(i,) for i in ids], "apply_id long").selectExpr(
            *[f"cast({'apply_id' if f.name == 'apply_id' else repr(f'{year}-01-01') if f.name == 'created_at' else 'null'}"
              f" as {f.dataType.simpleString()}) as {f.name}" for f in SCHEMAS["payments"].fields])
        rows.write.mode("append").parquet(source)
        feed = run_payment_dedup(spark, source, out)
    assert sorted(r.apply_id for r in feed.collect()) == [1, 2, 3]


def test_stored_batches_are_put_together(spark, tmp_path):
    from paysplit.streaming.sinks import compact, latest_versions, versioned_writer

    # Made-up running totals: each batch changes two of three keys.
    path = str(tmp_path / "updates")
    for batch in range(7):
        rows = [("a", batch), ("b" if batch % 2 else "c", 10 * batch)]
        versioned_writer(path)(spark.createDataFrame(rows, "k string, v int"), batch)
        compact(spark, path, ["k"], after=3)
    assert sorted(p.name for p in (tmp_path / "updates").glob("upto=*")) == ["upto=2", "upto=5"]
    current = latest_versions(spark, path, ["k"])
    assert len(current.inputFiles()) < 7
    assert sorted(map(tuple, current.collect())) == [("a", 6), ("b", 50), ("c", 60)]
