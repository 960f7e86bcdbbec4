"""Revenue bridge, statements, trial rules, exports and catching up several months."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paysplit import jobs
from paysplit.config import Period, RunConfig
from paysplit.operators.quality import ValidationError
from paysplit.plans.monthly import commission_catch_up, monthly_commission_run
from paysplit.plans.statements import commission_revenue_bridge
from paysplit.sources.profit_cache import ProfitCacheStore
from paysplit.sources.reports import read_csv, write_csv
from paysplit.sources.tables import SCHEMAS, Tables

FEB = dt.datetime(2026, 2, 10)


def test_bridge_takes_each_payment_out_at_the_first_rule(spark):
    # Made-up orders: 1 keeps its revenue less a fee of 10, 2 is a redraw of 1, 3 has no rep, 4 no sample, 5 is a
    # partner order, 6 is unknown, 7 belongs to a test customer; charge 108 bills no order, 109 has no known currency.
    rows = {
        "payments": [(i, 100 + i, D(2) ** i, FEB, None) for i in range(1, 10)],
        "charges": [(100 + i, i, "usd") for i in range(1, 8)] + [(108, None, "usd"), (109, 1, "xxx")],
        "sales_orders": [(1, 11, 1, 1, FEB, "self_pay", None, None), (2, 11, 1, 1, FEB, "self_pay", None, "redraw"),
                         (3, 13, 1, 1, FEB, "self_pay", None, None), (4, None, 1, 1, FEB, "self_pay", None, None),
                         (5, 15, 1, 1, FEB, "partner", "B", None), (7, 17, 9, 1, FEB, "self_pay", None, None)],
        "customers": [(1, "Ann", "A")], "order_owner": [(str(i), 50) for i in (1, 2, 4, 5, 6, 7)],
        "staff": [(50, "Rep", "sales", 7)], "order_items": [], "order_attrs": [],
        "concierge_fees": [(1, 1, D(10))], "split_rules": [], "sandbox_customers": [("9",)],
    }
    tables = Tables.of(spark, **{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})
    got = [(r.line, r.orders, r.amount) for r in commission_revenue_bridge(tables, RunConfig()).orderBy("step").collect()]
    assert got == [
        ("payments", 7, 510.0), ("no order", 1, -64.0 - 256), ("not direct", 1, -32.0), ("no sample", 1, -16.0),
        ("no rep", 1, -8.0), ("redraw", 1, -4.0), ("products", 0, 0.0), ("fees", 1, -10.0), ("sandbox", 1, -128.0),
        ("commissionable", 2, -8.0)]


def test_statements_add_up_to_the_summaries(spark, sf001, tmp_path):
    added = (jobs.commission_statements(spark, sf001).groupBy("channel", "new_sales_id")
             .agg(F.sum("amount").alias("added")).collect())
    added = {(r.channel, r.new_sales_id): r.added for r in added}
    for channel, job in (("direct", jobs.direct_commission_summary), ("partner", jobs.partner_commission_summary)):
        rows = job(spark, sf001, out_root=str(tmp_path)).collect()
        assert rows
        for r in rows:
            assert added.get((channel, r.new_sales_id), 0.0) == pytest.approx(r.commission_final, abs=0.00501)


def test_unchanged_rules_change_nothing_and_halved_ones_do(spark, sf001):
    same = jobs.split_plan_simulation(spark, sf001, proposed_rules=Tables(spark, sf001).split_rules)
    assert same.count() > 0 and same.where("change != 0").count() == 0
    assert jobs.split_plan_simulation(spark, sf001).where("change != 0").count() > 0


def test_exported_text_reads_back_unchanged(spark, tmp_path):
    # Made-up names with everything that delimited text can spoil.
    names = [' a, "b" ', "line\nbreak", "Øl\r\nÅ", "back\\slash", "NA", "\ttab "]
    path = str(tmp_path / "csv")
    write_csv(spark.createDataFrame([(n, 1.5) for n in names], "name string, x double"), path)
    assert sorted(r["name"] for r in read_csv(spark, path).collect()) == sorted(names)


def test_export_counts_failed_lookups(spark, sf001, tmp_path):
    got = {r.report: r for r in jobs.commission_report_export(spark, sf001, out_root=str(tmp_path)).collect()}
    stored = spark.read.parquet(str(tmp_path / "partner_commission_details"))
    details = got["partner_commission_details"]
    assert "api_failed" not in details.header
    assert (details.rows, details.na_rows) == (stored.count(), stored.where("api_failed").count())
    assert details.na_rows > 0


def test_catch_up_shares_the_cache_and_stops_at_an_unregistered_sample(spark, sf001, tmp_path):
    tables = Tables(spark, sf001)
    months = [RunConfig().with_period(Period.month(2026, m)) for m in (1, 2)]
    dear = replace(months[0], fx_rates={**months[0].fx_rates, "eur": D("2.5")})
    store = ProfitCacheStore(spark, str(tmp_path / "cache"))
    out = str(tmp_path / "reports")
    first = commission_catch_up(tables, months, out, store, samples=tables.samples).collect()
    assert len(first) == 8
    versions = store.versions()
    again = commission_catch_up(tables, [dear, months[1]], out, store, samples=tables.samples).collect()
    assert store.versions() == versions  # nothing was asked for again
    revenue = [{(str(r.period_start), r.report): r.revenue for r in rows} for rows in (first, again)]
    january = ("2026-01-01", "direct_commission_summary")
    assert revenue[1].pop(january) > revenue[0].pop(january)
    assert [r.new_barcodes for r in first] == [r.new_barcodes for r in again]

    none = tables.samples.limit(0)
    with pytest.raises(ValidationError, match="missing_sample"):
        commission_catch_up(tables, months, str(tmp_path / "stopped"), store, samples=none)
    assert not (tmp_path / "stopped").exists()


def test_failed_run_writes_no_report_and_no_cache_version(spark, sf001, tmp_path):
    tables = Tables(spark, sf001)
    # A partner order without an owner is made up for the test.
    orders = tables.sales_orders.where("charge_method = 'partner'").limit(1).withColumns(
        {"order_id": F.lit(1).cast("long"), "created_date": F.lit("2026-02-03").cast("timestamp_ntz"), "note": F.lit(None).cast("string"),
         "sample_id": F.lit(1).cast("long")})
    store = ProfitCacheStore(spark, str(tmp_path / "cache"))
    with pytest.raises(ValidationError, match="missing_owner"):
        monthly_commission_run(tables.with_table("sales_orders", tables.sales_orders.unionByName(orders)), RunConfig(),
                               str(tmp_path / "reports"), store)
    assert store.versions() == [] and not (tmp_path / "reports").exists()
