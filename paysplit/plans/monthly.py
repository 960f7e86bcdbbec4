"""The monthly commission run, trend reports over many months and restatements."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.config import Period, RunConfig
from paysplit.operators import lookup, orders, payments, quality
from paysplit.operators.reports import DETAIL_MONEY
from paysplit.plans.direct import DirectChannel
from paysplit.plans.lookups import lasting_store, look_up_profits
from paysplit.plans.partner import PartnerChannel
from paysplit.sources.reports import (
    finish_report_switch, read_csv, read_period_report, switch_report, write_csv, write_next_report,
)
from paysplit.sources.tables import Tables

REPORTS = ("direct_commission_details", "direct_commission_summary",
           "partner_commission_details", "partner_commission_summary")
RUN_SCHEMA = "report string, period_start date, rows bigint"


def monthly_commission_run(tables: Tables, cfg: RunConfig, out_root: str,
                           store=None, service=None, samples: DataFrame | None = None) -> DataFrame:
    """Validates both channels, refreshes the profit cache and writes the four reports.

    Nothing is written unless every check of both channels passes (only fetched
    lookup answers are kept, so that they aren't asked for again); a period
    with no payments, no paid orders or no partner orders ends the run without
    output, and a run that is stopped while writing leaves every old report readable.  With ``samples``, direct orders whose sample is not in that registry
    stop the run too.  Each report is a table partitioned by ``period_start``; a
    rerun replaces exactly its own period.
    """
    spark = tables.spark
    direct = DirectChannel(tables, cfg, reuse_commissions=True)
    partner_orders = PartnerChannel(tables, cfg).orders
    if (payments.live_payments(tables.payments, cfg.period).isEmpty() or direct.revenue.isEmpty()
            or partner_orders.isEmpty()):
        return spark.createDataFrame([], RUN_SCHEMA)

    direct.validate()
    if samples is not None:
        quality.require_none({"missing_sample": quality.missing_sample_rows(direct.orders, samples)},
                             cfg.offenders_shown)
    cache, store_cache = look_up_profits(tables, cfg, store, service, partner_orders)
    checked = PartnerChannel(tables, cfg, cache)
    checked.orders = partner_orders  # the orders already computed for the input counts
    checked.validate()  # whether a customer is needed depends on the looked-up profit

    partner = PartnerChannel(tables, cfg, store_cache(), reuse_commissions=True)
    partner.orders = partner_orders
    frames = {
        "direct_commission_details": direct.details(),
        "direct_commission_summary": direct.summary(),
        "partner_commission_details": partner.details(),
        "partner_commission_summary": partner.summary(direct.orders),
    }
    period_start = cfg.period.start.date()
    paths = {name: f"{out_root.rstrip('/')}/{name}" for name in REPORTS}
    # All four are complete before the first one takes its place.
    for name, path in paths.items():
        finish_report_switch(spark, path, period_start)
        write_next_report(frames[name], path, period_start)
    for path in paths.values():
        switch_report(spark, path, period_start)
    rows = [(name, period_start, read_period_report(spark, path, period_start).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def commission_catch_up(tables: Tables, months: Sequence[RunConfig], out_root: str, store=None, service=None,
                        samples: DataFrame | None = None) -> DataFrame:
    """Closes several months in order and returns the totals of every report written.

    Each month is a monthly run under its own configuration (period, exchange rates).  All months share one
    profit cache that outlasts the run, so a barcode is asked for once, and ``samples`` is the registry that
    every month is checked against.  A month that fails a check writes nothing and stops the job; the months
    before it stay.  ``new_barcodes`` counts a month's barcodes that no earlier month of the run had.
    """
    store = store or lasting_store(tables)
    totals = []
    for cfg in months:
        written = monthly_commission_run(tables, cfg, out_root, store, service, samples)
        if not written.isEmpty():
            totals += [report_totals(tables.spark, out_root, name, cfg) for name in REPORTS]
    if not totals:
        return tables.spark.createDataFrame(
            [], "period_start date, report string, rows bigint, revenue double, commission_final double, new_barcodes bigint")
    return (reduce(DataFrame.unionByName, totals).join(_new_barcodes(tables, months), "period_start", "left")
            .withColumn("new_barcodes", F.coalesce("new_barcodes", F.lit(0))))


def report_totals(spark: SparkSession, out_root: str, name: str, cfg: RunConfig) -> DataFrame:
    """One row: a stored report's rows, revenue and final commission for the period."""
    report = read_period_report(spark, f"{out_root.rstrip('/')}/{name}", cfg.period.start.date())
    revenue = F.col("revenue") if "revenue" in report.columns else F.col("revenue_payment") + F.col("revenue_refund")
    return report.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("commission_final"), F.lit(0.0)).alias("commission_final"),
    ).select(F.lit(cfg.period.start.date()).alias("period_start"), F.lit(name).alias("report"), "*")


def _new_barcodes(tables: Tables, months: Sequence[RunConfig]) -> DataFrame:
    """Per month, its partner barcodes that no earlier month of the list had (NULL and empty ones left out)."""
    seen = reduce(DataFrame.unionByName, [
        orders.partner_candidates(tables.sales_orders, cfg, cfg.period).where("barcode != ''")
        .select("barcode", F.lit(i).alias("i"), F.lit(cfg.period.start.date()).alias("period_start"))
        for i, cfg in enumerate(months)])
    first = seen.groupBy("barcode").agg(F.min_by("period_start", "i").alias("period_start"))
    return first.groupBy("period_start").agg(F.count(F.lit(1)).alias("new_barcodes"))


def commission_report_export(tables: Tables, cfg: RunConfig, out_root: str, export_root: str) -> DataFrame:
    """Runs a month and exports its four reports as CSV files; returns what the files hold."""
    spark = tables.spark
    written = [row["report"] for row in monthly_commission_run(tables, cfg, out_root).collect()]
    found = [_export_contents(name, read_csv(spark, path))
             for name, path in export_reports(spark, written, cfg, out_root, export_root).items()]
    if not found:
        return spark.createDataFrame([], "report string, header string, rows bigint, na_rows bigint, revenue double, "
                                         "commission_final double, name_length bigint")
    return reduce(DataFrame.unionByName, found)


def export_reports(spark: SparkSession, names: Sequence[str], cfg: RunConfig, out_root: str, export_root: str) -> dict[str, str]:
    """Exports a period's stored reports as CSV files, replacing its earlier export; returns their folders.

    Money masked by a failed lookup is shown as NA.
    """
    day, paths = cfg.period.start.date(), {}
    for name in names:
        report = read_period_report(spark, f"{out_root.rstrip('/')}/{name}", day)
        masked = tuple(DETAIL_MONEY) if "api_failed" in report.columns else ()
        paths[name] = f"{export_root.rstrip('/')}/{name}/period_start={day.isoformat()}"
        write_csv(report.drop("api_failed"), paths[name], masked, replace=True)
    return paths


def _export_contents(name: str, file: DataFrame) -> DataFrame:
    details = "revenue_payment" in file.columns

    def total(*columns: str):
        parts = [F.coalesce(F.expr(f"try_cast({c} as double)"), F.lit(0.0)) for c in columns]
        return F.coalesce(F.sum(reduce(lambda a, b: a + b, parts)), F.lit(0.0))

    return file.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("revenue_payment") == "NA" if details else F.lit(False)).alias("na_rows"),
        total(*(("revenue_payment", "revenue_refund") if details else ("revenue",))).alias("revenue"),
        total("commission_final").alias("commission_final"),
        F.coalesce(F.sum(F.length("customer_name" if details else "sales_name")), F.lit(0)).cast("long").alias("name_length"),
    ).select(F.lit(name).alias("report"), F.lit(",".join(file.columns)).alias("header"), "*")


def rep_commission_by_month(tables: Tables, cfg: RunConfig, first: dt.date = dt.date(2025, 9, 1),
                            last: dt.date = dt.date(2026, 8, 1)) -> DataFrame:
    """Direct summary of every month from ``first`` to ``last``, unresolvable orders left out.

    All months are computed in one plan keyed by month, so the payments are
    scanned and shuffled once however many months are reported.
    """
    end = Period.month(last.year, last.month).end
    window = Period(dt.datetime(first.year, first.month, 1), end)
    channel = DirectChannel(tables, cfg.with_period(window), strict=False, by_month=True)
    return channel.summary()


def partner_commission_by_month(tables: Tables, cfg: RunConfig, first: dt.date = dt.date(2025, 9, 1),
                                last: dt.date = dt.date(2026, 8, 1)) -> DataFrame:
    """Partner summary of every month, rows that would stop a run left out, in one month-keyed plan.

    Every barcode's cache entry is its recorded lookup outcome (failed when
    empty or never answered), which is what a refreshed cache holds for it in
    any month.  The roster of a month joins that month's partner and direct reps.
    """
    end = Period.month(last.year, last.month).end
    window = cfg.with_period(Period(dt.datetime(first.year, first.month, 1), end))
    outcomes = lookup.lookup_outcomes(tables.profit_responses)
    partner = PartnerChannel(tables, window, strict=False, by_month=True)
    cache = lookup.answer_from_outcomes(lookup.partner_barcodes(partner.orders), outcomes)
    partner.cache = cache
    direct = DirectChannel(tables, window, strict=False, by_month=True)
    return partner.summary(direct.orders)


def rep_month_over_month(by_month: DataFrame) -> DataFrame:
    """Each rep's final commission against the same rep's previous calendar month."""
    prev = by_month.select(F.add_months(F.col("month"), 1).alias("month"), "new_sales_id",
                           F.col("commission_final").alias("previous_final"))
    return (by_month.select("month", "new_sales_id", "commission_final")
            .join(prev, ["month", "new_sales_id"], "left")
            .withColumn("change", F.col("commission_final") - F.col("previous_final")))


def commission_restatement(tables: Tables, cfg: RunConfig, as_of: dt.datetime) -> DataFrame:
    """Per rep: final direct commission as run at ``as_of`` and as it stands now."""
    sides = {"final_then": DirectChannel(tables, cfg, as_of=as_of), "final_now": DirectChannel(tables, cfg)}
    for channel in sides.values():
        channel.validate()
    then, now = (channel.summary().select("new_sales_id", F.col("commission_final").alias(name))
                 for name, channel in sides.items())
    joined = then.join(now, "new_sales_id", "full")
    return joined.select(
        "new_sales_id",
        F.coalesce(F.col("final_then"), F.lit(0.0)).alias("final_then"),
        F.coalesce(F.col("final_now"), F.lit(0.0)).alias("final_now"),
    ).withColumn("delta", F.col("final_now") - F.col("final_then"))


