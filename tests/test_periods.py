import datetime as dt
import os
import time

from paysplit.config import Period
from paysplit.functions.text import digits_id, period_filter
from paysplit.sources.reports import write_period_report


def test_period_does_not_follow_the_machines_time_zone(spark, monkeypatch):
    rows = spark.sql("select timestamp_ntz'2026-02-01 00:00:00' as t union all select timestamp_ntz'2026-03-01 00:00:00'")
    before = os.environ.get("TZ")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            os.environ["TZ"] = zone
            time.tzset()
            kept = rows.where(period_filter(rows.t, Period.month(2026, 2))).collect()
            assert [r.t for r in kept] == [dt.datetime(2026, 2, 1)]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_id_with_a_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("12\n",), (" 12 ",)], "v string")
    assert [r.v for r in rows.select(digits_id(rows.v).alias("v")).collect()] == [None, 12]


def test_empty_report_replaces_its_period_only(spark, tmp_path):
    path, full = f"{tmp_path}/report", spark.range(3)
    assert write_period_report(spark, full.limit(0), path, dt.date(2026, 1, 1)) == 0
    assert write_period_report(spark, full, path, dt.date(2026, 1, 1)) == 3
    assert write_period_report(spark, full, path, dt.date(2026, 2, 1)) == 3
    assert write_period_report(spark, full.limit(0), path, dt.date(2026, 1, 1)) == 0
    assert spark.read.parquet(path).count() == 3
