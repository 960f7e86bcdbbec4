"""A run that is stopped while it replaces stored tables leaves readable ones behind."""

import datetime as dt

import pytest

from paysplit.config import Period, RunConfig
from paysplit.plans import monthly
from paysplit.plans.monthly import REPORTS, monthly_commission_run
from paysplit.sources import storage
from paysplit.sources.profit_cache import ProfitCacheStore
from paysplit.sources.reports import read_csv, read_period_report, store_period_report, write_csv
from paysplit.sources.tables import Tables

DAY = dt.date(2026, 2, 1)


class Stopped(Exception):
    pass


def _stop_at(function, call):
    calls = []

    def stopping(*args):
        calls.append(args)
        if len(calls) == call:
            raise Stopped
        return function(*args)
    return stopping


@pytest.mark.parametrize("call", [1, 2, 3, 4])
def test_a_stop_at_any_rename(spark, tmp_path, monkeypatch, call):
    # Made-up one-column reports, stored three times; the last write is stopped at one of its renames.
    path = str(tmp_path / "report")

    def store(n):
        return store_period_report(spark, spark.createDataFrame([(n,)], "x int"), path, DAY).first().x

    assert [store(1), store(2)] == [1, 2]
    monkeypatch.setattr(storage, "rename", _stop_at(storage.rename, call))
    if call <= 3:
        with pytest.raises(Stopped):
            store(3)
    else:
        store(3)
    monkeypatch.undo()
    assert read_period_report(spark, path, DAY).first().x in (2, 3)
    assert store(4) == 4 and spark.read.parquet(path).count() == 1
    assert store(5) == 5


def test_a_stop_between_two_reports(spark, data_root, tmp_path, monkeypatch):
    tables, out = Tables(spark, f"{data_root}/sf0.001"), str(tmp_path / "reports")
    cfg, store = RunConfig(period=Period.month(2026, 2)), ProfitCacheStore(spark, str(tmp_path / "cache"))

    def rows():
        return {name: sorted(map(str, read_period_report(spark, f"{out}/{name}", DAY).collect())) for name in REPORTS}

    monthly_commission_run(tables, cfg, out, store)
    old = rows()
    payments = tables.payments.selectExpr("apply_id", "charge_id", "cast(amount * 2 as decimal(18,2)) amount", "created_at", "deleted_at")
    changed = tables.with_table("payments", payments)
    monkeypatch.setattr(monthly, "write_next_report", _stop_at(monthly.write_next_report, 3))
    with pytest.raises(Stopped):
        monthly_commission_run(changed, cfg, out, store)
    assert rows() == old
    monkeypatch.undo()
    monkeypatch.setattr(monthly, "switch_report", _stop_at(monthly.switch_report, 2))
    with pytest.raises(Stopped):
        monthly_commission_run(changed, cfg, out, store)
    monkeypatch.undo()
    assert rows()["direct_commission_summary"] == old["direct_commission_summary"]
    monthly_commission_run(changed, cfg, out, store)
    assert rows()["direct_commission_summary"] != old["direct_commission_summary"]


def test_text_survives_the_export(spark, tmp_path):
    # Made-up texts that CSV readers stumble over.
    texts = ["", None, " a ", 'say "b"', "c,d", "e\nf", "g\rh", "i\r\nj", "\\", "é", "NA", "#", " "]
    path = str(tmp_path / "csv")
    write_csv(spark.createDataFrame(list(enumerate(texts)), "i int, t string"), path, replace=True)
    write_csv(spark.createDataFrame(list(enumerate(texts)), "i int, t string"), path, replace=True)
    assert {int(r.i): r.t for r in read_csv(spark, path).collect()} == dict(enumerate(texts))
