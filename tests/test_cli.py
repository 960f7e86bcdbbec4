"""The command line runs the monthly job, keeps one profit cache and exports the reports."""

import io
import urllib.error
import urllib.parse
import urllib.request

import pytest

from paysplit.__main__ import main
from paysplit.sources.lookup_service import http_fetcher
from paysplit.sources.profit_cache import ProfitCacheStore
from paysplit.sources.reports import read_csv


def test_cli_writes_reports(spark, data_root, tmp_path, capsys):
    out = tmp_path / "reports"
    main(["--extracts", f"{data_root}/sf0.001", "--month", "2026-02", "--out", str(out)])
    printed = capsys.readouterr().out
    for report in ("direct_commission_details", "direct_commission_summary",
                   "partner_commission_details", "partner_commission_summary"):
        assert report in printed
        assert (out / report / "period_start=2026-02-01").is_dir()


def test_months_share_one_cache(spark, data_root, tmp_path, monkeypatch):
    asked = tmp_path / "asked"
    asked.mkdir()

    def fetcher(url):
        def fetch(barcode):  # a made-up service that writes down what it is asked
            with open(asked / urllib.parse.quote(barcode, safe=""), "a") as calls:
                calls.write("x")
            return 200, '{"profit": 10}'
        return fetch

    monkeypatch.setattr("paysplit.__main__.http_fetcher", fetcher)
    out, store = str(tmp_path / "reports"), ProfitCacheStore(spark, str(tmp_path / "cache"))
    sizes = []
    for month in ("2026-01", "2026-02", "2026-01"):
        main(["--extracts", f"{data_root}/sf0.001", "--month", month, "--out", out, "--cache", store.root,
              "--lookup-url", "http://service.invalid/{barcode}", "--lookup-calls-per-second", "100000",
              "--csv", str(tmp_path / "csv")])
        sizes.append([spark.read.parquet(f"{store.root}/entries/v={v}").count() for v in store.versions()])
    assert {len(f.read_text()) for f in asked.iterdir()} == {1}  # every barcode once
    assert sizes[0] == sizes[1][:1] and len(sizes[1]) == 2 and sizes[2] == sizes[1]  # only additions are written
    assert sum(sizes[1]) == store.read().count() >= len(list(asked.iterdir()))
    assert store.read(0).count() == sizes[0][0]
    assert read_csv(spark, str(tmp_path / "csv/direct_commission_summary/period_start=2026-02-01")).count() > 0


def test_samples_are_checked_when_asked_for(spark, data_root, tmp_path):
    folder = tmp_path / "extracts"
    folder.mkdir()
    for table in ("payments", "charges", "sales_orders", "order_owner", "order_items", "order_attrs", "concierge_fees",
                  "customers", "staff", "split_rules", "sandbox_customers", "profit_responses"):
        (folder / f"{table}.parquet").symlink_to(f"{data_root}/sf0.001/{table}.parquet")
    spark.createDataFrame([], "sample_id long").write.parquet(str(folder / "samples.parquet"))
    run = ["--extracts", str(folder), "--month", "2026-02", "--out", str(tmp_path / "reports")]
    with pytest.raises(Exception, match="missing_sample"):
        main([*run, "--check-samples"])
    assert not (tmp_path / "reports" / "direct_commission_summary").exists()


def test_http_fetcher(monkeypatch):
    # No connection is opened: the test answers in place of the service.
    class Response(io.BytesIO):
        status = 200

    def answer(url, timeout):
        if url.endswith("gone"):
            raise urllib.error.HTTPError(url, 404, "not found", {}, io.BytesIO(b"no such barcode"))
        return Response(url.encode())

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    fetch = http_fetcher("http://service.invalid/profit?barcode={barcode}")
    assert fetch("A 1/é") == (200, "http://service.invalid/profit?barcode=A%201%2F%C3%A9")
    assert fetch("gone") == (404, "no such barcode")
