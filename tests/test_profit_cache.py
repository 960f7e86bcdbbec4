"""The profit cache: refresh asks once per barcode, snapshots are new versions, files round-trip."""

from pyspark.sql import functions as F

import pytest

from paysplit.config import RunConfig
from paysplit.operators.lookup import lookup_outcomes
from paysplit.plans.lookups import refresh_profit_cache, replayed_cache_before
from paysplit.sources.lookup_service import FetchingLookupService, RecordedLookupService
from paysplit.sources.profit_cache import ProfitCacheStore, load_cache_file, write_cache_file
from paysplit.sources.tables import Tables


class CountingService:
    def __init__(self, inner, spark):
        self.inner = inner
        self.asked = spark.sparkContext.accumulator(0)

    def attempts(self, barcodes):
        asked = self.asked

        def count(batches):
            for b in batches:
                asked.add(len(b))
                yield b
        counted = barcodes.mapInPandas(count, barcodes.schema)
        return self.inner.attempts(counted)


def test_refresh_asks_each_barcode_once(spark, sf001, tmp_path):
    tables = Tables(spark, sf001)
    cfg = RunConfig()
    store = ProfitCacheStore(spark, str(tmp_path / "cache"))
    service = CountingService(RecordedLookupService(tables.profit_responses), spark)
    first = refresh_profit_cache(tables, cfg, store, service)
    asked_once = service.asked.value
    assert asked_once > 0
    assert first.count() == first.select("barcode").distinct().count()
    second = refresh_profit_cache(tables, cfg, store, service)
    assert service.asked.value == asked_once            # nothing asked again
    assert second.count() == first.count()
    assert store.versions() == [0, 1]


def test_old_entries_never_change(spark, sf001, tmp_path):
    tables = Tables(spark, sf001)
    cfg = RunConfig()
    store = ProfitCacheStore(spark, str(tmp_path / "cache"))
    old = replayed_cache_before(tables, cfg)
    new = refresh_profit_cache(tables, cfg, store)
    changed = old.alias("o").join(new.alias("n"), "barcode").filter(
        ~F.col("o.failed").eqNullSafe(F.col("n.failed")) | ~F.col("o.profit").eqNullSafe(F.col("n.profit")))
    assert changed.count() == 0


def test_cache_file_round_trip(spark, sf001, tmp_path):
    outcomes = lookup_outcomes(Tables(spark, sf001).profit_responses).select("barcode", "profit", "failed")
    path = str(tmp_path / "cache.json")
    write_cache_file(outcomes.repartition(4), path)
    back = load_cache_file(spark, path)
    assert back.exceptAll(outcomes).count() == 0 and outcomes.exceptAll(back).count() == 0


def test_indented_cache_file_loads_and_invalid_json_fails(spark, tmp_path):
    # Made-up cache files.
    good, bad = tmp_path / "good.json", tmp_path / "bad.json"
    good.write_text('{\n  "a": 1.5,\n  "b": "NA"\n}\n')
    bad.write_text('{"a": 1.5,')
    assert sorted(map(tuple, load_cache_file(spark, str(good)).collect())) == [("a", 1.5, False), ("b", None, True)]
    with pytest.raises(Exception, match="MALFORMED"):
        load_cache_file(spark, str(bad)).collect()


def test_missing_cache_file_gives_no_rows(spark, tmp_path):
    assert load_cache_file(spark, str(tmp_path / "absent.json")).count() == 0


def test_fetching_service_retries_server_errors(spark):
    # A made-up service: busy (503) twice, then an answer; "gone" is not found (404).
    calls = {}

    def fetch(barcode):
        if barcode == "gone":
            return 404, "not found"
        calls[barcode] = calls.get(barcode, 0) + 1
        return (503, "busy") if calls[barcode] <= 2 else (200, '{"profit": 12}')

    service = FetchingLookupService(fetch, tasks=1, calls_per_second=None, base_delay=0.0)
    barcodes = spark.createDataFrame([("A1",), ("gone",)], "barcode string")
    outcomes = {r["barcode"]: r for r in lookup_outcomes(service.attempts(barcodes)).collect()}
    assert outcomes["A1"]["profit"] == 12 and outcomes["A1"]["attempts"] == 3
    assert outcomes["gone"]["failed"] and outcomes["gone"]["attempts"] == 1


def test_stopped_snapshot_write_is_skipped(spark, tmp_path):
    store = ProfitCacheStore(spark, str(tmp_path / "cache"))
    (tmp_path / "cache" / "entries" / "v=0").mkdir(parents=True)   # a write stopped before committing
    seeded = store.seed(spark.createDataFrame([("B1", 1.0, False)], "barcode string, profit double, failed boolean"))
    assert store.versions() == [1] and seeded.count() == 1


def test_stopped_refresh_keeps_the_answers_it_had(spark, tmp_path):
    # Made-up lookups: the third write of answers is stopped.
    store = ProfitCacheStore(spark, str(tmp_path / "cache"), answers_per_write=10)
    store.seed(store.read())
    wanted = spark.range(40).selectExpr("concat('B', id) AS barcode")
    asked = []

    def answer(barcodes, stop_at=None):
        if len(asked) == stop_at:
            raise InterruptedError
        asked.append([r["barcode"] for r in barcodes.collect()])
        return barcodes.selectExpr("barcode", "1D AS profit", "false AS failed")

    with pytest.raises(InterruptedError):
        store.refresh(wanted, lambda b: answer(b, stop_at=2))
    assert store.versions() == [0]
    assert store.refresh(wanted, answer).count() == 40
    every = [b for block in asked for b in block]
    assert len(every) == len(set(every)) == 40
