"""Report sinks: period partitions replaced in place, CSV with NA for masked money."""

import datetime as dt

from paysplit.sources.reports import write_csv, write_period_report


def test_rerun_replaces_only_its_period(spark, tmp_path):
    # Made-up one-column reports.
    path = str(tmp_path / "report")
    feb, mar = dt.date(2026, 2, 1), dt.date(2026, 3, 1)
    assert write_period_report(spark, spark.createDataFrame([(1,), (2,)], "x int"), path, feb) == 2
    assert write_period_report(spark, spark.createDataFrame([(3,)], "x int"), path, mar) == 1
    assert write_period_report(spark, spark.createDataFrame([(4,)], "x int"), path, feb) == 1
    rows = sorted((r["period_start"], r["x"]) for r in spark.read.parquet(path).collect())
    assert rows == [(feb, 4), (mar, 3)]


def test_csv_shows_na_for_masked_money(spark, tmp_path):
    df = spark.createDataFrame([(1, 10.5), (2, None)], "sample_id int, revenue_payment double")
    path = str(tmp_path / "details_csv")
    write_csv(df, path, na_columns=("revenue_payment",))
    back = sorted(tuple(r) for r in spark.read.option("header", True).csv(path).collect())
    assert back == [("1", "10.5"), ("2", "NA")]


def test_ingest_again_replaces_the_snapshot(spark, sf001, tmp_path):
    from paysplit.sources.ingest import ingest, read_snapshot
    out = str(tmp_path / "snap")
    first = {r["table_name"]: r["rows"] for r in ingest(spark, sf001, out, ("staff", "split_rules")).collect()}
    ingest(spark, sf001, out, ("staff",))
    for name, rows in first.items():
        assert spark.read.parquet(f"{out}/{name}").count() == read_snapshot(spark, out, name).count() == rows


def test_ingest_rejects_schema_drift(spark, tmp_path):
    import pytest
    from paysplit.sources.ingest import SchemaDrift, ingest
    root = tmp_path / "drift"
    spark.createDataFrame([(1, "x")], "user_id int, name string").write.parquet(str(root / "staff.parquet"))
    with pytest.raises(SchemaDrift):
        ingest(spark, str(root), str(tmp_path / "out"), ("staff",))
