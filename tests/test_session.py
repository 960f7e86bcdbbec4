"""The work folder comes from the session's checkpoint setting; materialized frames read back whole."""

from paysplit.session import materialize, work_dir


def test_work_dir_follows_the_session_setting(spark):
    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_materialize_round_trip_cuts_lineage(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 AS k", "CAST(id AS STRING) AS s")
    kept = materialize(spark, df.filter("k <> 3"))
    assert kept.exceptAll(df.filter("k <> 3")).count() == 0
    assert kept.count() == df.filter("k <> 3").count()
    assert work_dir(spark) in kept.inputFiles()[0]
