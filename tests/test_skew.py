"""The salted join returns exactly what a plain join returns, and spreads a hot key."""

import pytest
from pyspark.sql import functions as F

from paysplit.config import RunConfig
from paysplit.jobs_sql import PAYMENTS_USD_SQL
from paysplit.operators.payments import payments_usd
from paysplit.operators.skew import salted_join
from paysplit.sources.tables import Tables
from paysplit.testing import compare


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("salts", [1, 7])
def test_salted_join_equals_plain_join(spark, how, salts):
    # Made-up rows: key 1 is hot, key 4 has no dimension row, NULL keys match nothing.
    big = spark.createDataFrame([(i, 1 if i % 3 else (i % 7) + 2) for i in range(300)]
                                + [(1000, None), (1001, None), (1002, 4), (1002, 4)], "id long, k long")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (5, "e"), (6, "f"), (7, "g"), (8, "h")],
                                  "k long, v string")
    got = salted_join(big, small, "k", "id", how, salts)
    want = big.join(small, "k", how)
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0


def test_a_hot_key_is_spread_over_the_tasks(spark):
    big = spark.range(80_000).select("id", F.lit(1).alias("k"))  # one key holds every row
    small = spark.createDataFrame([(1, "a")], "k int, v string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = [r["count"] for r in salted_join(big, small, "k", "id").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)


def test_payments_usd_with_salted_charges(spark, sf001):
    t = Tables(spark, sf001)
    assert compare(payments_usd(t.payments, t.charges, RunConfig(), salts=20), sf001, PAYMENTS_USD_SQL) == []
