"""Extracts read over JDBC from an in-process, in-memory Derby database (no server, no port)."""

from paysplit.sources.jdbc import read_jdbc_table
from paysplit.sources.tables import read_table

URL = "jdbc:derby:memory:paysplit_test;create=true"


def test_parallel_range_read_matches_parquet(spark, sf001):
    payments = read_table(spark, sf001, "payments")
    (payments.write.format("jdbc").option("url", URL).option("dbtable", "PAYMENTS")
     .option("driver", "org.apache.derby.jdbc.EmbeddedDriver").mode("overwrite").save())
    bounds = payments.agg({"apply_id": "min"}).first()[0], payments.agg({"apply_id": "max"}).first()[0]
    back = read_jdbc_table(spark, URL, "PAYMENTS", "payments", partition_column="APPLY_ID",
                           lower_bound=bounds[0], upper_bound=bounds[1] + 1, num_partitions=4,
                           properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert back.rdd.getNumPartitions() == 4
    assert back.schema == payments.schema
    assert back.exceptAll(payments).count() == 0 and payments.exceptAll(back).count() == 0
