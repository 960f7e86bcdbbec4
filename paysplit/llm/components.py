"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.session import materialize, release


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links(a, b)``; a component's id is its smallest node.

    Each pass first links every node's larger neighbours to the smallest id around it, then its
    smaller ones.  The table never grows beyond its links, passes follow the logarithm of the
    longest path, and only counts and a checksum reach the driver.
    """
    spark = links.sparkSession
    edges = materialize(spark, _pairs(links.select("a", "b")))
    seen = _checksum(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = _pairs(both.where("b > a").join(low, "a").select("b", F.col("low").alias("a")))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        after = materialize(spark, _pairs(smaller.unionByName(low.withColumnRenamed("low", "b"))))
        release(spark, edges)
        edges, before, seen = after, seen, _checksum(after)
        if seen == before:
            break
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _pairs(edges: DataFrame) -> DataFrame:
    """Distinct links with the larger node first."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
