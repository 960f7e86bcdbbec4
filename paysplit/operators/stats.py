"""Exact order statistics of very large groups without gathering a group in one task.

The k-th smallest value of each group is found by radix refinement: values
(as non-negative longs) are bucketed by their high bits, bucket counts are
aggregated (map-side combined), and a running sum over the buckets of each
group picks the bucket holding rank k.  Three rounds of 21 bits pin the value
exactly.  Only bucket counts are ever ordered, at most 2^21 per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS = 21
_ROUNDS = 3


def kth_smallest(df: DataFrame, group: str, value: str, rank: DataFrame) -> DataFrame:
    """Per group, the k-th smallest (1-based) of ``value``.

    ``df`` holds (group, value) with ``value`` a long in [0, 2^63); ``rank`` holds
    (group, k).  NULL is a group like any other.  Returns (group, value).
    """
    state = rank.select(F.col(group).alias("_g"), F.col("k").cast("long").alias("_k"),
                        F.lit(0).cast("long").alias("_prefix"))
    data = df.select(F.col(group).alias("_g"), F.col(value).cast("long").alias("_v"))
    v = F.col("_v")
    for level in range(_ROUNDS):
        shift = _BITS * (_ROUNDS - 1 - level)
        high = F.shiftrightunsigned(v, shift + _BITS)
        bucket = F.shiftrightunsigned(v, shift) - F.shiftleft(high, _BITS)
        keyed = state.select(F.col("_g").alias("_sg"), "_k", "_prefix")
        candidates = (data.join(keyed, F.col("_g").eqNullSafe(F.col("_sg")))
                      .filter(high == F.col("_prefix"))
                      .groupBy("_g", bucket.alias("_bucket"))
                      .agg(F.count(F.lit(1)).alias("_n")))
        cum = candidates.withColumn("_cum", F.sum("_n").over(Window.partitionBy("_g").orderBy("_bucket")))
        picked = (cum.join(keyed, F.col("_g").eqNullSafe(F.col("_sg")))
                  .filter((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))))
        state = picked.select(
            "_g",
            (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_k"),
            (F.shiftleft(F.col("_prefix"), _BITS) + F.col("_bucket")).alias("_prefix"))
    return state.select(F.col("_g").alias(group), F.col("_prefix").alias(value))
