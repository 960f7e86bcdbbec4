"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a score for a record from the record's key alone, and the record goes to the
highest one.  A new shard only takes the records for which it draws the highest score; no record
moves between the others.  A shard's share of the records is its weight's share of all weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from paysplit.session import materialize

SHARDS = 16
# Rows numbered together in one window partition.
NUMBERED_ROWS = 50_000


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of ``key``: the largest ln(u) / weight, u being uniform by key and shard."""
    def score(shard: int) -> Column:
        uniform = (F.pmod(F.xxhash64(key, F.lit(shard)), F.lit(1 << 53)) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.ln(uniform) / F.lit(float(weights[shard]))).alias("score"), F.lit(shard).alias("shard"))
    open_shards = [score(i) for i, w in enumerate(weights) if w > 0]
    best = F.greatest(*open_shards) if len(open_shards) > 1 else open_shards[0]
    return best.getField("shard")


def assign_shards(documents: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and place of every document, and its shard if one more shard of mean weight is added.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law ("key": the key and the shards alone
    decide), shard, slot (0, 1, ... within the shard, without gaps) and grown_shard.  A null text counts
    as empty.  Rows that repeat an id share its shard and take slots of their own; a null id is a key too.

    Slots are numbered in hash buckets of bounded size whose counts are then added up, so no task
    sorts a whole shard.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    placed = materialize(spark, documents.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col(id_col), weights).alias("shard"), shard_of(F.col(id_col), grown).alias("grown_shard")))
    buckets = placed.count() // (NUMBERED_ROWS * len(weights)) + 1
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "law", "shard",
                    (F.col("start") + F.col("place")).alias("slot"), "grown_shard"))
