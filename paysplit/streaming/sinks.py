"""Keyed upsert sink for streaming aggregations.

Aggregations run in update mode: each micro-batch emits the keys whose value
changed.  ``foreachBatch`` stores every batch under its own batch id, replacing
that folder when a batch is replayed after a failure, so the sink is
idempotent.  The current table is the newest version of every key.  ``compact``
stores that table once in a while, so that reading it needs only the batches
since; the folders it covers may then be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.sources.storage import child_dirs, is_committed, is_dir

# Batches that pile up before they are put together.
COMPACT_AFTER = 16


def versioned_writer(path: str):
    """A foreachBatch function writing each batch to ``<path>/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _folders(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The last batch of the newest put-together table (-1 without one), and the batches after it."""
    found = {"batch": [], "upto": []}
    for name in child_dirs(spark, path):
        kind, _, number = name.partition("=")
        if kind in found and is_committed(spark, f"{path}/{name}"):
            found[kind].append(int(number))
    last = max(found["upto"], default=-1)
    return last, sorted(b for b in found["batch"] if b > last)


def _newest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    last, batches = _folders(spark, path)
    folders = [f"{path}/upto={last}"] * (last >= 0) + [f"{path}/batch={b}" for b in batches]
    if not folders:
        return None
    stored = spark.read.parquet(*folders)
    values = [c for c in stored.columns if c not in keys]
    return stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v")).select(*keys, "_v.*")


def latest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The newest row of every key across the stored batches (None when nothing is stored yet)."""
    newest = _newest(spark, path, keys)
    return None if newest is None else newest.drop("_batch")


def compact(spark: SparkSession, path: str, keys: list[str], after: int = COMPACT_AFTER) -> None:
    """Stores the newest row of every key as one table once ``after`` batches have piled up; call it between runs."""
    _, batches = _folders(spark, path)
    if len(batches) >= after:
        _newest(spark, path, keys).write.mode("overwrite").parquet(f"{path}/upto={batches[-1]}")


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob.

    The stream source watches folders or glob patterns; a bracketed last
    character turns a file path into a pattern matching exactly that file.
    """
    if is_dir(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def run_available(query_builder, checkpoint: str):
    """Starts a streaming write that processes everything available, then stops."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def maintain(stream: DataFrame, out: str, keys: list[str]) -> DataFrame | None:
    """Brings the table of a streaming aggregation under ``out`` up to date and returns it (None while empty)."""
    spark, updates = stream.sparkSession, f"{out}/updates"
    run_available(stream.writeStream.outputMode("update").foreachBatch(versioned_writer(updates)), f"{out}/_checkpoint")
    compact(spark, updates, keys)
    return latest_versions(spark, updates, keys)
