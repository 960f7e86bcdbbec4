"""Payment streams: a deduplicated feed, running order revenue, daily revenue per rep.

Payments may arrive in any order and repeat.  Deduplication keeps the ids seen
so far in the state store (no watermark can bound it, since copies may arrive
at any time); with the RocksDB state store provider that state lives on local
disk of the executors and in the checkpoint, not in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.config import RunConfig
from paysplit.functions.money import as_double
from paysplit.operators.payments import amount_totals, revenue_of_totals
from paysplit.sources.tables import SCHEMAS
from paysplit.streaming.sinks import maintain, run_available, stream_source


def read_payment_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(SCHEMAS["payments"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(spark, path))


def dedup_payments(payments: DataFrame) -> DataFrame:
    """Each apply_id once, however late it or a copy of it arrives."""
    return payments.dropDuplicates(["apply_id"])


def payment_dedup_stream(payments: DataFrame) -> DataFrame:
    """Each apply_id once; deleted payments are kept with their deleted_at."""
    return dedup_payments(payments)


def run_payment_dedup(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Writes the deduplicated feed to ``out`` (exactly once, via the file sink's log) and reads it back."""
    stream = payment_dedup_stream(read_payment_stream(spark, source, files_per_batch))
    run_available(stream.writeStream.format("parquet").option("path", f"{out}/feed").outputMode("append"),
                  f"{out}/_checkpoint")
    return spark.read.schema(SCHEMAS["payments"]).parquet(f"{out}/feed")


def charge_totals_stream(payments: DataFrame, *extra_keys: str) -> DataFrame:
    """Running totals per charge (and extra keys) of the live payments seen so far, each apply_id once.

    Payments are dealt out by apply_id before tasks add them up, so a charge with very many of them reaches
    the next step as one row per task.
    """
    live = dedup_payments(payments.filter(F.col("deleted_at").isNull() & F.col("charge_id").isNotNull()))
    return live.groupBy("charge_id", *extra_keys).agg(*amount_totals())


def run_order_revenue(spark: SparkSession, source: str, charges: DataFrame, cfg: RunConfig, out: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Per-order revenue of all payments so far: the stream keeps totals per charge, which are then added per order."""
    totals = maintain(charge_totals_stream(read_payment_stream(spark, source, files_per_batch)), out, ["charge_id"])
    if totals is None:
        return spark.createDataFrame([], "order_id bigint, revenue_payment double, revenue_refund double, payments bigint")
    return revenue_of_totals(totals, charges.filter(F.col("order_id").isNotNull()), cfg).select(
        "order_id", as_double(F.col("revenue_payment")).alias("revenue_payment"),
        as_double(F.col("revenue_refund")).alias("revenue_refund"), "payments")


def run_daily_rep_revenue(spark: SparkSession, source: str, charges: DataFrame, sales_orders: DataFrame,
                          order_owner: DataFrame, cfg: RunConfig, out: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Daily direct net USD revenue per selling user: the stream keeps totals per charge and day."""
    payments = read_payment_stream(spark, source, files_per_batch).withColumn("day", F.to_date("created_at"))
    totals = maintain(charge_totals_stream(payments, "day"), out, ["charge_id", "day"])
    if totals is None:
        return spark.createDataFrame([], "day date, sales_user_id bigint, net_usd double, payments bigint")
    method = F.col("charge_method")
    orders = sales_orders.filter(method.isNotNull() & (method != cfg.partner_method)).select("order_id")
    owners = order_owner.filter(F.col("sales_user_id").isNotNull()).select(
        F.col("billing_order_id").alias("_owner_key"), "sales_user_id")
    owned = orders.join(owners, F.col("order_id").cast("string") == F.col("_owner_key")).select("order_id", "sales_user_id")
    by_order = revenue_of_totals(totals, charges.filter(F.col("order_id").isNotNull()), cfg, "day")
    return by_order.join(owned, "order_id").groupBy("day", "sales_user_id").agg(
        as_double(F.sum(F.col("revenue_payment") + F.col("revenue_refund"))).alias("net_usd"), F.sum("payments").alias("payments"))
