"""Partner profit lookups: response parsing, retry outcomes, the cache and its refresh.

A lookup service answers a barcode with one or more attempt records
(barcode, attempt, status, body).  Outcomes are reduced from attempt records
with the retry rules, so recorded answers, a live service and a stream of
answers all go through the same aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysplit.functions.profit import with_parsed_profit

MAX_ATTEMPTS = 5
CACHE_SCHEMA = T.StructType([
    T.StructField("barcode", T.StringType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("failed", T.BooleanType()),
])


def _is_success_status(status):
    return (status >= 200) & (status <= 299)


def _is_retryable(status):
    return status.isNull() | ((status >= 500) & (status <= 599))


def parse_profit_bodies(responses: DataFrame) -> DataFrame:
    """One row per distinct successful body: the profit read from it and the rule that decided."""
    bodies = (responses.filter(_is_success_status(F.col("status")))
              .select("body").distinct())
    return with_parsed_profit(bodies, "body").select("body", "parsed.profit", "parsed.branch")


def attempt_outcomes(responses: DataFrame) -> DataFrame:
    """Per attempt record: whether it decides the lookup and what it decides."""
    status = F.col("status")
    decides = (F.when(_is_success_status(status), F.lit(True))
               .when(_is_retryable(status), F.col("attempt") >= MAX_ATTEMPTS)
               .otherwise(F.lit(True)))
    success = responses.select("barcode", "attempt", "status",
                               F.when(_is_success_status(status), F.col("body")).alias("body"))
    parsed = with_parsed_profit(success, "body")
    profit = F.when(_is_success_status(status), F.col("parsed.profit"))
    return parsed.select("barcode", "attempt", decides.alias("decides"), profit.alias("profit"))


def reduce_outcomes(attempts: DataFrame) -> DataFrame:
    """Per barcode: the first deciding attempt's outcome, else failed after the last attempt.

    Minimum and maximum ignore verbatim copies of an attempt and combine
    map-side, so the reduction also works incrementally on a stream.
    """
    return finish_outcomes(attempts.groupBy("barcode").agg(*outcome_aggregates()))


def outcome_aggregates() -> list:
    """First deciding attempt, its profit and the last attempt; all hash-aggregatable."""
    deciding = F.when(F.col("decides"), F.col("attempt"))
    return [F.min(deciding).alias("_first_attempt"),
            F.min_by("profit", deciding).alias("_first_profit"),
            F.max("attempt").alias("_last")]


def finish_outcomes(agg: DataFrame) -> DataFrame:
    profit = F.when(F.col("_first_attempt").isNotNull(), F.col("_first_profit"))
    return agg.select(
        "barcode",
        profit.alias("profit"),
        profit.isNull().alias("failed"),
        F.coalesce(F.col("_first_attempt"), F.col("_last")).cast("int").alias("attempts"),
    )


def lookup_outcomes(responses: DataFrame) -> DataFrame:
    """Final outcome per barcode of the recorded lookup attempts."""
    return reduce_outcomes(attempt_outcomes(responses))


def cache_entries(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("barcode", "profit", "failed")


def partner_barcodes(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("barcode").isNotNull()).select("barcode").distinct()


def answer_from_outcomes(barcodes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Cache entries for barcodes answered by known outcomes; empty or unanswered ones fail."""
    joined = barcodes.join(cache_entries(outcomes), "barcode", "left")
    asked = F.col("barcode") != ""
    return joined.select(
        "barcode",
        F.when(asked, F.col("profit")).alias("profit"),
        (~asked | F.col("failed").isNull() | F.col("failed")).alias("failed"),
    )


def uncached_barcodes(orders: DataFrame, cache: DataFrame) -> DataFrame:
    """Distinct non-NULL barcodes of the orders that the cache does not hold (exact text)."""
    return partner_barcodes(orders).join(cache.select("barcode"), "barcode", "left_anti")


def merge_cache(old: DataFrame, fetched: DataFrame) -> DataFrame:
    """Old entries unchanged, plus fetched entries for barcodes the old cache lacks."""
    new = fetched.select("barcode", "profit", "failed").join(old.select("barcode"), "barcode", "left_anti")
    return old.select("barcode", "profit", "failed").unionByName(new)


def partner_revenue(orders: DataFrame, cache: DataFrame) -> DataFrame:
    """Adds profit, api_failed and the signed revenue parts from the cache.

    A NULL barcode has unknown profit but is not flagged as failed.
    """
    entries = cache.select(F.col("barcode").alias("_cache_barcode"), F.col("profit").alias("_profit"),
                           F.col("failed").alias("_failed"))
    joined = orders.join(entries, F.col("barcode") == F.col("_cache_barcode"), "left")
    profit = F.when(~F.coalesce(F.col("_failed"), F.lit(False)), F.col("_profit"))
    return (joined.withColumn("profit", profit)
            .withColumn("api_failed", F.coalesce(F.col("_failed"), F.lit(False)))
            .drop("_cache_barcode", "_profit", "_failed"))


def lookup_stats(cache: DataFrame, orders_with_profit: DataFrame) -> DataFrame:
    """Counts of cache entries by kind and of partner order rows by revenue state."""
    cache_rows = cache.select(F.lit(True).alias("_is_cache"), "profit", "failed",
                              F.lit(None).cast("string").alias("barcode"),
                              F.lit(None).cast("boolean").alias("api_failed"))
    order_rows = orders_with_profit.select(F.lit(False).alias("_is_cache"), "profit",
                                           F.lit(None).cast("boolean").alias("failed"),
                                           "barcode", "api_failed")
    is_cache, profit = F.col("_is_cache"), F.col("profit")
    return cache_rows.unionByName(order_rows).agg(
        F.count_if(is_cache).alias("cache_entries"),
        F.count_if(is_cache & F.col("failed")).alias("cache_failed"),
        F.count_if(is_cache & (profit == 0)).alias("cache_zero"),
        F.count_if(is_cache & (profit != 0) & profit.isNotNull()).alias("cache_nonzero"),
        F.count_if(~is_cache & (F.col("barcode").isNull() | F.col("api_failed")))
        .alias("orders_unknown_revenue"),
        F.count_if(~is_cache & profit.isNotNull() & (profit != 0)).alias("orders_nonzero_revenue"),
    )
