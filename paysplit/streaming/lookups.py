"""Profit lookup outcomes maintained from a stream of attempt records.

The reduction (first deciding attempt, else the last attempt) is a minimum and
a maximum per barcode, so it is order-insensitive, ignores repeated records and
runs as an ordinary streaming aggregation in update mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysplit.operators.lookup import attempt_outcomes, finish_outcomes, outcome_aggregates
from paysplit.sources.tables import SCHEMAS
from paysplit.streaming.sinks import maintain, stream_source


def read_response_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["profit_responses"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(spark, path))


def lookup_state_stream(responses: DataFrame) -> DataFrame:
    return attempt_outcomes(responses).groupBy("barcode").agg(*outcome_aggregates())


def run_lookup_outcomes(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    current = maintain(lookup_state_stream(read_response_stream(spark, source, files_per_batch)), out, ["barcode"])
    if current is None:
        return spark.createDataFrame([], "barcode string, profit double, failed boolean, attempts int")
    return finish_outcomes(current)
