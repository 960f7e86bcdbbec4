"""Report sinks: period-partitioned tables, and CSV exports for people."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.sources.storage import finish_switch, next_path, readable, switch


def _own_path(path: str, period_start: dt.date) -> str:
    return f"{path.rstrip('/')}/period_start={period_start.isoformat()}"


def write_next_report(report: DataFrame, path: str, period_start: dt.date, fmt: str = "parquet") -> None:
    """Writes one period of a report aside; readers see it once ``switch_report`` has put it in place."""
    report.write.mode("overwrite").format(fmt).save(next_path(_own_path(path, period_start)))


def switch_report(spark: SparkSession, path: str, period_start: dt.date) -> None:
    """Replaces a period of a report, also by an empty one, with what ``write_next_report`` wrote."""
    switch(spark, _own_path(path, period_start))


def finish_report_switch(spark: SparkSession, path: str, period_start: dt.date) -> None:
    """Ends a replacement that an earlier run was stopped in; call it before writing the next version."""
    finish_switch(spark, _own_path(path, period_start))


def store_period_report(spark: SparkSession, report: DataFrame, path: str,
                        period_start: dt.date, fmt: str = "parquet") -> DataFrame:
    """Replaces one period of a report; returns the stored rows.  A stop at any point leaves the old or the new one."""
    finish_report_switch(spark, path, period_start)
    write_next_report(report, path, period_start, fmt)
    switch_report(spark, path, period_start)
    return spark.read.schema(report.schema).format(fmt).load(_own_path(path, period_start))


def write_period_report(spark: SparkSession, report: DataFrame, path: str,
                        period_start: dt.date, fmt: str = "parquet") -> int:
    """Writes one period of a report as ``store_period_report`` does; returns its stored row count."""
    return store_period_report(spark, report, path, period_start, fmt).count()


def read_period_report(spark: SparkSession, path: str, period_start: dt.date) -> DataFrame:
    """The stored rows of one period of a report."""
    return spark.read.parquet(readable(spark, _own_path(path, period_start)))


# What the reader takes an empty text for, to tell it from NULL.
_EMPTY = "\u0001"


def write_csv(report: DataFrame, path: str, na_columns: tuple[str, ...] = (), replace: bool = False) -> None:
    """CSV with a header; NULL money of failed lookups is shown as NA.

    Text with commas, quotes, line breaks or outer spaces reads back unchanged; an empty text is quoted, NULL is
    not.  With ``replace``, files from before stay until the new ones are complete.
    """
    df = report
    for c in na_columns:
        df = df.withColumn(c, F.coalesce(F.col(c).cast("string"), F.lit("NA")))
    if replace:
        finish_switch(df.sparkSession, path)
    (df.write.mode("overwrite" if replace else "errorifexists")
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(next_path(path) if replace else path))
    if replace:
        switch(df.sparkSession, path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads files of ``write_csv``, every column as text."""
    file = spark.read.options(header=True, multiLine=True, escape='"', emptyValue=_EMPTY).csv(readable(spark, path))
    return file.select(*[F.when(F.col(f"`{c}`") == _EMPTY, "").otherwise(F.col(f"`{c}`")).alias(c) for c in file.columns])
