"""Typed snapshots of the raw extracts.

Each extract is checked against its declared schema (names and types, in
order) and rejected on drift instead of being coerced.  Rows are stored as read:
duplicates, NULLs and junk text are kept, since each job defines how it treats
them.  A rerun replaces the snapshot once the new one is complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.sources.storage import finish_switch, next_path, readable, switch
from paysplit.sources.tables import SCHEMAS, TABLE_NAMES, table_path


# The billing extracts; the registry of samples is kept by another system.
EXTRACTS = tuple(name for name in TABLE_NAMES if name != "samples")


class SchemaDrift(ValueError):
    """An extract's columns or types differ from the declared schema."""


def check_schema(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads an extract after verifying the schema of each of its files against the declared one."""
    df = spark.read.parquet(table_path(root, name))
    declared = [(f.name, f.dataType.simpleString()) for f in SCHEMAS[name].fields]
    for file in df.inputFiles():
        found = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(file).schema.fields]
        if found != declared:
            raise SchemaDrift(f"{name}: expected {declared}, found {found} in {file}")
    return df


def read_snapshot(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The snapshot of one table."""
    return spark.read.schema(SCHEMAS[name]).parquet(readable(spark, f"{out_root.rstrip('/')}/{name}"))


def ingest(spark: SparkSession, root: str, out_root: str, tables: tuple[str, ...] = EXTRACTS) -> DataFrame:
    """Stores one snapshot table per extract; returns (table_name, rows) with the stored counts.

    Every extract's schema is checked before the first table is replaced.
    """
    frames = {name: check_schema(spark, root, name) for name in tables}
    for name, df in frames.items():
        path = f"{out_root.rstrip('/')}/{name}"
        finish_switch(spark, path)
        df.write.mode("overwrite").parquet(next_path(path))
        switch(spark, path)
    return reduce(DataFrame.unionByName, [
        read_snapshot(spark, out_root, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows") for name in frames])
