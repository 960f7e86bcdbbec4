"""Reading an extract straight from its source database over JDBC.

Large tables are read in parallel ranges of a numeric column (Spark issues one
query per range), and the result is conformed to the declared schema, so the
jobs see the same column names and types as with Parquet extracts.  Filters and
projections applied later are pushed into the database queries by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.sources.tables import SCHEMAS


def conform(df: DataFrame, name: str) -> DataFrame:
    """Selects the declared columns of extract ``name`` (names matched case-insensitively) with their types."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in SCHEMAS[name].fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"{name}: source lacks columns {missing}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS[name].fields])


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Reads ``table`` as extract ``name``; with a partition column, in ``num_partitions`` parallel ranges."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    return conform(reader.load(), name)
