"""Declared schemas of the billing extracts and a lazy loader over a folder of them.

Each extract is stored as ``<root>/<name>.parquet``.  Reads go through the declared
schema, so projections and filters reach the Parquet scan (column pruning and
predicate pushdown) and downstream code sees stable types.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "payments": T.StructType([
        T.StructField("apply_id", T.LongType()),
        T.StructField("charge_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("deleted_at", T.TimestampNTZType()),
    ]),
    "charges": T.StructType([
        T.StructField("charge_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("currency", T.StringType()),
    ]),
    "sales_orders": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("patient_id", T.LongType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("charge_method", T.StringType()),
        T.StructField("barcode", T.StringType()),
        T.StructField("note", T.StringType()),
    ]),
    "order_owner": T.StructType([
        T.StructField("billing_order_id", T.StringType()),
        T.StructField("sales_user_id", T.LongType()),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("item_type_id", T.IntegerType()),
        T.StructField("markup", MONEY),
    ]),
    "order_attrs": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("attr_key", T.StringType()),
        T.StructField("attr_value", T.BinaryType()),
    ]),
    "concierge_fees": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("total", MONEY),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]),
    "staff": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("role_id", T.LongType()),
    ]),
    "split_rules": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("role_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("ratio", T.DecimalType(5, 2)),
        T.StructField("to_sales", T.LongType()),
    ]),
    "sandbox_customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
    ]),
    "profit_responses": T.StructType([
        T.StructField("barcode", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "samples": T.StructType([T.StructField("sample_id", T.LongType())]),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazily read extracts of one folder; each attribute is a DataFrame.

    Tables can also be supplied directly (``Tables.of(spark, payments=df, ...)``),
    which is how tests and streaming micro-batches plug in their own inputs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})

    @staticmethod
    def of(spark: SparkSession, **frames: DataFrame) -> "Tables":
        return Tables(spark, None, frames)

    def with_table(self, name: str, frame: DataFrame) -> "Tables":
        merged = dict(self._overrides)
        merged[name] = frame
        return Tables(self.spark, self.root, merged)

    def get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied")
        return read_table(self.spark, self.root, name)

    @cached_property
    def payments(self) -> DataFrame:
        return self.get("payments")

    @cached_property
    def charges(self) -> DataFrame:
        return self.get("charges")

    @cached_property
    def sales_orders(self) -> DataFrame:
        return self.get("sales_orders")

    @cached_property
    def order_owner(self) -> DataFrame:
        return self.get("order_owner")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.get("order_items")

    @cached_property
    def order_attrs(self) -> DataFrame:
        return self.get("order_attrs")

    @cached_property
    def concierge_fees(self) -> DataFrame:
        return self.get("concierge_fees")

    @cached_property
    def customers(self) -> DataFrame:
        return self.get("customers")

    @cached_property
    def staff(self) -> DataFrame:
        return self.get("staff")

    @cached_property
    def split_rules(self) -> DataFrame:
        return self.get("split_rules")

    @cached_property
    def sandbox_customers(self) -> DataFrame:
        return self.get("sandbox_customers")

    @cached_property
    def profit_responses(self) -> DataFrame:
        return self.get("profit_responses")

    @cached_property
    def samples(self) -> DataFrame:
        return self.get("samples")
