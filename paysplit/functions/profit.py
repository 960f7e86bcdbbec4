"""Reading one profit figure out of a lookup response body, whatever its shape.

Bodies are parsed once into VARIANT; every branch below is a native expression,
so parsing runs vectorised inside the scan of the response table.

Rules, in order:
  1. a bare JSON number is the profit;
  2. in an object, the first of the preferred keys that holds a non-null value
     decides, and that value must read as a number (no fall-through);
  3. an object with exactly one member: that value must read as a number;
  4. an object with exactly one value that reads as a number: that value;
  5. anything else is a failure (profit NULL).
"Reads as a number": a JSON number, true (1) or false (0), or a string holding a
decimal number with optional surrounding white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysplit.functions.text import PADDED_DECIMAL_TEXT

# Keys looked at first, in priority order.
PREFERRED_KEYS: tuple[str, ...] = ("data", "profit", "labProfit", "result")

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _is_numeric_type(type_name: Column) -> Column:
    return type_name.isin(*_NUMERIC_TYPES) | type_name.startswith("DECIMAL")


def variant_number(v: Column) -> Column:
    """Double value of a VARIANT that reads as a number, else NULL."""
    kind = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(_is_numeric_type(kind), F.try_variant_get(v, "$", "double"))
        .when(kind == "BOOLEAN",
              F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when((kind == "STRING") & text.rlike(PADDED_DECIMAL_TEXT),
              F.trim(text).try_cast(T.DoubleType()))
    )


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def _decide(kind: Column, number: Column, members: Column, numbers: Column, preferred: list[Column]) -> Column:
    """The struct<profit, branch> from a parsed body's type, members and numeric member values."""
    failure = F.struct(F.lit(None).cast("double").alias("profit"), F.lit("failure").alias("branch"))
    result = F.when(kind.isNull(), failure).when(_is_numeric_type(kind), F.struct(
        number.alias("profit"), F.lit("number").alias("branch"))).when(
        ~kind.startswith("OBJECT"), failure)
    for key, value in zip(PREFERRED_KEYS, preferred):
        result = result.when(_present(value), F.struct(variant_number(value).alias("profit"),
                                                       F.lit(key).alias("branch")))
    readable = F.filter(numbers, lambda x: x.isNotNull())
    result = (result
              .when(F.size(members) == 1, F.struct(numbers[0].alias("profit"), F.lit("single").alias("branch")))
              .when(F.size(readable) == 1, F.struct(readable[0].alias("profit"), F.lit("one_numeric").alias("branch")))
              .otherwise(failure))
    # A decided branch whose value does not read as a number is a failure.
    return F.when(result["profit"].isNull(), failure).otherwise(result)


def with_parsed_profit(df: DataFrame, body: str, out: str = "parsed") -> DataFrame:
    """Adds ``out`` = struct<profit, branch> for the JSON text in column ``body``.

    The body is parsed once into a VARIANT column in its own projection and all
    rules read that column, instead of re-parsing the text in every branch.
    """
    staged = df.withColumn("_profit_v", F.try_parse_json(F.col(body)))
    staged = staged.withColumns({
        "_profit_kind": F.schema_of_variant("_profit_v"),
        "_profit_members": F.try_variant_get("_profit_v", "$", "map<string,variant>"),
        "_profit_number": F.try_variant_get("_profit_v", "$", "double"),
    })
    staged = staged.withColumn("_profit_numbers",
                               F.transform(F.map_values("_profit_members"), variant_number))
    preferred = [F.try_element_at(F.col("_profit_members"), F.lit(k)) for k in PREFERRED_KEYS]
    decided = _decide(F.col("_profit_kind"), F.col("_profit_number"), F.col("_profit_members"),
                      F.col("_profit_numbers"), preferred)
    return staged.withColumn(out, decided).drop(
        "_profit_v", "_profit_kind", "_profit_members", "_profit_number", "_profit_numbers")


def parse_profit(body: Column) -> Column:
    """struct<profit: double, branch: string> for one response body, as a single expression."""
    parsed = F.try_parse_json(body)
    members = F.try_variant_get(parsed, "$", "map<string,variant>")
    numbers = F.transform(F.map_values(members), variant_number)
    preferred = [F.try_element_at(members, F.lit(k)) for k in PREFERRED_KEYS]
    kind = F.schema_of_variant(parsed)
    return _decide(kind, F.try_variant_get(parsed, "$", "double"), members, numbers, preferred)
