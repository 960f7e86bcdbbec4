"""Text helpers: names, dates, ids hidden in text and numbers typed as text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign, digits, at most one decimal point (".5" and "5." included).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same with surrounding white space allowed.
PADDED_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def customer_name(first: Column, last: Column) -> Column:
    """``first last`` as stored; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def order_day(ts: Column) -> Column:
    """Month/day/year text of a timestamp, as the reports show it."""
    return F.date_format(ts, "MM/dd/yyyy")


def leading_number(key: Column) -> Column:
    """Number formed by the digits a space-trimmed key starts with; NULL if none.

    ``'123-R'`` and ``' 123'`` give 123, ``'TEST'`` and ``''`` give NULL.
    """
    digits = F.regexp_extract(F.trim(key), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast(T.LongType()))


def digits_id(text: Column) -> Column:
    """Id written as a space-trimmed run of ASCII digits; NULL for anything else."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[0-9]+\z"), trimmed.try_cast(T.LongType()))


def decimal_value(text: Column, dtype: T.DecimalType = T.DecimalType(24, 6)) -> Column:
    """Space-trimmed decimal text as a number; NULL when it is not one."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(dtype))


def utf8(binary: Column) -> Column:
    """Text of UTF-8 bytes; invalid ones become the replacement character."""
    return F.make_valid_utf8(binary.cast("string"))


def moment(value: dt.datetime) -> Column:
    """A timestamp without zone; passed as text, so that the machine's own time zone has no say."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def period_filter(ts: Column, period) -> Column:
    """``start <= ts < end``; ``between`` would include the end."""
    return (ts >= moment(period.start)) & (ts < moment(period.end))
