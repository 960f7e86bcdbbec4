"""Exact money arithmetic on decimals, currency conversion and the sign split.

Money is kept in decimals from the extract to the report so that sums are exact
and the summary can round half-even to cents at the very end.  Intermediate
types are bounded explicitly; otherwise Spark widens decimals past 38 digits and
silently drops scale.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# amount decimal(18,2) x rate decimal(9,4) is exact in decimal(28,6).
RATE = T.DecimalType(9, 4)
USD = T.DecimalType(28, 6)
# Per-order and per-rep revenue.
REVENUE = T.DecimalType(24, 6)
# Commission base (revenue x rate) and split fractions (percent / 100).
COMMISSION = T.DecimalType(22, 8)
FRACTION = T.DecimalType(12, 8)
SHARE = T.DecimalType(35, 16)
TOTAL = T.DecimalType(36, 16)


def fx_rate(currency: Column, rates: dict[str, Decimal]) -> Column:
    """Rate of a lower-cased currency code; NULL for unknown or NULL codes.

    The rate table is a literal map, so the lookup compiles into the scan's
    generated code instead of a join.
    """
    entries = []
    for code, rate in rates.items():
        entries += [F.lit(code), F.lit(rate).cast(RATE)]
    return F.try_element_at(F.create_map(*entries), currency)


def to_usd(amount: Column, rate: Column) -> Column:
    return (amount * rate).cast(USD)


def positive_part(x: Column) -> Column:
    """x if x >= 0, else 0; NULL stays NULL (``greatest`` would turn it into 0)."""
    return F.when(x >= 0, x).when(x < 0, F.lit(0))


def negative_part(x: Column) -> Column:
    """x if x < 0, else 0; NULL stays NULL."""
    return F.when(x < 0, x).when(x >= 0, F.lit(0))


def zero_if_null(x: Column) -> Column:
    return F.coalesce(x, F.lit(0))


def revenue(x: Column) -> Column:
    return x.cast(REVENUE)


def commission_base(net_revenue: Column, rate: Decimal) -> Column:
    """(payments + refunds) x rate, exact."""
    return (net_revenue.cast(REVENUE) * F.lit(rate)).cast(COMMISSION)


def percent_share(base: Column, percent: Column) -> Column:
    """base x percent / 100, exact."""
    fraction = (percent * F.lit(Decimal("0.01"))).cast(FRACTION)
    return (base.cast(COMMISSION) * fraction).cast(SHARE)


def round_money(x: Column) -> Column:
    """Half-even rounding to cents, for report totals."""
    return F.bround(x, 2)


def as_double(x: Column) -> Column:
    return x.cast(T.DoubleType())
