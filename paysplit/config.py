"""Run parameters: reporting period, commission rate, FX rates and product rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal


@dataclass(frozen=True)
class Period:
    """Half-open reporting window ``start <= t < end`` (timestamps without zone)."""

    start: dt.datetime
    end: dt.datetime

    @staticmethod
    def of(start: str | dt.date | dt.datetime, end: str | dt.date | dt.datetime) -> "Period":
        return Period(_as_datetime(start), _as_datetime(end))

    @staticmethod
    def month(year: int, month: int) -> "Period":
        start = dt.datetime(year, month, 1)
        end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
        return Period(start, end)

    @staticmethod
    def everything() -> "Period":
        """A window wide enough to hold every timestamp of the data."""
        return Period(dt.datetime(1900, 1, 1), dt.datetime(9999, 1, 1))


def _as_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


# Month-end conversion rates to USD, by lower-case ISO currency code.
DEFAULT_FX_RATES: dict[str, Decimal] = {
    "usd": Decimal("1.0000"),
    "eur": Decimal("1.18"),
    "gbp": Decimal("1.37"),
    "chf": Decimal("1.29"),
    "nok": Decimal("0.103"),
    "sek": Decimal("0.112"),
    "mxn": Decimal("0.057"),
    "jpy": Decimal("0.0066"),
    "dkk": Decimal("0.159"),
}

# Role ids that are their own senior in the summaries: the house (0) and the senior roles.
DEFAULT_ROOT_ROLES: tuple[int, ...] = (0, 7, 13, 31)


@dataclass(frozen=True)
class ProductRule:
    """A product whose cost is taken off an order's payments, once per order."""

    item_type_id: int
    deduction: Decimal
    label: str


# Special products, in the order they are tried; the first one an order holds applies.
DEFAULT_PRODUCT_RULES: tuple[ProductRule, ...] = (
    ProductRule(30001, Decimal("1051"), "Nutrition"),
    ProductRule(30003, Decimal("101"), "Skincare"),
)


@dataclass(frozen=True)
class RunConfig:
    """Everything a commission run depends on besides the tables."""

    period: Period = field(default_factory=lambda: Period.of("2026-02-01", "2026-03-01"))
    commission_rate: Decimal = Decimal("0.04")
    fx_rates: dict[str, Decimal] = field(default_factory=lambda: dict(DEFAULT_FX_RATES))
    product_rules: tuple[ProductRule, ...] = DEFAULT_PRODUCT_RULES
    # Item types strictly inside this range that are not product rules zero the order.
    special_type_range: tuple[int, int] = (30000, 31000)
    root_roles: tuple[int, ...] = DEFAULT_ROOT_ROLES
    partner_method: str = "partner"
    sales_role: str = "sales"
    redraw_note: str = "redraw"
    consultation_key: str = "consultationFee"
    sandbox_comment: str = "sandbox customer - commission forced to $0"
    direct_customer_default: str = "Direct Order"
    excluded_direct_samples: tuple[int, ...] = ()
    excluded_partner_samples: tuple[int, ...] = ()
    # Offenders shown when a validation stops a run.
    offenders_shown: int = 50

    def with_period(self, period: Period) -> "RunConfig":
        return replace(self, period=period)
