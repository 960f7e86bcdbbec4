"""Refreshing the partner profit cache for a period."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.config import RunConfig
from paysplit.operators import lookup, orders
from paysplit.session import work_dir
from paysplit.sources.lookup_service import RecordedLookupService, answer_barcodes
from paysplit.sources.profit_cache import ProfitCacheStore
from paysplit.functions.text import moment
from paysplit.sources.tables import Tables


def earlier_partner_barcodes(tables: Tables, cfg: RunConfig) -> DataFrame:
    """Distinct barcodes of partner orders created before the period starts."""
    return (tables.sales_orders
            .filter((F.col("charge_method") == cfg.partner_method)
                    & (F.col("created_date") < moment(cfg.period.start)) & F.col("barcode").isNotNull())
            .select("barcode").distinct())


def replayed_cache_before(tables: Tables, cfg: RunConfig) -> DataFrame:
    """The cache as it stood at the period start, rebuilt from the recorded lookup answers.

    Only the responses of those barcodes are parsed.
    """
    barcodes = earlier_partner_barcodes(tables, cfg)
    responses = tables.profit_responses.join(barcodes, "barcode", "left_semi")
    return lookup.answer_from_outcomes(barcodes, lookup.lookup_outcomes(responses))


# Layout version of the default cache store; a new version starts a new store.
CACHE_STORE_VERSION = 3


def default_store(tables: Tables, cfg: RunConfig) -> ProfitCacheStore:
    """A cache store in the shared work folder, one per input folder and run configuration."""
    ident = f"{tables.root}|{cfg}|{CACHE_STORE_VERSION}"
    key = hashlib.sha1(ident.encode()).hexdigest()[:16]
    return ProfitCacheStore(tables.spark, f"{work_dir(tables.spark)}/profit_cache/{key}")


def lasting_store(tables: Tables) -> ProfitCacheStore:
    """A cache store in the shared work folder that all periods and runs over one input folder share."""
    key = hashlib.sha1(f"{tables.root}|{CACHE_STORE_VERSION}".encode()).hexdigest()[:16]
    return ProfitCacheStore(tables.spark, f"{work_dir(tables.spark)}/profit_cache/lasting-{key}")


def _barcodes_and_service(tables: Tables, cfg: RunConfig, service, period_orders: DataFrame | None):
    service = service or RecordedLookupService(tables.profit_responses)
    if period_orders is None:
        period_orders = orders.partner_orders(tables.sales_orders, tables.customers, tables.order_owner,
                                              tables.staff, cfg)
    return (lookup.partner_barcodes(period_orders), lambda barcodes: answer_barcodes(service, barcodes),
            getattr(service, "answers_per_write", None))


def refresh_profit_cache(tables: Tables, cfg: RunConfig, store: ProfitCacheStore | None = None,
                         service=None, period_orders: DataFrame | None = None) -> DataFrame:
    """New cache: the old one plus an answer for every uncached barcode of the period's partner orders.

    A given store starts empty, so a live service is asked for every barcode once.  Without a store, one is
    kept in the work folder and seeded with the cache as it stood at the period start; without a service,
    recorded answers are replayed.  ``period_orders`` passes the period's partner orders when the caller has
    already computed them.
    """
    if store is None:
        store = default_store(tables, cfg)
        if store.latest_version() is None:
            store.seed(replayed_cache_before(tables, cfg))
    elif store.latest_version() is None:
        store.seed(store.read())
    barcodes, answer, per_write = _barcodes_and_service(tables, cfg, service, period_orders)
    return store.refresh(barcodes, answer, per_write)


def look_up_profits(tables: Tables, cfg: RunConfig, store: ProfitCacheStore | None, service,
                    period_orders: DataFrame) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """The cache that ``refresh_profit_cache`` would store, and a function that stores it.

    Fetched answers are kept at once; the cache gets a new version only when the function is called, so a
    run can check its rows first.
    """
    first = None
    if store is None:
        store = default_store(tables, cfg)
        first = replayed_cache_before(tables, cfg)
    barcodes, answer, per_write = _barcodes_and_service(tables, cfg, service, period_orders)
    cache, new = store.look_up(barcodes, answer, first, per_write)
    return cache, lambda: cache if new is None else store.add(new)
