"""Command line: run the monthly commission job for one period.

    python -m paysplit --extracts <folder> --month 2026-02 --out <report folder>
        [--lookup-url 'https://host/profit?barcode={barcode}'] [--exclude-direct 1,2] [--exclude-partner 3]
        [--cache <folder>] [--csv <folder>] [--check-samples]

Reports are written as period-partitioned Parquet tables under ``--out`` and, with ``--csv``, as text files
for people too.  The profit cache is a folder that all months share, so a barcode is asked for once; stage
tables live under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from decimal import Decimal

from paysplit.config import DEFAULT_FX_RATES, Period, RunConfig
from paysplit.plans.monthly import export_reports, monthly_commission_run
from paysplit.session import build_session
from paysplit.sources.lookup_service import FetchingLookupService, http_fetcher
from paysplit.sources.profit_cache import ProfitCacheStore
from paysplit.sources.tables import Tables


def _ids(text: str | None) -> tuple[int, ...]:
    return tuple(int(x) for x in text.split(",") if x.strip()) if text else ()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paysplit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--extracts", required=True, help="folder holding <table>.parquet extracts")
    parser.add_argument("--month", required=True, help="reporting month, YYYY-MM")
    parser.add_argument("--out", required=True, help="folder of the report tables")
    parser.add_argument("--lookup-url", help="profit lookup endpoint with {barcode}; default: recorded answers")
    parser.add_argument("--lookup-calls-per-second", type=float, default=1.0)
    parser.add_argument("--exclude-direct", help="comma-separated direct sample ids to leave out")
    parser.add_argument("--exclude-partner", help="comma-separated partner sample ids to leave out")
    parser.add_argument("--rates", help="the month's rates to USD where they differ, such as eur=1.18,gbp=1.37")
    parser.add_argument("--cache", help="folder of the profit cache that months share; default: _profit_cache under --out")
    parser.add_argument("--csv", help="also export the reports as CSV files under this folder")
    parser.add_argument("--check-samples", action="store_true",
                        help="stop if a direct order's sample is missing from samples.parquet")
    args = parser.parse_args(argv)

    year, month = (int(x) for x in args.month.split("-"))
    rates = dict(r.split("=") for r in args.rates.split(",")) if args.rates else {}
    cfg = RunConfig(period=Period.month(year, month),
                    fx_rates=DEFAULT_FX_RATES | {k.strip().lower(): Decimal(v) for k, v in rates.items()},
                    excluded_direct_samples=_ids(args.exclude_direct),
                    excluded_partner_samples=_ids(args.exclude_partner))
    spark = build_session()
    tables = Tables(spark, args.extracts)
    store = ProfitCacheStore(spark, args.cache or f"{args.out.rstrip('/')}/_profit_cache")
    service = None
    if args.lookup_url:
        service = FetchingLookupService(http_fetcher(args.lookup_url),
                                        calls_per_second=args.lookup_calls_per_second)
    written = monthly_commission_run(tables, cfg, args.out, store, service, tables.samples if args.check_samples else None)
    written.show(truncate=False)
    if args.csv:
        export_reports(spark, [row["report"] for row in written.collect()], cfg, args.out, args.csv)


if __name__ == "__main__":
    main()
