"""Profit lookup services: where answers for uncached barcodes come from.

A service turns a DataFrame of barcodes into attempt records
(barcode, attempt, status, body); ``answer_barcodes`` reduces them to cache
entries with the retry rules.  Empty barcodes are stored as failed without
asking.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.operators.lookup import MAX_ATTEMPTS, answer_from_outcomes, lookup_outcomes

ATTEMPT_SCHEMA = "barcode string, attempt int, status int, body string"


class RecordedLookupService:
    """Replays recorded answers: each barcode gets the attempts recorded for it."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def attempts(self, barcodes: DataFrame) -> DataFrame:
        return (self.responses.join(barcodes.select("barcode"), "barcode", "left_semi")
                .select("barcode", "attempt", "status", "body"))


class FetchingLookupService:
    """Calls ``fetch_once(barcode) -> (status, body)`` from Spark tasks, in passes.

    Each pass asks once for every barcode of a batch that has no final answer yet; server errors (5xx) and
    exceptions (network errors, status None) leave a barcode open for the next pass, up to ``max_attempts``
    of them.  A pass starts ``base_delay`` seconds times its number after the one before has ended.
    ``calls_per_second`` is the budget of the whole job, divided evenly over ``tasks`` concurrent tasks.  The
    fetcher must be idempotent: a task that is retried after an executor loss asks again.
    """

    def __init__(self, fetch_once: Callable[[str], tuple[int | None, str | None]],
                 tasks: int = 2, calls_per_second: float | None = 1.0,
                 max_attempts: int = MAX_ATTEMPTS, base_delay: float = 2.0):
        self.fetch_once = fetch_once
        self.tasks = tasks
        self.interval = tasks / calls_per_second if calls_per_second else 0.0
        self.max_attempts = max_attempts
        self.base_delay = base_delay
        # About five minutes of answers are stored at once.
        self.answers_per_write = max(1, round(300 * calls_per_second)) if calls_per_second else None

    def attempts(self, barcodes: DataFrame) -> DataFrame:
        fetch_once, interval = self.fetch_once, self.interval
        max_attempts, base_delay = self.max_attempts, self.base_delay

        def ask(barcode: str, attempt: int) -> tuple:
            started = time.monotonic()
            try:
                status, body = fetch_once(barcode)
            except Exception as problem:
                status, body = None, repr(problem)
            time.sleep(max(0.0, started + interval - time.monotonic()))
            return barcode, attempt, status, body

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                open_barcodes = batch["barcode"].tolist()
                for attempt in range(1, max_attempts + 1):
                    answers = pd.DataFrame([ask(barcode, attempt) for barcode in open_barcodes],
                                           columns=["barcode", "attempt", "status", "body"]).astype(
                        {"attempt": "int32", "status": "Int32"})
                    yield answers
                    again = answers["status"].isna() | answers["status"].between(500, 599)
                    open_barcodes = answers.loc[again.fillna(True).astype(bool), "barcode"].tolist()
                    if not open_barcodes:
                        break
                    if attempt < max_attempts:
                        time.sleep(base_delay * attempt)

        return barcodes.select("barcode").repartition(self.tasks).mapInPandas(run, ATTEMPT_SCHEMA)


def http_fetcher(url_template: str, timeout: float = 10.0) -> Callable[[str], tuple[int | None, str | None]]:
    """A fetcher for an HTTP GET endpoint; ``url_template`` holds ``{barcode}``."""
    def fetch(barcode: str) -> tuple[int | None, str | None]:
        import urllib.error
        import urllib.parse
        import urllib.request
        url = url_template.format(barcode=urllib.parse.quote(barcode, safe=""))
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
    return fetch


def answer_barcodes(service, barcodes: DataFrame) -> DataFrame:
    """Cache entries for the barcodes: asks the service for each non-empty one."""
    asked = barcodes.filter(F.col("barcode") != "")
    outcomes = lookup_outcomes(service.attempts(asked))
    return answer_from_outcomes(barcodes.select("barcode"), outcomes)
