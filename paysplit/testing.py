"""Helpers to compare a job's DataFrame with reference SQL run by DuckDB on the same extracts."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import DataFrame

from paysplit.sources.tables import TABLE_NAMES, table_path


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (x is None, "float", round(x, 4)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def compare(df: DataFrame, root: str, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the job's rows and the reference SQL's rows (empty when equal)."""
    cols, expected = duckdb_rows(root, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: job {df.columns} vs sql {cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(got) != len(want):
        problems.append(f"row count: job {len(got)} vs sql {len(want)}")
    gset = list(got)
    for w in want:
        match = next((i for i, g in enumerate(gset) if all(_close(a, b) for a, b in zip(g, w))), None)
        if match is None:
            problems.append(f"missing from job: {w}")
            if len(problems) >= max_report:
                break
        else:
            gset.pop(match)
    for g in gset[:max_report]:
        problems.append(f"extra in job: {g}")
    return problems
