"""Profit read from response bodies of every shape the lookup service returns."""

import pytest

from paysplit.functions.profit import parse_profit

# Bodies made up for the test, one per shape the service is known to return.
CASES = [
    ("12.5", 12.5, "number"),
    ('{"profit": 1, "data": "2"}', 2.0, "data"),
    ('{"data": null, "result": 3}', 3.0, "result"),
    ('{"77": 4}', 4.0, "single"),
    ('{"code": 500, "msg": "x"}', 500.0, "one_numeric"),
    ('{"data": "x", "profit": 5}', None, "failure"),
    ('{"a": 1, "b": 2}', None, "failure"),
    ("{}", None, "failure"),
    ("[1]", None, "failure"),
    ('"6"', None, "failure"),
    ("null", None, "failure"),
    ("not json", None, "failure"),
    (None, None, "failure"),
    ('{"labProfit": " 7.25 "}', 7.25, "labProfit"),
    ('{"flag": true}', 1.0, "single"),
    ('{"orderNo": "X1", "amount": 3.5}', 3.5, "one_numeric"),
    ('{"data": {"x": 1}}', None, "failure"),
    ("1e3", 1000.0, "number"),
]


def test_parse_profit_shapes(spark):
    df = spark.createDataFrame([(b,) for b, _, _ in CASES], "body string")
    got = [(r["p"]["profit"], r["p"]["branch"]) for r in df.select(parse_profit(df.body).alias("p")).collect()]
    for (body, profit, branch), (g_profit, g_branch) in zip(CASES, got):
        assert g_branch == branch, body
        assert g_profit == (pytest.approx(profit) if profit is not None else None), body


import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

PREFERRED = ("data", "profit", "labProfit", "result")
NUMBER_TEXT = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")


def reads_as_number(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER_TEXT.match(v):
        return float(v.strip())
    return None


def brute_force(body):
    """The parsing rules written directly in Python."""
    try:
        doc = json.loads(body)
    except (TypeError, ValueError):
        return None, "failure"
    if isinstance(doc, (int, float)) and not isinstance(doc, bool):
        return float(doc), "number"
    if not isinstance(doc, dict):
        return None, "failure"
    for key in PREFERRED:
        if doc.get(key) is not None:
            value = reads_as_number(doc[key])
            return (value, key) if value is not None else (None, "failure")
    if len(doc) == 1:
        value = reads_as_number(next(iter(doc.values())))
        return (value, "single") if value is not None else (None, "failure")
    numbers = [n for n in (reads_as_number(v) for v in doc.values()) if n is not None]
    return (numbers[0], "one_numeric") if len(numbers) == 1 else (None, "failure")


leaf = st.one_of(st.none(), st.booleans(), st.integers(-10_000, 10_000),
                 st.floats(-1e6, 1e6, allow_nan=False).map(lambda x: round(x, 2)),
                 st.sampled_from(["n/a", " 12.5 ", "7", "x1", "", "-3.", ".5"]))
value = st.one_of(leaf, st.lists(leaf, max_size=2), st.dictionaries(st.sampled_from(["a", "b"]), leaf, max_size=2))
keys = st.sampled_from(list(PREFERRED) + ["code", "msg", "amount", "00042", "orderNo"])
bodies = st.one_of(
    st.dictionaries(keys, value, max_size=4).map(json.dumps),
    leaf.map(json.dumps),
    st.sampled_from(["not json", "<html></html>", "{", ""]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(bodies, min_size=20, max_size=60))
def test_parse_profit_matches_rules_written_in_python(spark, batch):
    # Bodies are generated for the test, not recorded responses.
    df = spark.createDataFrame([(b,) for b in batch], "body string")
    got = [(r["p"]["profit"], r["p"]["branch"]) for r in df.select(parse_profit(df.body).alias("p")).collect()]
    for body, (g_profit, g_branch) in zip(batch, got):
        w_profit, w_branch = brute_force(body)
        assert g_branch == w_branch, body
        assert (g_profit is None and w_profit is None) or g_profit == pytest.approx(w_profit), body
