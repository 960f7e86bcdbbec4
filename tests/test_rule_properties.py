"""Lookup retry outcomes and commission splits against direct Python statements of their rules."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paysplit.config import RunConfig
from paysplit.operators.lookup import lookup_outcomes
from paysplit.operators.splits import compile_rules_exact, split_commission
from paysplit.sources.tables import SCHEMAS

STATUSES = [200, 200, 404, 429, 500, 503, None]
BODIES = ['{"profit": 10}', "12.5", "not json", '{"a": 1, "b": 2}']


def outcome(attempts):
    """First deciding attempt in attempt order; 5xx and network errors decide only at attempt 5."""
    import json
    for attempt, status, body in sorted(set(attempts), key=lambda a: a[0]):
        if status is not None and 200 <= status <= 299:
            try:
                doc = json.loads(body)
            except ValueError:
                doc = None
            profit = float(doc) if isinstance(doc, (int, float)) and not isinstance(doc, bool) else (
                float(doc["profit"]) if isinstance(doc, dict) and "profit" in doc else None)
            return profit, profit is None, attempt
        if status is None or 500 <= status <= 599:
            if attempt >= 5:
                return None, True, attempt
            continue
        return None, True, attempt
    return None, True, max(a[0] for a in attempts)


record = st.tuples(st.integers(1, 5), st.sampled_from(STATUSES), st.sampled_from(BODIES))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(per_barcode=st.lists(st.lists(record, min_size=1, max_size=6), min_size=1, max_size=12))
def test_lookup_outcomes_follow_retry_rules(spark, per_barcode):
    # Made-up attempt records; one attempt number holds one answer, repeated rows are copies.
    rows, want = [], {}
    for i, attempts in enumerate(per_barcode):
        by_attempt = {}
        for a, s, b in attempts:
            by_attempt.setdefault(a, (s, b))
        cleaned = [(a, *by_attempt[a]) for a, _, _ in attempts]
        want[f"B{i}"] = outcome(cleaned)
        rows += [(f"B{i}", a, s, b, None) for a, s, b in cleaned]
    df = spark.createDataFrame(rows, SCHEMAS["profit_responses"])
    got = {r["barcode"]: (r["profit"], r["failed"], r["attempts"]) for r in lookup_outcomes(df).collect()}
    assert got == want


def split(base, rules):
    """Shares of one order: total given away, part paid to others, the recipient paid (the last)."""
    total = sum((r for r, _ in rules), Decimal(0))
    to_others = sum((r for r, to in rules if to != 0), Decimal(0))
    recipients = [to for _, to in rules if to != 0]
    return base * total / 100, base * to_others / 100, (recipients[-1] if recipients else None)


rule = st.tuples(st.sampled_from([1, 2, 3]), st.one_of(st.none(), st.sampled_from([10, 11])),
                 st.sampled_from([Decimal("5"), Decimal("12.5"), Decimal("50"), Decimal("100")]),
                 st.sampled_from([0, 7, 13, 31]))
order = st.tuples(st.sampled_from([1, 2, 3, 4]), st.sampled_from([10, 11, 12]),
                  st.decimals(min_value=-900, max_value=900, places=2, allow_nan=False, allow_infinity=False),
                  st.booleans())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rules=st.lists(rule, max_size=8), orders=st.lists(order, min_size=1, max_size=10))
def test_commission_split_follows_rules(spark, rules, orders):
    # Made-up rules in seq order (role, customer, percent, recipient) and orders (role, customer, net, sandbox).
    rule_rows = [(seq, role, cust, ratio, to) for seq, (role, cust, ratio, to) in enumerate(rules)]
    compiled = compile_rules_exact(spark.createDataFrame(rule_rows, SCHEMAS["split_rules"]))
    order_rows = [(i, role, cust, net, Decimal(0), sandbox) for i, (role, cust, net, sandbox) in enumerate(orders)]
    df = spark.createDataFrame(order_rows, "order_id long, sales_role_id long, customer_id long, "
                                           "revenue_payment decimal(24,6), revenue_refund decimal(24,6), "
                                           "is_sandbox boolean")
    got = {r["order_id"]: r for r in split_commission(df, compiled, RunConfig()).collect()}
    for i, (role, cust, net, sandbox) in enumerate(orders):
        specific = [(r, to) for _, rl, c, r, to in rule_rows if rl == role and c == cust]
        general = [(r, to) for _, rl, c, r, to in rule_rows if rl == role and c is None]
        base = net * Decimal("0.04")
        total, senior_part, senior = split(base, specific or general)
        row = got[i]
        if sandbox:
            assert (row["commission_from_revenue"], row["commission_paid_total"], row["senior_sales_id"]) == (0, 0, 0)
            continue
        assert row["commission_from_revenue"] == pytest.approx(base)
        assert row["commission_paid_total"] == pytest.approx(total)
        assert row["commission_paid_to_senior"] == pytest.approx(senior_part)
        assert row["senior_sales_id"] == senior
        assert row["commission_final"] == pytest.approx(base - total)
        assert row["rule_kind"] == ("specific" if specific else "general" if general else "none")
