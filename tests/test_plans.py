"""Plan shape: no row-at-a-time Python, no cartesian products, pushed-down period filters."""

import contextlib
import io

import pytest

from paysplit import jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "direct_order_commissions", "direct_commission_summary", "partner_order_commissions",
    "order_revenue", "payments_usd", "rep_commission_by_month", "payment_lag_by_method",
])
def test_no_python_or_cartesian(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_period_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.order_revenue(spark, sf001))
    pushed = text[text.find("PushedFilters: ["):]
    pushed = pushed[:pushed.find("]")]
    for part in ("IsNull(deleted_at)", "GreaterThanOrEqual(created_at", "LessThan(created_at"):
        assert part in pushed


def test_revenue_is_aggregated_before_the_charge_join(spark, sf001):
    text = plan(jobs.order_revenue(spark, sf001))
    tree = text[:text.find("(1) Scan")]
    join_line = next(line for line in tree.splitlines() if "Join Inner" in line)
    below_join = tree[tree.find(join_line):]
    assert "HashAggregate" in below_join.split("Exchange", 1)[0] or "HashAggregate" in below_join
