"""Order revenue against a brute-force computation on generated payments, and laws it must keep."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paysplit.config import DEFAULT_FX_RATES, RunConfig
from paysplit.operators.payments import order_revenue_exact
from paysplit.sources.tables import SCHEMAS

CURRENCIES = ["USD", "eur", " usd", "CAD", None, "Jpy"]
DAYS = [dt.datetime(2026, 1, 31, 23), dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 15), dt.datetime(2026, 3, 1)]

payment = st.tuples(
    st.integers(1, 30),                                     # apply_id (repeats become copies)
    st.one_of(st.none(), st.integers(1, 8)),                 # charge_id
    st.decimals(min_value=-500, max_value=500, places=2, allow_nan=False, allow_infinity=False),
    st.sampled_from(DAYS),
    st.booleans(),                                           # soft-deleted
)


def brute_force(payments, charges):
    cfg = RunConfig()
    seen = {}
    for apply_id, charge_id, amount, created, deleted in payments:
        seen.setdefault(apply_id, (charge_id, amount, created, deleted))
    out = {}
    for charge_id, amount, created, deleted in seen.values():
        if deleted or not (cfg.period.start <= created < cfg.period.end) or charge_id not in charges:
            continue
        order_id, currency = charges[charge_id]
        if order_id is None:
            continue
        rate = DEFAULT_FX_RATES.get(currency.lower()) if currency is not None else None
        pay, ref = out.get(order_id, (Decimal(0), Decimal(0)))
        if rate is not None:
            usd = amount * rate
            pay, ref = (pay + usd, ref) if usd >= 0 else (pay, ref + usd)
        out[order_id] = (pay, ref)
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(payment, min_size=1, max_size=40),
       currencies=st.lists(st.sampled_from(CURRENCIES), min_size=8, max_size=8),
       orders=st.lists(st.one_of(st.none(), st.integers(100, 103)), min_size=8, max_size=8))
def test_order_revenue_matches_brute_force(spark, rows, currencies, orders):
    # Made-up payments; copies of an apply_id carry the first row's values, as in the extracts.
    first = {}
    rows = [(a, *first.setdefault(a, (c, m, d, x))) for a, c, m, d, x in rows]
    charges = {i + 1: (orders[i], currencies[i]) for i in range(7)}      # charge 8 is unknown
    pay_rows = [(a, c, m, d, d if x else None) for a, c, m, d, x in rows]
    payments = spark.createDataFrame(pay_rows, SCHEMAS["payments"])
    charge_df = spark.createDataFrame([(k, o, cur) for k, (o, cur) in charges.items()], SCHEMAS["charges"])
    want = brute_force(rows, charges)
    for frame in (payments, payments.repartition(5)):
        got = {r["order_id"]: (r["revenue_payment"], r["revenue_refund"])
               for r in order_revenue_exact(frame, charge_df, RunConfig()).collect()}
        assert got == want
        for pay, ref in got.values():
            assert pay >= 0 >= ref
