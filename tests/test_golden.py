"""A hand-worked example of both channels, covering the rules that are easy to get wrong.

All rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from paysplit.config import RunConfig
from paysplit.plans.direct import DirectChannel
from paysplit.plans.partner import PartnerChannel
from paysplit.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2026, 2, 10, 9, 0)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture(scope="module")
def tables(spark):
    pays = [  # (apply_id, charge_id, amount, created_at, deleted_at)
        (1, 11, D("1000"), T0, None), (2, 11, D("-100"), T0, None),
        (3, 12, D("1000"), T0, None), (4, 13, D("601"), T0, None), (5, 14, D("400"), T0, None),
        (6, 15, D("300"), T0, None), (7, 16, D("500"), T0, None), (8, 17, D("250"), T0, None),
        (9, 18, D("-200"), T0, None), (10, 19, D("100"), T0, None), (11, 20, D("100"), T0, None),
        (1, 11, D("1000"), T0, None),  # a verbatim copy counts once
        (12, 11, D("999"), T0, T0),    # soft-deleted
    ]
    charges = [(11, 1, "USD"), (12, 2, "eur"), (13, 3, "usd"), (14, 4, "usd"), (15, 5, "usd"),
               (16, 6, "usd"), (17, 7, "usd"), (18, 8, "usd"), (19, 9, "usd"), (20, 10, "xxx")]
    orders = [(o, s, c, 100 + o, T0, "client_bill", None, None) for o, s, c in [
        (1, 11, 1), (2, 12, 2), (3, 13, 3), (4, 14, 4), (5, 11, 1), (6, 16, 9), (7, 17, 1), (8, 18, 2),
        (9, 19, 2), (10, 20, 2)]]
    orders += [(21, 31, 2, 121, T0, "partner", "B21", None), (22, 32, 3, 122, T0, "partner", "B22", None),
               (23, 33, 2, 123, T0, "partner", None, None), (24, 34, 5, 124, T0, "partner", "B24", None)]
    customers = [(1, "Ann", "A"), (2, "Bo", "B"), (3, "Cy", "C"), (4, "Di", "D"), (5, "Ed", None),
                 (9, "Test", "Account")]
    owners = [(str(o), u) for o, u in [(1, 101), (2, 102), (3, 103), (4, 103), (5, 101), (6, 101),
                                         (7, 101), (8, 102), (9, None), (10, 102), (21, 102), (22, 103),
                                         (23, 102), (24, 103)]]
    staff = [(101, "Rep One", "sales", 20), (102, "Rep Two", "sales", 7), (103, "Rep Three", "sales", 21)]
    rules = [(1, 20, None, D("10"), 7), (2, 20, None, D("5"), 13), (3, 21, None, D("25"), 0),
             (4, 21, 3, D("50"), 7)]
    items = [(2, 30001, None), (3, 30003, None), (7, 30500, D("20")), (1, 1, D("50")), (8, 1, D("30"))]
    attrs = [(1, 2, "consultationFee", b"200")]
    concierge = [(1, 4, D("10")), (2, 4, D("40"))]
    sandbox = [("9",)]
    return Tables.of(
        spark, payments=frame(spark, "payments", pays), charges=frame(spark, "charges", charges),
        sales_orders=frame(spark, "sales_orders", orders), customers=frame(spark, "customers", customers),
        order_owner=frame(spark, "order_owner", owners), staff=frame(spark, "staff", staff),
        split_rules=frame(spark, "split_rules", rules), order_items=frame(spark, "order_items", items),
        order_attrs=frame(spark, "order_attrs", attrs), concierge_fees=frame(spark, "concierge_fees", concierge),
        sandbox_customers=frame(spark, "sandbox_customers", sandbox))


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_direct_orders_and_commissions(spark, tables):
    channel = DirectChannel(tables, RunConfig(), checkpoint=False)
    channel.validate()
    rows = by_key(channel.commissions, "order_id")
    assert set(rows) == {1, 2, 3, 4, 6, 7, 8, 10}      # 5 loses its sample to 1, 9 has no rep
    assert rows[1]["revenue_payment"] == pytest.approx(950) and rows[1]["revenue_refund"] == -100
    assert rows[1]["commission_paid_total"] == pytest.approx(5.10)
    assert rows[1]["senior_sales_id"] == 13            # the last recipient is paid
    assert rows[2]["revenue_payment"] == pytest.approx(-71)
    assert rows[2]["comment"] == "$1051.00 Nutrition; $200.00 Consultation Fee"
    assert rows[3]["commission_paid_total"] == pytest.approx(10.0) and rows[3]["senior_sales_id"] == 7
    assert rows[4]["revenue_payment"] == pytest.approx(360)  # newest concierge row only
    assert rows[4]["senior_sales_id"] is None and rows[4]["commission_final"] == pytest.approx(10.8)
    assert rows[6]["is_sandbox"] and rows[6]["commission_final"] == 0 and rows[6]["senior_sales_id"] == 0
    assert rows[7]["revenue_payment"] == 0 and rows[7]["comment"] == "$20.00 Markup"
    assert rows[8]["revenue_refund"] == -200 and rows[8]["comment"] == "$30.00 Markup"
    assert rows[10]["revenue_payment"] == 0            # unknown currency


def test_direct_summary(spark, tables):
    channel = DirectChannel(tables, RunConfig(), checkpoint=False)
    rows = by_key(channel.summary(), "new_sales_id")
    assert rows[101] == {"new_sales_id": 101, "sales_id": 20, "senior_sales_id": 7, "sales_name": "Rep One",
                         "revenue": 850.0, "commission_from_self": 34.0, "commission_from_others": 0.0,
                         "commission_to_others": -5.1, "commission_final": 28.9}
    assert (rows[102]["revenue"], rows[102]["commission_from_others"], rows[102]["commission_final"]) == \
        (-271.0, 10.0, -0.84)
    assert (rows[103]["revenue"], rows[103]["commission_to_others"], rows[103]["commission_final"]) == \
        (860.0, -13.6, 20.8)


def test_partner_channel(spark, tables):
    cache = spark.createDataFrame([("B21", 500.0, False), ("B22", None, True), ("B24", 200.0, False)],
                                  "barcode string, profit double, failed boolean")
    partner = PartnerChannel(tables, RunConfig(), cache, checkpoint=False)
    partner.validate()
    details = by_key(partner.details(), "sample_id")
    assert details[31]["revenue_payment"] == 500 and details[31]["commission_final"] == pytest.approx(20)
    assert details[32]["api_failed"] and details[32]["revenue_payment"] is None
    assert details[33]["revenue_payment"] == 0 and not details[33]["api_failed"]
    assert 34 not in details                            # customer without a name
    direct = DirectChannel(tables, RunConfig(), checkpoint=False)
    summary = by_key(partner.summary(direct.orders), "new_sales_id")
    assert summary[101]["revenue"] == 0 and summary[101]["commission_final"] == 0
    assert summary[102]["revenue"] == 500 and summary[102]["commission_final"] == 20
    assert summary[103]["revenue"] == 200 and summary[103]["commission_to_others"] == -2
    assert summary[103]["commission_final"] == 6
