"""Product rules, fee deductions and the deduction comment of direct orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysplit.config import RunConfig
from paysplit.functions.money import REVENUE, as_double, zero_if_null
from paysplit.functions.text import DECIMAL_TEXT, utf8

FEE = T.DecimalType(24, 6)
MARKUP = T.DecimalType(28, 2)


def class_column(item_type_id: int) -> str:
    return f"has_{item_type_id}"


def order_item_classes(order_items: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per order: which special product classes it holds, and its total markup."""
    item = F.col("item_type_id")
    rule_types = [r.item_type_id for r in cfg.product_rules]
    low, high = cfg.special_type_range
    flags = [F.bool_or(item == t).alias(class_column(t)) for t in rule_types]
    other = F.bool_or((item > low) & (item < high) & ~item.isin(*rule_types)).alias("has_other_special")
    return order_items.groupBy("order_id").agg(
        *flags, other,
        F.coalesce(F.sum("markup"), F.lit(0)).cast(MARKUP).alias("total_markup"))


def _fee_rows(order_attrs: DataFrame, cfg: RunConfig) -> DataFrame:
    return order_attrs.filter(F.col("attr_key") == cfg.consultation_key)


def _fee_number(value_text):
    trimmed = F.trim(value_text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast(FEE))


def consultation_fees_exact(order_attrs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per order: the fee of its newest consultation-fee row (decimal) and whether it is a number."""
    newest = _fee_rows(order_attrs, cfg).groupBy("order_id").agg(
        F.max_by("attr_value", "seq").alias("attr_value"))
    fee = _fee_number(utf8(F.col("attr_value")))
    return newest.select("order_id", fee.alias("consultation_fee"),
                         fee.isNotNull().alias("valid"))


def consultation_fees(order_attrs: DataFrame, cfg: RunConfig) -> DataFrame:
    df = consultation_fees_exact(order_attrs, cfg)
    return df.select("order_id", as_double(F.col("consultation_fee")).alias("consultation_fee"), "valid")


def fee_value_violations(order_attrs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Consultation-fee rows whose value is NULL, empty or not a decimal number."""
    text = utf8(F.col("attr_value"))
    return (_fee_rows(order_attrs, cfg)
            .select("seq", "order_id", text.alias("value_text"))
            .filter(_fee_number(F.col("value_text")).isNull()))


def concierge_fees_exact(concierge_fees: DataFrame) -> DataFrame:
    """Per order: the total of its newest concierge-fee row, 0 when that total is NULL."""
    return (concierge_fees.groupBy("order_id")
            .agg(F.max_by("total", "seq").alias("total"))
            .select("order_id", F.coalesce(F.col("total"), F.lit(0)).cast(FEE).alias("concierge_fee")))


def concierge_fee_by_order(concierge_fees: DataFrame) -> DataFrame:
    df = concierge_fees_exact(concierge_fees)
    return df.select("order_id", as_double(F.col("concierge_fee")).alias("concierge_fee"))


def _amount_text(x):
    """``$`` and the amount with two decimals, no thousands separator."""
    return F.concat(F.lit("$"), x.cast(T.DecimalType(30, 2)).cast("string"))


def apply_adjustments(orders: DataFrame, classes: DataFrame, consult: DataFrame,
                      concierge: DataFrame, cfg: RunConfig, keys: tuple[str, ...] = ()) -> DataFrame:
    """Applies the product rule, then the fee deductions, then builds the comment.

    ``orders`` holds one row per order with decimal revenue_payment and
    revenue_refund.  The product rule applies once, only when the net is
    positive; the fee condition is evaluated after it and reused for all fees,
    with no floor.  Amounts are listed in the comment whenever positive, even
    when they were not deducted.
    """
    df = (orders
          .join(classes, "order_id", "left")
          .join(consult.select("order_id", "consultation_fee"), "order_id", "left")
          .join(concierge, "order_id", "left"))
    pay, ref = F.col("revenue_payment").cast(REVENUE), F.col("revenue_refund").cast(REVENUE)
    flag = {r.item_type_id: F.coalesce(F.col(class_column(r.item_type_id)), F.lit(False))
            for r in cfg.product_rules}
    other = F.coalesce(F.col("has_other_special"), F.lit(False))

    positive = (pay + ref) > 0
    new_pay = None
    for rule in cfg.product_rules:
        cond = positive & flag[rule.item_type_id]
        value = pay - F.lit(rule.deduction)
        new_pay = F.when(cond, value) if new_pay is None else new_pay.when(cond, value)
    new_pay = (new_pay.when(positive & other, F.lit(0)) if new_pay is not None
               else F.when(positive & other, F.lit(0))).otherwise(pay).cast(REVENUE)
    new_ref = F.when(positive & other & _no_rule(flag), F.lit(0)).otherwise(ref).cast(REVENUE)

    special = None
    label = None
    for rule in cfg.product_rules:
        cond = flag[rule.item_type_id]
        special = (F.when(cond, F.lit(rule.deduction)) if special is None
                   else special.when(cond, F.lit(rule.deduction)))
        label = F.when(cond, F.lit(rule.label)) if label is None else label.when(cond, F.lit(rule.label))
    special = special.otherwise(F.lit(0)).cast(FEE)
    label = label.otherwise(F.lit(""))

    markup = zero_if_null(F.col("total_markup")).cast(FEE)
    consult_fee = zero_if_null(F.col("consultation_fee")).cast(FEE)
    concierge_fee = zero_if_null(F.col("concierge_fee")).cast(FEE)

    df = df.select(*keys, "order_id", new_pay.alias("p1"), new_ref.alias("revenue_refund"),
                   special.alias("special_deduction"), label.alias("special_label"),
                   markup.alias("total_markup"), consult_fee.alias("consultation_fee"),
                   concierge_fee.alias("concierge_fee"))
    deduct = (F.col("p1") + F.col("revenue_refund")) > 0
    fees = F.col("total_markup") + F.col("consultation_fee") + F.col("concierge_fee")
    comment = F.concat_ws(
        "; ",
        F.when(F.col("special_deduction") > 0,
               F.concat(_amount_text(F.col("special_deduction")), F.lit(" "), F.col("special_label"))),
        F.when(F.col("total_markup") > 0, F.concat(_amount_text(F.col("total_markup")), F.lit(" Markup"))),
        F.when(F.col("consultation_fee") > 0,
               F.concat(_amount_text(F.col("consultation_fee")), F.lit(" Consultation Fee"))),
        F.when(F.col("concierge_fee") > 0,
               F.concat(_amount_text(F.col("concierge_fee")), F.lit(" Concierge Fee"))),
    )
    return df.select(
        *keys, "order_id",
        F.when(deduct, F.col("p1") - fees).otherwise(F.col("p1")).cast(REVENUE).alias("revenue_payment"),
        "revenue_refund", "special_deduction", "total_markup", "consultation_fee", "concierge_fee",
        comment.alias("comment"),
        F.when(deduct, fees).otherwise(0).cast(REVENUE).alias("fees_deducted"),
    )


def _no_rule(flag: dict) -> F.Column:
    cond = F.lit(True)
    for value in flag.values():
        cond = cond & ~value
    return cond


def adjustments_as_double(df: DataFrame) -> DataFrame:
    money = ["revenue_payment", "revenue_refund", "special_deduction", "total_markup",
             "consultation_fee", "concierge_fee", "fees_deducted"]
    return df.select(*[as_double(F.col(c)).alias(c) if c in money else F.col(c) for c in df.columns])
