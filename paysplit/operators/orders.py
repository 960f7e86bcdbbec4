"""Orders of the two channels, their owners, customers, roles and test customers.

Ownership rows are keyed by text.  The direct channel matches the key to the
order id written in plain digits; the partner channel reads the number a
space-trimmed key starts with (so ``'123-R'`` belongs to order 123).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysplit.config import Period, RunConfig
from paysplit.functions.text import customer_name, digits_id, leading_number, period_filter

ORDER_COLUMNS = ["order_id", "sample_id", "customer_id", "patient_id", "created_date"]


def sandbox_ids(sandbox_customers: DataFrame) -> DataFrame:
    """Distinct numeric customer ids of the test-customer list; junk is dropped."""
    return (sandbox_customers.select(digits_id(F.col("customer_id")).alias("customer_id"))
            .filter(F.col("customer_id").isNotNull()).distinct())


def sales_staff(staff: DataFrame, cfg: RunConfig) -> DataFrame:
    """Staff with role exactly ``sales`` and a role id: user_id, role_id, name."""
    return (staff.filter((F.col("role") == cfg.sales_role) & F.col("role_id").isNotNull())
            .select("user_id", "role_id", "name"))


def _customer_names(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", customer_name(F.col("first_name"), F.col("last_name")).alias("customer_name"))


def direct_candidates(sales_orders: DataFrame, cfg: RunConfig) -> DataFrame:
    """Orders of the direct channel: a method other than the partner one, and a kept sample."""
    method = F.col("charge_method")
    df = sales_orders.filter(method.isNotNull() & (method != cfg.partner_method)
                             & F.col("sample_id").isNotNull())
    if cfg.excluded_direct_samples:
        df = df.filter(~F.col("sample_id").isin(*cfg.excluded_direct_samples))
    return df


def partner_candidates(sales_orders: DataFrame, cfg: RunConfig, period: Period | None) -> DataFrame:
    """Partner orders created in the period; redraws (note exactly the marker) excluded."""
    df = sales_orders.filter((F.col("charge_method") == cfg.partner_method)
                             & (F.coalesce(F.col("note"), F.lit("")) != cfg.redraw_note)
                             & F.col("sample_id").isNotNull())
    if period is not None:
        df = df.filter(period_filter(F.col("created_date"), period))
    if cfg.excluded_partner_samples:
        df = df.filter(~F.col("sample_id").isin(*cfg.excluded_partner_samples))
    return df


def direct_orders(sales_orders: DataFrame, customers: DataFrame, order_owner: DataFrame,
                  revenue: DataFrame, cfg: RunConfig, keys: tuple[str, ...] = ()) -> DataFrame:
    """Direct orders with revenue in the period, one row per ownership row with a user.

    ``revenue`` is any frame keyed by order_id (the period's order revenue), or
    by (``keys``, order_id) when several periods are computed at once.
    """
    candidates = direct_candidates(sales_orders, cfg)
    if keys:
        paid = candidates.join(revenue.select(*keys, "order_id"), "order_id")
    else:
        paid = candidates.join(revenue.select("order_id"), "order_id", "left_semi")
    # Only keys written in plain digits can equal an order id; junk keys (often
    # repeated, such as '' or 'TEST') are dropped before the shuffle.
    owners = (order_owner.filter(F.col("sales_user_id").isNotNull()
                                 & F.col("billing_order_id").rlike(r"^[0-9]+$"))
              .select(F.col("billing_order_id").alias("_owner_key"), "sales_user_id"))
    owned = paid.join(owners, F.col("order_id").cast("string") == F.col("_owner_key"))
    named = owned.join(_customer_names(customers), "customer_id", "left")
    return named.select(
        *keys, *ORDER_COLUMNS,
        F.coalesce(F.col("customer_name"), F.lit(cfg.direct_customer_default)).alias("customer_name"),
        "sales_user_id",
    )


def partner_owner_rows(order_owner: DataFrame) -> DataFrame:
    """Ownership rows keyed by the number their trimmed key starts with."""
    return (order_owner.select(leading_number(F.col("billing_order_id")).alias("_owner_order"),
                               "sales_user_id")
            .filter(F.col("_owner_order").isNotNull()))


def partner_orders(sales_orders: DataFrame, customers: DataFrame, order_owner: DataFrame,
                   staff: DataFrame, cfg: RunConfig, period: Period | None = ...) -> DataFrame:
    """Partner orders created in the period, one row per matching ownership row.

    An order without a matching row keeps one row with a NULL user.
    """
    window = cfg.period if period is ... else period
    orders = partner_candidates(sales_orders, cfg, window)
    owned = orders.join(partner_owner_rows(order_owner),
                        F.col("order_id") == F.col("_owner_order"), "left")
    roles = sales_staff(staff, cfg).select(F.col("user_id").alias("_role_user"),
                                           F.col("role_id").alias("sales_role_id"))
    with_role = owned.join(roles, F.col("sales_user_id") == F.col("_role_user"), "left")
    named = with_role.join(_customer_names(customers), "customer_id", "left")
    return named.select(*ORDER_COLUMNS, "barcode", "customer_name", "sales_user_id", "sales_role_id")


def attach_role(df: DataFrame, staff: DataFrame, cfg: RunConfig) -> DataFrame:
    """Adds sales_role_id: the role id of the owner's sales staff row, else NULL."""
    roles = sales_staff(staff, cfg).select(F.col("user_id").alias("_role_user"),
                                           F.col("role_id").alias("sales_role_id"))
    return (df.join(roles, F.col("sales_user_id") == F.col("_role_user"), "left")
            .drop("_role_user"))


def flag_sandbox(df: DataFrame, sandbox: DataFrame) -> DataFrame:
    """Adds is_sandbox; a NULL customer is never a test customer."""
    ids = sandbox.select(F.col("customer_id").alias("_sandbox_id"), F.lit(True).alias("_is_sandbox"))
    return (df.join(ids, F.col("customer_id") == F.col("_sandbox_id"), "left")
            .withColumn("is_sandbox", F.coalesce(F.col("_is_sandbox"), F.lit(False)))
            .drop("_sandbox_id", "_is_sandbox"))


def channel_roster(users: DataFrame, staff: DataFrame, cfg: RunConfig, channel: str,
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """Sales staff (with a role id) among ``users`` (column sales_user_id), tagged with the channel.

    With ``keys`` (such as a month), the roster is built per key value.
    """
    staff_rows = sales_staff(staff, cfg).select(
        F.col("user_id").alias("new_sales_id"), F.col("role_id").alias("sales_id"),
        F.col("name").alias("sales_name"))
    if keys:
        listed = staff_rows.join(users.select(*keys, "sales_user_id").distinct(),
                                 F.col("new_sales_id") == F.col("sales_user_id"))
    else:
        listed = staff_rows.join(users.select("sales_user_id"),
                                 F.col("new_sales_id") == F.col("sales_user_id"), "left_semi")
    return listed.select(*keys, F.lit(channel).alias("channel"), "new_sales_id", "sales_id", "sales_name")


def commission_rosters(direct: DataFrame, partner: DataFrame, staff: DataFrame,
                       cfg: RunConfig) -> DataFrame:
    """Sales staff owning orders per channel; the partner roster also lists direct owners."""
    users_direct = direct.select("sales_user_id").distinct()
    users_partner = partner.select("sales_user_id").unionByName(users_direct).distinct()
    return (channel_roster(users_direct, staff, cfg, "direct")
            .unionByName(channel_roster(users_partner, staff, cfg, "partner")))


def first_order_per_sample(direct: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per sample, the direct_orders row with the smallest (order_id, sales_user_id).

    A grouped minimum over a struct is combined map-side, so a sample with many
    redraws never gathers its rows in one task.  ``orders_in_sample`` counts the
    distinct competing orders.
    """
    cols = [c for c in direct.columns if c not in ("order_id", "sales_user_id", "sample_id", *keys)]
    per_order = direct.groupBy(*keys, "sample_id", "order_id").agg(
        F.min(F.struct("order_id", "sales_user_id", *cols)).alias("_best"))
    chosen = per_order.groupBy(*keys, "sample_id").agg(
        F.min("_best").alias("_best"), F.count(F.lit(1)).alias("orders_in_sample"))
    return chosen.select(*keys, "sample_id", "_best.*", "orders_in_sample")
