"""Learned and unsupervised scores over billing data, trained with Spark MLlib.

Features are built with DataFrame aggregations (pre-aggregated per charge, like
the revenue jobs) and models train distributed; nothing is collected to the
driver except the fitted coefficients and cluster centres, whose size is fixed
by the feature count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysplit.config import RunConfig
from paysplit.functions.money import fx_rate
from paysplit.functions.text import moment
from paysplit.operators.deductions import order_item_classes
from paysplit.operators.payments import currency_code, live_payments
from paysplit.operators.skew import salted_join

SEED = 7
ORDINARY_SHARE = 0.01  # of all payments, for a cluster that others are measured against
CLUSTERED_ROWS = 250_000  # at most about this many vectors in one task of k-means, which keeps them unpacked


def _probability(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


# --- refund propensity ----------------------------------------------------------------------

def order_refund_features(payments: DataFrame, charges: DataFrame, sales_orders: DataFrame,
                          order_items: DataFrame, cfg: RunConfig, known_at: dt.datetime) -> DataFrame:
    """Per order paid before ``known_at``: what its payments showed by then, and whether it was refunded later."""
    amount, known = F.col("amount"), F.col("created_at") < moment(known_at)
    once = (live_payments(payments).filter(F.col("charge_id").isNotNull())
            .groupBy("charge_id", "apply_id")
            .agg(F.first("amount").alias("amount"), F.first("created_at").alias("created_at")))
    per_charge = once.groupBy("charge_id").agg(
        F.sum(F.when(known & (amount > 0), amount)).alias("paid"),
        F.count_if(known & (amount > 0)).alias("n_paid"),
        F.count_if(known & (amount < 0)).alias("n_refunds"),
        F.count_if(~known & (amount < 0)).alias("n_later_refunds"),
        F.min(F.when(amount > 0, F.col("created_at"))).alias("first_paid"))
    ch = charges.filter(F.col("order_id").isNotNull()).select(
        "charge_id", "order_id", fx_rate(currency_code(F.col("currency")), cfg.fx_rates).alias("rate"))
    per_order = per_charge.join(ch, "charge_id").groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("paid") * F.col("rate"), F.lit(0))).cast("double").alias("paid_usd"),
        *[F.sum(c).alias(c) for c in ("n_paid", "n_refunds", "n_later_refunds")],
        F.min("first_paid").alias("first_paid"))
    classes = order_item_classes(order_items, cfg)
    items = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    df = (sales_orders.select("order_id", "created_date", "charge_method")
          .join(per_order.filter(F.col("n_paid") > 0), "order_id")
          .join(classes, "order_id", "left").join(items, "order_id", "left"))

    def days(start, end):
        return F.coalesce(F.timestamp_diff("SECOND", start, end) / F.lit(86400.0), F.lit(0.0))

    return df.select(
        "order_id", "created_date", F.coalesce(F.col("charge_method"), F.lit("unknown")).alias("method"),
        F.log1p(F.greatest(F.col("paid_usd"), F.lit(0.0))).alias("log_paid"),
        F.col("n_paid").cast("double").alias("n_paid"), F.col("n_refunds").cast("double").alias("n_refunds"),
        days(F.col("created_date"), F.col("first_paid")).alias("lag_days"),
        # Most refunds come soon after the order.
        F.exp(-F.greatest(days(F.col("created_date"), moment(known_at)), F.lit(0.0)) / 30).alias("recency"),
        *[F.coalesce(F.col(c), F.lit(False)).cast("double").alias(c)
          for c in ("has_30001", "has_30003", "has_other_special")],
        F.coalesce(F.col("total_markup"), F.lit(0)).cast("double").alias("markup"),
        F.coalesce(F.col("items"), F.lit(0)).cast("double").alias("items"),
        (F.col("n_later_refunds") > 0).cast("double").alias("label"))


_REFUND_INPUTS = ["log_paid", "n_paid", "n_refunds", "lag_days", "recency", "has_30001", "has_30003", "has_other_special",
                  "markup", "items"]


def _classifier(categorical: str, numeric: list[str]) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol=categorical, outputCol=f"{categorical}_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{categorical}_ix"], outputCols=[f"{categorical}_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{categorical}_vec", *numeric], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def refund_propensity_model(past: DataFrame, current: DataFrame) -> DataFrame:
    """Scores every paid order's chance of a later refund.

    Both frames are ``order_refund_features``: the model learns from the earlier moment, whose later refunds are
    known, and scores the orders as they stood at the other one.  ``in_training`` marks orders that were paid by
    the earlier moment; ``refunded`` says what has happened since.
    """
    model = _classifier("method", _REFUND_INPUTS).fit(past)
    scored = model.transform(current).join(past.select("order_id", F.lit(True).alias("learned")), "order_id", "left")
    return scored.select("order_id", "created_date", "method", _probability().alias("refund_score"),
                         (F.col("label") > 0).alias("refunded"),
                         F.coalesce("learned", F.lit(False)).alias("in_training"))


# --- revenue forecast -----------------------------------------------------------------------

def monthly_rep_revenue(direct_by_month: DataFrame) -> DataFrame:
    """(sales_user_id, month, revenue) for every month from a rep's first to the last month of the data."""
    per = direct_by_month.groupBy("sales_user_id", "month").agg(F.sum("net").alias("revenue"))
    last = per.agg(F.max("month")).first()[0]
    span = per.groupBy("sales_user_id").agg(F.min("month").alias("first"), F.lit(last).cast("date").alias("last"))
    grid = span.select("sales_user_id", F.explode(
        F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (grid.join(per, ["sales_user_id", "month"], "left")
            .select("sales_user_id", "month", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")))


def _with_lags(monthly: DataFrame, lags: int = 3) -> DataFrame:
    w = Window.partitionBy("sales_user_id").orderBy("month")
    df = monthly
    for i in range(1, lags + 1):
        df = df.withColumn(f"lag{i}", F.lag("revenue", i).over(w))
    return df


def rep_revenue_forecast(monthly: DataFrame) -> DataFrame:
    """Next-month revenue per rep from the last three months, by a linear model over all reps' history."""
    lagged = _with_lags(monthly)
    train = lagged.dropna(subset=["lag1", "lag2", "lag3"])
    assembler = VectorAssembler(inputCols=["lag1", "lag2", "lag3"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.1).fit(
        assembler.transform(train))
    w = Window.partitionBy("sales_user_id").orderBy("month")
    latest = (monthly.withColumn("lag1", F.col("revenue"))
              .withColumn("lag2", F.lag("revenue", 1).over(w))
              .withColumn("lag3", F.lag("revenue", 2).over(w))
              .withColumn("_last", F.max("month").over(Window.partitionBy("sales_user_id")))
              .filter(F.col("month") == F.col("_last"))
              .fillna(0.0, subset=["lag2", "lag3"]))
    scored = model.transform(assembler.transform(latest))
    return scored.select("sales_user_id", F.add_months("month", 1).alias("forecast_month"),
                         F.col("prediction").alias("forecast_revenue"),
                         F.col("revenue").alias("last_month_revenue"),
                         ((F.col("lag1") + F.col("lag2") + F.col("lag3")) / 3).alias("mean_last_3"))


# --- lookup failures ------------------------------------------------------------------------

def barcode_features(sales_orders: DataFrame, outcomes: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per partner barcode: its shape and orders, when it first came, and whether its lookup failed (NULL: unknown)."""
    orders = (sales_orders.filter((F.col("charge_method") == cfg.partner_method) & (F.col("barcode") != ""))
              .groupBy("barcode")
              .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
                   F.min("created_date").alias("first_created")))
    bc = F.col("barcode")
    shape = (F.when(bc.rlike(r"\s$"), "trailing_space").when(bc.rlike(r"^[A-Za-z0-9]+$"), "alnum").otherwise("other"))
    return orders.join(outcomes.select("barcode", "failed"), "barcode", "left").select(
        "barcode", "first_created", shape.alias("shape"), F.length(bc).cast("double").alias("length"),
        F.col("orders").cast("double").alias("orders"), F.col("customers").cast("double").alias("customers"),
        F.col("failed").cast("double").alias("label"))


def fit_lookup_failure(train: DataFrame):
    """The fitted lookup-failure classifier (a Spark ML pipeline model)."""
    return _classifier("shape", ["length", "orders", "customers"]).fit(train.where("label is not null"))


def score_lookup_failure(model, features: DataFrame) -> DataFrame:
    return model.transform(features).select("barcode", _probability().alias("failure_score"),
                                            (F.col("label") > 0).alias("failed"))


def lookup_failure_model(features: DataFrame, known_at: dt.datetime) -> DataFrame:
    """Chance that the lookup fails, for barcodes that first come at ``known_at`` or later.

    The model learns from those looked up before.  ``failed`` is what was recorded since, NULL without an answer.
    """
    new = F.col("first_created") >= moment(known_at)
    return score_lookup_failure(fit_lookup_failure(features.where(~new)), features.where(new))


# --- payment anomalies ----------------------------------------------------------------------

def payment_features(payments: DataFrame, charges: DataFrame, sales_orders: DataFrame,
                     cfg: RunConfig) -> DataFrame:
    """Per live payment (each apply_id once): amount, sign, lag after the order, currency, charge load."""
    pays = live_payments(payments).dropDuplicates(["apply_id"])
    per_charge = pays.groupBy("charge_id").agg(F.count(F.lit(1)).alias("charge_payments"))
    ch = (charges.select("charge_id", "order_id", currency_code(F.col("currency")).alias("currency"))
          .join(per_charge, "charge_id")
          .join(sales_orders.select("order_id", "created_date"), "order_id", "left"))
    df = salted_join(pays, ch, "charge_id", "apply_id")
    usd = (F.col("amount") * fx_rate(F.col("currency"), cfg.fx_rates)).cast("double")
    lag = F.timestamp_diff("SECOND", F.col("created_date"), F.col("created_at")) / F.lit(86400.0)
    return df.select(
        "apply_id", "charge_id", usd.alias("amount_usd"),
        F.coalesce(F.col("currency"), F.lit("none")).alias("currency"),
        F.log1p(F.abs(F.coalesce(usd, F.col("amount").cast("double")))).alias("log_amount"),
        F.signum(F.col("amount")).cast("double").alias("sign"),
        F.coalesce(lag, F.lit(0.0)).alias("lag_days"),
        F.log1p(F.coalesce(F.col("charge_payments"), F.lit(0)).cast("double")).alias("log_charge_load"))


def _dealt(features: DataFrame) -> DataFrame:
    """The payments in parts of about ``CLUSTERED_ROWS``: files are split by packed size, which says little of the vectors'."""
    rows = features.count()
    if rows <= CLUSTERED_ROWS:
        return features
    return features.repartition(max(-(-rows // CLUSTERED_ROWS), features.sparkSession.sparkContext.defaultParallelism), "apply_id")


def payment_anomaly_scores(features: DataFrame, clusters: int = 8) -> DataFrame:
    """Distance of each payment to the nearest centre of an ordinary cluster, relative to that cluster's median distance.

    Payments far from all others can form a cluster of their own, so small clusters don't count as ordinary.
    """
    prep = Pipeline(stages=[
        StringIndexer(inputCol="currency", outputCol="currency_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["currency_ix"], outputCols=["currency_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["currency_vec", "log_amount", "sign", "lag_days", "log_charge_load"],
                        outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
    ]).fit(features)
    model = KMeans(featuresCol="features", k=clusters, seed=SEED).fit(prep.transform(_dealt(features)).select("features"))
    sizes = model.summary.clusterSizes
    scored = prep.transform(features).withColumn("_x", vector_to_array("features"))

    def distance(centre) -> F.Column:
        at = F.array(*[F.lit(float(x)) for x in centre])
        return F.sqrt(F.aggregate(F.zip_with("_x", at, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v))

    nearest = F.array_min(F.array(*[
        F.struct(distance(centre).alias("distance"), F.lit(i).alias("cluster"))
        for i, centre in enumerate(model.clusterCenters()) if sizes[i] >= ORDINARY_SHARE * sum(sizes)]))
    scored = scored.withColumn("_near", nearest).select("*", "_near.distance", "_near.cluster")
    typical = scored.groupBy("cluster").agg(F.percentile_approx("distance", 0.5, 1000).alias("_median"))
    # One row for each cluster: a join by cluster would bring all payments of one to a single task.
    return (scored.join(F.broadcast(typical), "cluster")
            .select("apply_id", "charge_id", "amount_usd", "lag_days", "cluster", "distance",
                    (F.col("distance") / F.greatest(F.col("_median"), F.lit(1e-9))).alias("anomaly_score")))
