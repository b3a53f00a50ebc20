"""Churn and refund risk models. To avoid leakage, neither trains on data after its cut-off date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    date_add,
    datediff,
    explode,
    floor,
    least,
    lit,
    lower,
    product,
    upper,
    when,
)

from marginloom.functions.columns import is_true
from marginloom.functions.dates import span, week_start
from marginloom.functions.money import safe_divide
from marginloom.models.regression import log_bucket, predict_probability
from marginloom.operators.relational import (
    join_lookup,
    disable_broadcast,
    join_large_tables,
    join_orders,
    deduplicate,
)

# Most refunds are paid within this many weeks of the order.
_REFUND_LAG_WEEKS = 5
_RECENT_DAYS = 90


def subscription_churn_model(
    subscriptions: DataFrame,
    customers: DataFrame,
    scoring_date: date,
    num_periods: int = 3,
    period_days: int = 30,
) -> DataFrame:
    """Predict the `probability` that a subscription active on `scoring_date` churns within `num_periods`.

    Uses a discrete-time hazard model with periods aligned to the scoring date. It trains on all
    periods completed by then, so even last month's campaigns are covered, and compounds the
    per-period hazard over the horizon. `churned` is the observed outcome.
    """
    period = col("step")
    cancellation_date = col("cancellation_date")
    first_period = ceil(datediff("start_date", lit(scoring_date)) / period_days).cast(
        "int"
    )
    period_start = date_add(lit(scoring_date), period * period_days)
    started_subscriptions = subscriptions.where(col("start_date") <= scoring_date)
    dataset = (
        join_lookup(
            started_subscriptions, disable_broadcast(customers), ["customer_id"], "left"
        )
        .withColumn("step", explode(span(first_period, lit(num_periods - 1))))
        .where(~is_true(cancellation_date <= least(period_start, lit(scoring_date))))
        .withColumn(
            "ended", is_true(cancellation_date <= date_add(period_start, period_days))
        )
    )
    features = {
        "age": log_bucket(datediff(period_start, "start_date") / period_days, 2),
        "start": week_start("start_date"),
        "coupon": upper("initial_coupon_code"),
        "billing": "billing_frequency_days",
        "product": "product_id",
        "type": "customer_type",
        "channel": lower("acquisition_channel"),
        "campaign": "acquisition_campaign_id",
    }
    return (
        predict_probability(
            dataset.where(period < 0), dataset.where(period >= 0), features, "ended"
        )
        .groupBy("subscription_id")
        .agg(
            bool_or("ended").alias("churned"),
            (1 - product(1 - col("probability"))).alias("probability"),
        )
    )


def refund_risk_model(
    items: DataFrame,
    orders: DataFrame,
    refunds: DataFrame,
    products: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Predict the refund `probability` of each item ordered on or after `cutoff_date`.

    Trains on refunds paid before the cut-off. Recent items are right-censored, so the number of weeks
    observed is a feature, and scored items are treated as fully observed. A separate product feature
    for the last 90 days captures emerging quality problems.
    """
    order_headers = orders.select(
        "order_id", "order_date", "is_subscription_order"
    ).distinct()
    first_refunds = refunds.groupBy("order_item_id").agg(
        F.min("refund_date").alias("refund_date")
    )
    dataset = join_large_tables(
        deduplicate(items, "order_item_id"), first_refunds, ["order_item_id"], "left"
    )
    dataset = join_lookup(
        join_orders(dataset, order_headers), products, ["product_id"], "left"
    )
    dataset = dataset.withColumn(
        "known_refund", is_true(col("refund_date") < cutoff_date)
    )

    is_train = col("order_date") < cutoff_date
    age_days = datediff(lit(cutoff_date), "order_date")
    features = {
        "category": "category",
        "product": "product_id",
        "recent_product": when(age_days <= _RECENT_DAYS, col("product_id")),
        "renewal": "is_subscription_order",
        "paid_share": F.round(
            safe_divide("net_revenue_before_refunds", "gross_revenue") * 4
        ),
        "weeks_watched": least(
            when(is_train, floor(age_days / 7)), lit(_REFUND_LAG_WEEKS)
        ),
    }
    scored = predict_probability(
        dataset.where(is_train), dataset.where(~is_train), features, "known_refund"
    )
    is_refunded = col("refund_date").isNotNull()
    return scored.select(
        "order_item_id", "product_id", is_refunded.alias("refunded"), "probability"
    )
