"""Predict repeat purchases and lifetime value from a new customer's early orders.

Both models train on earlier customers and score later ones. Where the actual outcome is known by
`as_of`, it is returned alongside the score so that accuracy can be monitored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    datediff,
    greatest,
    least,
    lit,
    lower,
    when,
    zeroifnull,
)

from marginloom.functions.columns import is_true
from marginloom.functions.money import safe_divide, sum_money, sum_money_columns
from marginloom.models.regression import log_bucket, predict_mean, predict_probability
from marginloom.operators.relational import join_large_tables, deduplicate
from marginloom.sources.scratch import checkpoint

_REPEAT_DAYS = 90
_OBSERVED_DAYS, _LAST_PREDICTED_DAY = 30, 179

# Added to early revenue, in USD, so that customers with no spend yet still get a prediction.
_REVENUE_OFFSET = 20


def repeat_purchase_model(
    customers: DataFrame,
    orders: DataFrame,
    learn_before: date,
    score_from: date,
    as_of: date,
) -> DataFrame:
    """Predict the `probability` of a repeat order within 90 days from a customer's first-day features."""
    age = col("age")
    first_order_date = col("first_order_date")
    money_columns = ("gross_revenue", "discounts", "coupons")
    customer_stats = _aggregate_by_customer(
        customers,
        orders,
        is_true(bool_or(age.between(1, _REPEAT_DAYS))).alias("repeated"),
        *[sum_money(when(age <= 0, col(name))).alias(name) for name in money_columns],
        F.sum(when(age <= 0, col("units"))).alias("units"),
    )
    features = {
        "type": "customer_type",
        "channel": lower("acquisition_channel"),
        "campaign": "acquisition_campaign_id",
        "coupon": concat_ws("/", "customer_type", col("coupons") > 0),
        "discount": F.round(safe_divide("discounts", "gross_revenue"), 1),
        "basket": log_bucket("gross_revenue"),
        "units": least("units", lit(4)),
    }
    scored = predict_probability(
        customer_stats.where(first_order_date < learn_before),
        customer_stats.where(first_order_date >= score_from),
        features,
        "repeated",
    )
    outcome = when(first_order_date <= as_of - timedelta(_REPEAT_DAYS), col("repeated"))
    return scored.select("customer_id", outcome.alias("repeated"), "probability")


def ltv_prediction(
    customers: DataFrame,
    orders: DataFrame,
    learn_before: date,
    score_from: date,
    as_of: date,
) -> DataFrame:
    """Predict revenue for days 30 to 179 for customers who have completed their first 30 days.

    The target is the ratio of later revenue to early revenue, so that a very large account carries
    no more weight than any other.
    """
    age = col("age")
    first_order_date = col("first_order_date")
    in_feature_window = age < _OBSERVED_DAYS
    in_target_window = age.between(_OBSERVED_DAYS, _LAST_PREDICTED_DAY)
    net_revenue = col("net_revenue_before_refunds")
    customer_stats = _aggregate_by_customer(
        customers,
        orders,
        zeroifnull(sum_money(when(in_target_window, net_revenue))).alias(
            "actual_revenue"
        ),
        (
            greatest(sum_money(when(in_feature_window, net_revenue)), lit(0))
            + _REVENUE_OFFSET
        ).alias("base"),
        zeroifnull(F.sum(when(in_feature_window, col("orders")))).alias("orders"),
        bool_or(in_feature_window & (col("coupons") > 0))
        .eqNullSafe(True)
        .alias("used_coupon"),
    )
    features = {
        "type": "customer_type",
        "channel": lower("acquisition_channel"),
        "orders": concat_ws("/", "customer_type", least("orders", lit(3))),
        "coupon": "used_coupon",
        "revenue": log_bucket(least("base", lit(1000))),
    }
    scored = predict_mean(
        customer_stats.where(first_order_date < learn_before),
        customer_stats.where(
            first_order_date.between(score_from, as_of - timedelta(_OBSERVED_DAYS - 1))
        ),
        features,
        safe_divide(greatest("actual_revenue", lit(0)), "base"),
    )
    outcome = when(
        first_order_date <= as_of - timedelta(_LAST_PREDICTED_DAY),
        col("actual_revenue"),
    )
    return scored.select(
        "customer_id",
        outcome.alias("actual_revenue"),
        (col("prediction") * col("base")).alias("predicted_revenue"),
    )


def _aggregate_by_customer(
    customers: DataFrame, orders: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate daily order totals per customer. `aggregates` can use `age`, the days since the first order."""
    daily_orders = (
        deduplicate(orders, "order_id")
        .groupBy("customer_id", "order_date")
        .agg(
            *sum_money_columns(
                "gross_revenue", "discounts", "coupons", "net_revenue_before_refunds"
            ),
            F.sum("units").alias("units"),
            count("*").alias("orders"),
        )
    )
    return checkpoint(
        join_large_tables(customers, daily_orders, ["customer_id"], "left")
        .withColumn("age", datediff("order_date", "first_order_date"))
        .groupBy(customers.columns)
        .agg(*aggregates)
    )
