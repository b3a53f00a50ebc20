"""Future profit per customer, modelled as a Markov chain over months since the last purchase."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from marginloom.functions.dates import calendar_months_between
from marginloom.settings import AS_OF
from marginloom.sources.scratch import checkpoint


def project_customer_profit(
    orders: DataFrame,
    as_of: date = AS_OF,
    discount_factor: float = 0.99,
    max_recency: int = 12,
) -> DataFrame:
    """Return each customer's `idle_months` and discounted `future_profit` for the month of `as_of`.

    The state is recency: months since the last purchase, capped at `max_recency`. Next month's
    purchase probability and mean profit are estimated per state from all of `order_economics`.
    Each customer is assigned the value of their state, discounted monthly by `discount_factor`.
    """
    # Each window partition holds one row per month in which the customer made a purchase.
    window = Window.partitionBy("customer_id").orderBy(desc("months_ago"))
    intervals = checkpoint(
        orders.where(col("customer_id").isNotNull())
        .groupBy(
            "customer_id",
            calendar_months_between("order_date", lit(as_of)).alias("months_ago"),
        )
        .agg(F.sum("profit_before_ads_cents").alias("cents"))
        .where(col("months_ago") >= 0)
        .select(
            "customer_id",
            (col("months_ago") - lead("months_ago", default=0).over(window)).alias(
                "length"
            ),
            lead("cents").over(window).alias("cents_on_return"),
        )
    )
    state_values = _solve_state_values(intervals, discount_factor, max_recency)
    recency = least("length", lit(max_recency))
    return intervals.where(col("cents_on_return").isNull()).select(
        "customer_id",
        recency.alias("idle_months"),
        lit(state_values)[recency].alias("future_profit"),
    )


def _solve_state_values(
    intervals: DataFrame, discount_factor: float, max_recency: int
) -> list[float]:
    """Solve value = discount_factor * (profit + transitions @ value) for the `max_recency` + 1 states.

    An interval runs from one purchase month to the next, or to the as-of month. An interval of length n
    contributes one month to each of the states 0 to n - 1, and any repurchase is attributed to the last.
    """
    is_interval_end = col("idle") == col("length") - 1
    state_stats = (
        intervals.where(col("length") > 0)
        .groupBy("length")
        .agg(
            count("*").alias("spells"),
            count("cents_on_return").alias("returns"),
            F.sum("cents_on_return").alias("cents"),
        )
        .withColumn("idle", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(least("idle", lit(max_recency)).alias("state"))
        .agg(
            *[
                (
                    zeroifnull(F.sum(when(is_interval_end, col(name))))
                    / F.sum("spells")
                ).alias(name)
                for name in ("returns", "cents")
            ]
        )
    )
    states = np.arange(max_recency + 1)
    purchase_probs = np.zeros(len(states))
    profit = np.zeros(len(states))
    for state, probability, mean_cents in state_stats.collect():
        purchase_probs[state], profit[state] = probability, mean_cents / 100
    transitions = np.zeros((len(states), len(states)))
    transitions[states, 0] += purchase_probs
    transitions[states, np.minimum(states + 1, max_recency)] += 1 - purchase_probs
    return np.linalg.solve(
        np.eye(len(states)) - discount_factor * transitions, discount_factor * profit
    ).tolist()
