"""Approximate aggregations that use compact summaries to avoid shuffling a whole group to one task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from marginloom.functions.dates import month_start
from marginloom.functions.money import to_cents, from_cents, safe_divide
from marginloom.operators.relational import join_lookup, join_large_tables, join_orders
from marginloom.sources.scratch import checkpoint


def approx_distinct_buyers(
    items: DataFrame, orders: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate distinct buyers over a cube of product and month, where a null key means "all".

    One HyperLogLog sketch is built per product and month, then merged for subtotals and the grand total.
    The standard error is 1.04 / sqrt(2 ** precision), or 1.1% by default.
    """
    purchases = (
        orders.where(col("customer_id").isNotNull())
        .select(
            "order_id",
            month_start("order_date").alias("month"),
            xxhash64("customer_id").alias("buyer"),
        )
        .distinct()
    )
    return (
        join_orders(items, purchases)
        .groupBy("product_id", "month")
        .agg(hll_sketch_agg("buyer", precision).alias("sketch"))
        .cube("product_id", "month")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"))
    )


def approx_ltv_quantiles(
    lifetimes: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate lifetime value (`ltv`) and profit (`ltp`) percentiles per channel with quantile sketches.

    Each estimate is an observed value, with a relative rank error of at most `rank_error`.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    amounts = [
        to_cents("lifetime_value").alias("ltv"),
        to_cents("lifetime_profit").alias("ltp"),
    ]
    group_keys = ["acquisition_channel", "measure"]
    return (
        lifetimes.unpivot("acquisition_channel", amounts, "measure", "cents")
        .groupBy(group_keys)
        .agg(
            count("*").alias("customers"),
            percentile_approx("cents", quantiles, round(1 / rank_error)).alias(
                "estimate"
            ),
            lit(list(percentiles)).alias("percentile"),
        )
        .select(*group_keys, "customers", inline(arrays_zip("percentile", "estimate")))
        .select(
            *group_keys,
            "percentile",
            "customers",
            from_cents("estimate").alias("estimate"),
        )
    )


def ltp_to_cac_intervals(
    customer_value: DataFrame,
    confidence: float = 0.95,
    min_customers: int = 30,
    num_resamples: int = 1000,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each campaign's lifetime profit to CAC ratio.

    The Poisson bootstrap gives each paid customer an independent Poisson(1) weight per resample, so a
    campaign of any size can be resampled across tasks and only partial sums are shuffled.
    Weights are seeded by customer ID. Campaigns below `min_customers` get null bounds.
    """
    paid_customers = checkpoint(
        customer_value.where(col("acquisition_cost") > 0).select(
            col("acquisition_campaign_id").alias("campaign_id"),
            xxhash64("customer_id").alias("seed"),
            to_cents("lifetime_profit").alias("profit"),
            to_cents("acquisition_cost").alias("cost"),
        )
    )
    campaigns = paid_customers.groupBy("campaign_id").agg(
        count("*").alias("customers"),
        safe_divide(F.sum("profit"), F.sum("cost")).alias("ltp_to_cac"),
    )
    eligible_campaigns = campaigns.where(col("customers") >= min_customers).select(
        "campaign_id"
    )
    weight = col("times")
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    intervals = (
        join_lookup(paid_customers, eligible_campaigns, ["campaign_id"])
        # Range partitioning limits per-task aggregation state and splits large campaigns across tasks.
        .repartitionByRange(
            paid_customers.sparkSession.sparkContext.defaultParallelism,
            "campaign_id",
            "seed",
        )
        .withColumn("resample", explode(sequence(lit(1), lit(num_resamples))))
        .withColumn(
            "draw", shiftrightunsigned(xxhash64("seed", "resample"), 11) / 2.0**53
        )
        .withColumn("times", _poisson_quantile(col("draw")))
        .groupBy("campaign_id", "resample")
        .agg(
            try_divide(
                F.sum(weight * col("profit")), F.sum(weight * col("cost"))
            ).alias("ratio")
        )
        .groupBy("campaign_id")
        .agg(F.percentile("ratio", quantiles).alias("bounds"))
    )
    return join_large_tables(campaigns, intervals, ["campaign_id"], "left").select(
        *campaigns.columns,
        col("bounds")[0].alias("lower_bound"),
        col("bounds")[1].alias("upper_bound"),
    )


def _poisson_quantile(probability: Column) -> Column:
    """Evaluate the inverse CDF of Poisson(1), capped at 12."""
    cdf = accumulate(1 / math.e / math.factorial(k) for k in range(12))
    return coalesce(
        *[when(probability < threshold, k) for k, threshold in enumerate(cdf)], lit(12)
    )
