"""Platform-reported advertising metrics. Sums ignore nulls and return null if all inputs are null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from marginloom.functions import measures
from marginloom.functions.dates import week_start
from marginloom.functions.money import to_money, sum_money
from marginloom.operators.relational import aggregate_by_dimensions, join_lookup
from marginloom.settings import WEEKLY_SPEND_CAP


def aggregate_campaign_weeks(ads: DataFrame) -> DataFrame:
    """Sum ad metrics by `campaign_id` and `week_start`.

    Each campaign has one row per week regardless of ad volume, which keeps window partitions small.
    """
    return ads.groupBy("campaign_id", week_start("date_day").alias("week_start")).agg(
        *_ad_metric_aggs()
    )


def campaign_weekly_metrics(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute weekly spend, attributed sales, new customers and efficiency for each known campaign."""
    return (
        aggregate_campaign_weeks(ads)
        .join(campaigns, "campaign_id")
        .select(
            "week_start",
            "campaign_id",
            "campaign_name",
            "channel",
            "ad_spend",
            "attributed_sales",
            "new_customers",
            measures.new_customer_cac().alias("new_customer_cac"),
            measures.roas().alias("roas"),
            measures.acos().alias("acos"),
        )
    )


def spend_curve(
    weekly_metrics: DataFrame, threshold: int = WEEKLY_SPEND_CAP
) -> DataFrame:
    """Return weekly spend and new-customer CAC, flagging weeks at or above the spend threshold.

    `nearest_threshold` flags each campaign's week closest to the threshold, taking the earliest on ties.
    """
    distance = F.abs(col("ad_spend") - threshold)
    window = Window.partitionBy("campaign_id").orderBy(distance, "week_start")
    return weekly_metrics.select(
        "campaign_id",
        "week_start",
        "ad_spend",
        "new_customers",
        "new_customer_cac",
        "roas",
        (col("ad_spend") >= threshold).alias("beyond_threshold"),
        (row_number().over(window) == 1).alias("nearest_threshold"),
    )


def spend_threshold_flags(
    weekly_metrics: DataFrame, threshold: int = WEEKLY_SPEND_CAP
) -> DataFrame:
    """Return the campaign weeks with spend at or above the threshold, adding `excess_spend`."""
    return (
        spend_curve(weekly_metrics, threshold)
        .where("beyond_threshold")
        .drop("beyond_threshold", "nearest_threshold")
        .withColumn("excess_spend", to_money(col("ad_spend") - threshold))
    )


def nearest_threshold_week(
    weekly_metrics: DataFrame, threshold: int = WEEKLY_SPEND_CAP
) -> DataFrame:
    """Return each campaign's week closest to the threshold, as a proxy for performance at that spend."""
    nearest_weeks = spend_curve(weekly_metrics, threshold).where("nearest_threshold")
    return nearest_weeks.drop("beyond_threshold", "nearest_threshold")


def filter_top_spend_campaign(weekly_metrics: DataFrame) -> DataFrame:
    """Filter to the campaign with the highest total spend, breaking ties by lowest ID."""
    top_campaign = (
        weekly_metrics.groupBy("campaign_id")
        .agg(sum_money("ad_spend").alias("spent"))
        .orderBy(desc("spent"), "campaign_id")
        .limit(1)
    )
    return weekly_metrics.join(top_campaign, "campaign_id", "left_semi")


def ad_efficiency(ads: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute ad totals and efficiency by campaign, product, channel and date, each covering all spend."""
    totals = aggregate_by_dimensions(
        join_lookup(
            ads, campaigns.select("campaign_id", "channel"), ["campaign_id"], "left"
        ),
        {
            "campaign": "campaign_id",
            "product": "product_id",
            "channel": "channel",
            "date": "date_day",
        },
        _ad_metric_aggs(),
    )
    return totals.withColumns(
        {
            "roas": measures.roas(),
            "acos": measures.acos(),
            "cac": measures.new_customer_cac(),
        }
    )


def _ad_metric_aggs() -> list[Column]:
    return [
        sum_money("ad_spend").alias("ad_spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("attributed_orders").alias("attributed_orders"),
        sum_money("attributed_sales").alias("attributed_sales"),
        F.sum("new_customers").alias("new_customers"),
    ]
