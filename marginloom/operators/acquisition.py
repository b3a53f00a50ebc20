"""Customer acquisition cost (CAC) and payback by channel and campaign."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    when,
    zeroifnull,
)

from marginloom.functions.columns import is_true
from marginloom.functions.dates import month_start
from marginloom.functions.measures import mean, share
from marginloom.functions.money import (
    equal_share,
    to_money,
    safe_divide,
    sum_money,
    sum_money_columns,
)
from marginloom.operators.ordering import with_global_row_number, get_top_n
from marginloom.operators.relational import join_lookup, join_large_tables, join_orders

_CAMPAIGN_DAY_KEYS = ["campaign_id", "date_day"]
_ACQUISITION_KEYS = ["acquisition_campaign_id", "first_order_date"]
_RANKED_MEASURES = (
    "customers",
    "cac",
    "ltv_90d",
    "ltp",
    "repeat_purchase_rate",
    "ltv_to_cac",
    "ltp_to_cac",
)


def with_acquisition_cost(customers: DataFrame, ads: DataFrame) -> DataFrame:
    """Add `acquisition_cost`: an equal share of the campaign's spend on the customer's first order date.

    The cost is zero for organic customers and on days without ads. Spend is split across the
    customers in `customers`, not the count reported by the ad platform.
    """
    spend = ads.groupBy(_CAMPAIGN_DAY_KEYS).agg(*sum_money_columns("ad_spend"))
    costs = join_large_tables(
        spend, _count_acquired_customers(customers), _CAMPAIGN_DAY_KEYS
    ).select(*_CAMPAIGN_DAY_KEYS, equal_share("ad_spend", "customers"))
    return join_lookup(
        customers, costs.toDF(*_ACQUISITION_KEYS, "cost"), _ACQUISITION_KEYS, "left"
    ).select(*customers.columns, zeroifnull("cost").alias("acquisition_cost"))


def allocate_acquisition_cost(customers: DataFrame, ads: DataFrame) -> DataFrame:
    """Build the acquisition table with each customer's acquisition date, campaign, channel and cost."""
    return with_acquisition_cost(customers, ads).select(
        "customer_id",
        col("first_order_date").alias("acquisition_date"),
        col("acquisition_campaign_id").alias("campaign_id"),
        col("acquisition_channel").alias("channel"),
        "acquisition_cost",
        col("acquisition_campaign_id").isNotNull().alias("is_paid"),
    )


def ad_spend_reconciliation(
    ads: DataFrame, customers: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Reconcile each campaign's monthly spend, including amounts that other reports exclude.

    Spend equals `allocated_cost` + `unallocated_spend` (days with no acquisitions) + `rounding`.
    `spend_without_sales` is spend with no product, or on a product with no sales that day.
    """
    product_day_keys = ["date_day", "product_id"]
    order_dates = orders.select(
        "order_id", col("order_date").alias("date_day")
    ).distinct()
    products_sold = join_orders(items, order_dates).select(product_day_keys).distinct()
    spend_without_sales = when(col("has_sales"), 0).otherwise(col("ad_spend"))
    spend = (
        join_lookup(
            ads,
            products_sold.withColumn("has_sales", lit(True)),
            product_day_keys,
            "left",
        )
        .groupBy(_CAMPAIGN_DAY_KEYS)
        .agg(
            *sum_money_columns("ad_spend"),
            sum_money(spend_without_sales).alias("spend_without_sales"),
        )
    )
    customer_count = col("customers")
    allocated = sum_money(
        zeroifnull(equal_share("ad_spend", customer_count) * customer_count)
    )
    unallocated = sum_money(when(customer_count.isNull(), col("ad_spend")).otherwise(0))
    return (
        join_large_tables(
            spend, _count_acquired_customers(customers), _CAMPAIGN_DAY_KEYS, "left"
        )
        .groupBy("campaign_id", month_start("date_day").alias("month"))
        .agg(
            *sum_money_columns("ad_spend"),
            F.sum(zeroifnull(customer_count)).alias("customers"),
            allocated.alias("allocated_cost"),
            unallocated.alias("unallocated_spend"),
            to_money(sum_money("ad_spend") - allocated - unallocated).alias("rounding"),
            *sum_money_columns("spend_without_sales"),
        )
    )


def acquisition_channel_metrics(customer_value: DataFrame) -> DataFrame:
    """Compare CAC with lifetime value and profit per channel, for customers with a positive cost."""
    paid_customers = customer_value.where(col("acquisition_cost") > 0)
    return paid_customers.groupBy("acquisition_channel").agg(*_unit_economics_aggs())


def acquisition_campaign_metrics(customer_value: DataFrame) -> DataFrame:
    """Compare CAC with lifetime value and profit per campaign, for all customers it acquired."""
    campaign_id = col("acquisition_campaign_id")
    acquired = customer_value.where(campaign_id.isNotNull())
    return acquired.groupBy(campaign_id.alias("campaign_id")).agg(
        *_unit_economics_aggs()
    )


def channel_ranking(channel_metrics: DataFrame) -> DataFrame:
    """Rank paid channels by lifetime profit to CAC ratio, highest first."""
    channels = channel_metrics.withColumnRenamed("acquisition_channel", "channel")
    return with_global_row_number(channels, _ltp_to_cac_sort_order("channel")).select(
        "channel", "ranking", *_RANKED_MEASURES
    )


def enrich_campaign_metrics(
    campaign_metrics: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Add the campaign name, channel and `pays_back` flag, dropping metrics for unknown campaigns."""
    campaign_lookup = campaigns.select("campaign_id", "campaign_name", "channel")
    pays_back = is_true(col("ltp_to_cac") >= 1)
    return campaign_metrics.join(campaign_lookup, "campaign_id").withColumn(
        "pays_back", pays_back
    )


def campaign_ranking(campaign_metrics: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Rank campaigns by lifetime profit to CAC ratio, highest first."""
    return with_global_row_number(
        enrich_campaign_metrics(campaign_metrics, campaigns),
        _ltp_to_cac_sort_order("campaign_id"),
    ).select(
        "campaign_id",
        "campaign_name",
        "channel",
        "ranking",
        *_RANKED_MEASURES,
        (col("ranking") <= 5).alias("is_top_five"),
        "pays_back",
    )


def get_top_campaigns(
    campaign_metrics: DataFrame, campaigns: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top `n` campaigns in `campaign_ranking` order, without a full sort."""
    top_n = get_top_n(
        enrich_campaign_metrics(campaign_metrics, campaigns),
        "ltp_to_cac",
        "campaign_id",
        n,
    )
    return top_n.select(
        "campaign_id",
        "campaign_name",
        "channel",
        "ranking",
        *_RANKED_MEASURES,
        "pays_back",
    )


def _count_acquired_customers(customers: DataFrame) -> DataFrame:
    acquired = (
        customers.select(_ACQUISITION_KEYS)
        .toDF(*_CAMPAIGN_DAY_KEYS)
        .where(col("campaign_id").isNotNull())
    )
    return acquired.groupBy(_CAMPAIGN_DAY_KEYS).agg(count("*").alias("customers"))


def _unit_economics_aggs() -> list[Column]:
    total_cost = sum_money("acquisition_cost")
    return [
        count("*").alias("customers"),
        mean("acquisition_cost").alias("cac"),
        mean("ltv_90d").alias("ltv_90d"),
        mean("lifetime_value").alias("ltv"),
        mean("lifetime_profit").alias("ltp"),
        share("is_repeat_customer").alias("repeat_purchase_rate"),
        safe_divide(sum_money("lifetime_value"), total_cost).alias("ltv_to_cac"),
        safe_divide(sum_money("lifetime_profit"), total_cost).alias("ltp_to_cac"),
    ]


def _ltp_to_cac_sort_order(tiebreaker: str) -> list[Column]:
    return [desc_nulls_last("ltp_to_cac"), asc_nulls_last(tiebreaker)]
