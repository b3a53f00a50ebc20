"""Statistical estimates, fitted models and predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from marginloom.models import (
    ad_response,
    customer_outlook,
    demand,
    estimates,
    future_profit,
    risk,
    segments,
)
from marginloom.operators.advertising import aggregate_campaign_weeks
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.warehouse import Warehouse


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buyers by product and month, including all subtotals."""
    warehouse = Warehouse(spark, folder)
    return estimates.approx_distinct_buyers(warehouse.items, warehouse.orders)


def approx_ltv_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of customer lifetime value and profit by channel."""
    return estimates.approx_ltv_quantiles(Warehouse(spark, folder).customer_lifetimes)


def ltp_to_cac_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate a 95% confidence interval for each campaign's ratio of lifetime profit to CAC."""
    return estimates.ltp_to_cac_intervals(Warehouse(spark, folder).customer_value)


def spend_inflection_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the weekly spend threshold above which each campaign's CAC increases."""
    return ad_response.fit_spend_inflection(
        aggregate_campaign_weeks(Warehouse(spark, folder).ads)
    )


def ad_budget_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Find the allocation of each week's ad budget that would have maximized customer acquisition."""
    return ad_response.reallocate_ad_budget(
        aggregate_campaign_weeks(Warehouse(spark, folder).ads)
    )


def projected_customer_profit(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Project each customer's future profit given the time since their last order."""
    return future_profit.project_customer_profit(
        Warehouse(spark, folder).order_economics, period.end
    )


def repeat_purchase_model(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Predict 90-day repeat purchase probability for customers acquired in the last six months."""
    warehouse = Warehouse(spark, folder)
    return customer_outlook.repeat_purchase_model(
        warehouse.customers,
        warehouse.orders,
        learn_before=period.last_months(9),
        score_from=period.last_months(6),
        as_of=period.end,
    )


def ltv_prediction(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Predict each recent customer's spend in months two through six from their first month."""
    warehouse = Warehouse(spark, folder)
    return customer_outlook.ltv_prediction(
        warehouse.customers,
        warehouse.orders,
        learn_before=period.last_months(15),
        score_from=period.last_months(9),
        as_of=period.end,
    )


def subscription_churn_model(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Predict 90-day churn probability for subscriptions active three months before period end."""
    warehouse = Warehouse(spark, folder)
    scoring_date = period.last_months(3) - timedelta(1)
    return risk.subscription_churn_model(
        warehouse.subscriptions, warehouse.customers, scoring_date
    )


def refund_risk_model(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Predict refund probability for each order line from the last three months."""
    warehouse = Warehouse(spark, folder)
    score_from = period.last_months(3)
    return risk.refund_risk_model(
        warehouse.items,
        warehouse.orders,
        warehouse.refunds,
        warehouse.products,
        score_from,
    )


def demand_forecast(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Backtest each product's demand forecast against units sold in the last eight full weeks."""
    warehouse = Warehouse(spark, folder)
    last_sunday = period.end - timedelta(period.end.isoweekday() % 7)
    forecast_start = last_sunday + timedelta(days=1, weeks=-8)
    return demand.demand_forecast(
        warehouse.items,
        warehouse.orders,
        warehouse.products,
        warehouse.events,
        forecast_start,
    )


def customer_value_clusters(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_value_clusters(Warehouse(spark, folder).orders, period.end)
