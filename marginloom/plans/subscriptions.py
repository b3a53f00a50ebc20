"""Refill subscription metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.operators import lines, subscriptions
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.warehouse import Warehouse


def subscription_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscription rate, cancellation rate and customer value by campaign."""
    return Warehouse(spark, folder).subscription_summary


def subscription_status(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each subscription's status (active or cancelled) at the end of the reporting period."""
    return subscriptions.subscription_status(
        Warehouse(spark, folder).subscriptions, period.end
    )


def renewal_schedule(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """List each subscription's renewals due by the end of the reporting period."""
    return subscriptions.build_renewal_schedule(
        Warehouse(spark, folder).subscriptions, period.end
    )


def missed_renewals(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count each subscription's due renewals that have no matching order."""
    warehouse = Warehouse(spark, folder)
    return subscriptions.missed_renewals(
        warehouse.subscriptions, warehouse.orders, warehouse.items, period.end
    )


def active_subscriptions(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count active subscriptions by product and day."""
    return subscriptions.active_subscriptions(
        Warehouse(spark, folder).subscriptions, period
    )


def subscription_churn(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the monthly subscription churn rate overall, by product and by start cohort."""
    return subscriptions.subscription_churn(
        Warehouse(spark, folder).subscriptions, period
    )


def subscription_movements(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the subscription roll-forward and churn by week, quarter and year."""
    return subscriptions.subscription_movements(
        Warehouse(spark, folder).subscriptions, period=period
    )


def subscription_survival(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate the subscription survival curve for each introductory coupon."""
    return subscriptions.subscription_survival(
        Warehouse(spark, folder).subscriptions, period.end
    )


def subscription_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of customers who ever subscribed for each cohort, channel and campaign."""
    warehouse = Warehouse(spark, folder)
    return subscriptions.subscription_rate(warehouse.customers, warehouse.subscriptions)


def subscription_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute renewal order revenue for each date, product and customer cohort."""
    warehouse = Warehouse(spark, folder)
    order_lines = lines.line_economics(warehouse.item_revenue, warehouse.orders)
    return subscriptions.subscription_revenue(order_lines, warehouse.customers)
