"""Customer value, segmentation and cohort analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.jobs.derived_tables import update_customers
from marginloom.operators import cohorts, customers
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.sources.scratch import new_scratch_path
from marginloom.warehouse import Warehouse


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's 30-, 60- and 90-day value, lifetime value and acquisition cost."""
    return Warehouse(spark, folder).customer_value


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Compare average metrics for subscribers and one-time buyers."""
    return customers.customer_segments(Warehouse(spark, folder).customer_lifetimes)


def customer_dimension(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Update the stored customer dimension from orders, subscriptions and events."""
    return update_customers(
        spark, folder, output or new_scratch_path(spark, "customers"), period.end
    ).read()


def classify_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each order as placed by a new or returning customer."""
    return customers.classify_orders(Warehouse(spark, folder).orders)


def cohort_monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention for each monthly acquisition cohort."""
    return Warehouse(spark, folder).cohort_monthly_retention


def cohort_window(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the first six months of retention for cohorts with enough history."""
    warehouse = Warehouse(spark, folder)
    return cohorts.filter_cohort_window(
        cohorts.compute_mature_cohort_retention(
            warehouse.customers, warehouse.orders, period
        ),
        period,
    )


def retention_matrix(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Build the retention matrix for the first six months of the last 12 mature cohorts."""
    warehouse = Warehouse(spark, folder)
    return cohorts.retention_matrix(
        cohorts.compute_mature_cohort_retention(
            warehouse.customers, warehouse.orders, period
        ),
        period,
    )


def cohort_economics(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the value of customers with at least 90 days of tenure, by cohort, channel and type."""
    return cohorts.cohort_economics(Warehouse(spark, folder).customer_value, period.end)


def cac_payback(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the CAC payback month for each channel's paid cohorts."""
    warehouse = Warehouse(spark, folder)
    return cohorts.cac_payback(
        warehouse.order_economics, warehouse.costed_customers, period.end
    )
