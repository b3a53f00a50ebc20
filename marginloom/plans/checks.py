"""Data integrity checks and detection of known business patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.jobs import quarantine, validation
from marginloom.jobs.subject_validation import validate_subjects
from marginloom.operators import customers, integrity, lines, patterns, revenue
from marginloom.settings import REPORTING_PERIOD, DEFAULT_SUBJECTS, Period, Subjects
from marginloom.sources.scratch import new_scratch_path
from marginloom.warehouse import Warehouse


def validation_report(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Run all 19 integrity and pattern checks and return their results."""
    with Warehouse.staged(spark, folder) as warehouse:
        return validation.run_validation(warehouse, period)


def subject_validation(
    spark: SparkSession,
    folder: str,
    subjects: Subjects = DEFAULT_SUBJECTS,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Validate nine business patterns against the products, campaigns and week expected to show them."""
    with Warehouse.staged(spark, folder) as warehouse:
        return validate_subjects(warehouse, subjects, period)


def data_contract_checks(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Count raw table violations of the rules on dates, keys, referential integrity and totals."""
    warehouse = Warehouse(spark, folder)
    order_checks = integrity.check_order_tables(
        warehouse.orders, warehouse.items, warehouse.customers, period
    )
    return order_checks.unionByName(integrity.check_product_codes(warehouse.products))


def fact_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the order tables without duplicate or orphan rows, and report the quarantined rows."""
    output = output or new_scratch_path(spark, "quarantine")
    quarantine.quarantine_facts(spark, folder, output)
    return quarantine.summarize_quarantine(spark, output)


def check_date_coverage(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Check that the first and last order dates match the reporting period."""
    return integrity.check_date_coverage(
        Warehouse(spark, folder).orders, "order_date", period
    )


def check_unique_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate orders."""
    return integrity.check_unique(
        "unique_order_ids", Warehouse(spark, folder).orders, "order_id"
    )


def check_unique_items(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate order lines."""
    return integrity.check_unique(
        "unique_item_ids", Warehouse(spark, folder).items, "order_item_id"
    )


def check_item_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Count order lines with no matching order."""
    warehouse = Warehouse(spark, folder)
    return integrity.check_referential_integrity(
        "valid_item_orders", warehouse.items, warehouse.orders, "order_id"
    )


def check_order_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders with no matching customer."""
    warehouse = Warehouse(spark, folder)
    return integrity.check_referential_integrity(
        "valid_order_customers", warehouse.orders, warehouse.customers, "customer_id"
    )


def check_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count order headers whose totals do not match their lines."""
    warehouse = Warehouse(spark, folder)
    return integrity.check_order_totals(warehouse.orders, warehouse.items)


def check_subscriber_value(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether subscribers have higher early spend and repeat rates than one-time buyers."""
    warehouse = Warehouse(spark, folder)
    orders = lines.order_economics(warehouse.item_revenue, warehouse.orders)
    return patterns.check_subscriber_value(
        customers.customer_lifetimes(orders, warehouse.customers)
    )


def check_event_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether customers acquired during the summer sale have a lower repeat rate."""
    warehouse = Warehouse(spark, folder)
    flagged_customers = customers.flag_repeat_customers(
        warehouse.customers, warehouse.orders, warehouse.items
    )
    return patterns.check_event_cohort(flagged_customers, warehouse.events)


def check_refund_outlier(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Find products with unusually high recent refund rates."""
    warehouse = Warehouse(spark, folder)
    order_lines = lines.line_economics(warehouse.item_revenue, warehouse.orders)
    return patterns.check_refund_outlier(
        revenue.compute_product_daily_sales(order_lines), period
    )


def check_revenue_vs_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the top-selling products have a lower margin than the portfolio."""
    return patterns.check_revenue_vs_margin(Warehouse(spark, folder).product_days)


def check_growth_vs_margin(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Find products whose revenue grew while their margin fell in the reporting year."""
    return patterns.check_growth_vs_margin(
        Warehouse(spark, folder).product_days, period.year
    )


def check_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Find product categories whose sales peak in summer."""
    warehouse = Warehouse(spark, folder)
    order_lines = lines.line_economics(
        lines.item_economics(warehouse.items), warehouse.orders
    )
    return patterns.check_seasonality(
        revenue.compute_product_daily_sales(order_lines), warehouse.products
    )


def check_event_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the winter sale has a lower margin than the rest of its quarter."""
    warehouse = Warehouse(spark, folder)
    return patterns.check_event_margin(
        warehouse.daily_business_metrics, warehouse.events
    )


def check_diminishing_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Find campaigns whose customer acquisition cost (CAC) rises sharply at high spend."""
    return patterns.check_diminishing_returns(
        Warehouse(spark, folder).campaign_weekly_metrics
    )


def check_cac_spike(spark: SparkSession, folder: str) -> DataFrame:
    """Find weeks in which a campaign's CAC spiked, for example because of broken tracking."""
    return patterns.check_cac_spike(Warehouse(spark, folder).campaign_weekly_metrics)


def check_cheap_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    """Find low-CAC campaigns that are outperformed by a campaign with a higher CAC."""
    return patterns.check_cheap_acquisition(
        Warehouse(spark, folder).acquisition_campaign_metrics
    )


def check_coupon_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Find coupon campaigns that drive subscriptions but not profit."""
    warehouse = Warehouse(spark, folder)
    return patterns.check_coupon_economics(
        warehouse.customer_lifetimes, warehouse.campaigns
    )
