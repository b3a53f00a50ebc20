"""Retention, unit economics and CAC payback for customer cohorts defined by first order month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    when,
    zeroifnull,
)

from marginloom.functions.dates import month_start, calendar_months_between, span
from marginloom.functions.measures import mean, share
from marginloom.functions.money import (
    from_cents,
    safe_divide,
    sum_money,
    sum_money_columns,
)
from marginloom.operators.lines import sum_by
from marginloom.operators.relational import (
    aggregate_by_dimensions,
    join_large_tables,
    union_by_name,
)
from marginloom.settings import AS_OF, REPORTING_PERIOD, Period


def cohort_monthly_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each cohort that orders in each calendar month, numbered from 0.

    Retention rates are not cumulative, and months without orders are omitted.
    """
    cohort_members = customers.select(
        "customer_id", month_start("first_order_date").alias("cohort_month")
    )
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    active_months = orders.select(
        "customer_id", month_start("order_date").alias("month")
    ).distinct()
    return (
        join_large_tables(active_months, cohort_members, ["customer_id"])
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("month_number"),
        )
        .agg(count("*").alias("retained_customers"))
        .where(col("month_number") >= 0)
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention_rate", safe_divide("retained_customers", "cohort_size"))
    )


def compute_mature_cohort_retention(
    customers: DataFrame,
    orders: DataFrame,
    period: Period = REPORTING_PERIOD,
    last_month: int = 5,
) -> DataFrame:
    """Compute `cohort_monthly_retention`, reading only the dates that `filter_cohort_window` needs."""
    first_order_date = col("first_order_date")
    maturity_cutoff = period.last_months(last_month + 1)
    return cohort_monthly_retention(
        customers.where(
            (first_order_date >= period.start) & (first_order_date < maturity_cutoff)
        ),
        orders.where(col("order_date").between(period.start, period.end)),
    )


def filter_cohort_window(
    retention: DataFrame, period: Period = REPORTING_PERIOD, last_month: int = 5
) -> DataFrame:
    """Filter retention to months 0 through `last_month` for the period's cohorts that have completed them."""
    cohort_month = col("cohort_month")
    is_mature = (cohort_month >= period.start) & (
        cohort_month < period.last_months(last_month + 1)
    )
    return retention.where(is_mature & (col("month_number") <= last_month))


def retention_matrix(
    retention: DataFrame,
    period: Period = REPORTING_PERIOD,
    last_month: int = 5,
    max_cohorts: int = 12,
) -> DataFrame:
    """Pivot the latest `max_cohorts` cohorts from `filter_cohort_window` to one column per month.

    Months without orders are filled with 0.
    """
    monthly_rates = [
        zeroifnull(F.max(when(col("month_number") == month, col("retention_rate"))))
        for month in range(last_month + 1)
    ]
    return (
        filter_cohort_window(retention, period, last_month)
        .groupBy("cohort_month")
        .agg(*[rate.alias(f"m{month}") for month, rate in enumerate(monthly_rates)])
        .orderBy(desc("cohort_month"))
        .limit(max_cohorts)
    )


def cohort_economics(
    customer_value: DataFrame, as_of: date = AS_OF, min_age_days: int = 90
) -> DataFrame:
    """Compute repeat rate, customer value and return on CAC by cohort, channel and customer type.

    Customers acquired less than `min_age_days` before `as_of` are excluded because they have had too
    little time to reorder. The LTV-to-CAC and LTP-to-CAC ratios cover only paid acquisitions.
    """
    mature_customers = customer_value.where(
        col("first_order_date") <= as_of - timedelta(min_age_days)
    )
    is_paid = col("acquisition_cost") > 0
    total_cost, total_value, total_profit = (
        sum_money(when(is_paid, col(name)))
        for name in ("acquisition_cost", "lifetime_value", "lifetime_profit")
    )
    return aggregate_by_dimensions(
        mature_customers,
        {
            "cohort": month_start("first_order_date"),
            "channel": "acquisition_channel",
            "type": "customer_type",
        },
        [
            count("*").alias("customers"),
            share("is_repeat_customer").alias("repeat_purchase_rate"),
            *[mean(name).alias(name) for name in ("ltv_30d", "ltv_60d", "ltv_90d")],
            mean("lifetime_profit").alias("ltp"),
            count_if(is_paid).alias("paid_customers"),
            safe_divide(total_value, total_cost).alias("ltv_to_cac"),
            safe_divide(total_profit, total_cost).alias("ltp_to_cac"),
        ],
    )


def cac_payback(
    orders: DataFrame, customers_with_cac: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compare cumulative profit with acquisition cost per paid cohort, channel and month up to `as_of`.

    Acquisition cost includes customers with no orders. Orders dated before a customer's cohort
    month are assigned to month 0.
    """
    group_keys = ["cohort_month", "acquisition_channel"]
    paid_customers = customers_with_cac.where(col("acquisition_cost") > 0).withColumn(
        "cohort_month", month_start("first_order_date")
    )
    final_month = calendar_months_between("cohort_month", lit(as_of))
    month_spine = (
        paid_customers.groupBy(group_keys)
        .agg(count("*").alias("customers"), *sum_money_columns("acquisition_cost"))
        .withColumn("month_number", explode(span(lit(0), final_month)))
    )
    customer_months = sum_by(
        orders, "customer_id", month_start("order_date").alias("month")
    )
    monthly_profit = (
        join_large_tables(customer_months, paid_customers, ["customer_id"])
        .withColumn(
            "month_number",
            greatest(calendar_months_between("cohort_month", "month"), lit(0)),
        )
        .groupBy(*group_keys, "month_number")
        .agg(F.sum("profit_before_ads_cents").alias("profit_cents"))
    )
    # Each partition has at most two rows per month; the range frame includes both for the current month.
    cumulative_window = Window.partitionBy(group_keys).orderBy("month_number")
    return (
        union_by_name([month_spine, monthly_profit])
        .withColumn(
            "cumulative_profit",
            from_cents(F.sum(zeroifnull("profit_cents")).over(cumulative_window)),
        )
        .where(col("customers").isNotNull())
        .select(
            *group_keys,
            "month_number",
            "customers",
            "acquisition_cost",
            "cumulative_profit",
        )
        .withColumn("paid_back", col("cumulative_profit") >= col("acquisition_cost"))
    )
