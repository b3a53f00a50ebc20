"""Build the validation report: six data integrity checks and thirteen business pattern checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from marginloom.concurrency import run_concurrently
from marginloom.functions.columns import map_lookup
from marginloom.operators import integrity, patterns
from marginloom.operators.relational import union_by_name
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.sources.scratch import checkpoint
from marginloom.warehouse import Warehouse

CHECKS = {
    "date_coverage": "orders run from the first to the last day of the reporting period",
    "unique_order_ids": "no order is stored twice",
    "unique_item_ids": "no order line is stored twice",
    "valid_item_orders": "each order line belongs to a known order",
    "valid_order_customers": "each order belongs to a known customer",
    "order_reconciliation": "order totals equal the sums of their lines",
    "subscriber_ltv90": "subscribers bring more revenue in their first 90 days than one-time buyers",
    "subscriber_repeat": "subscribers are more likely than one-time buyers to order again",
    "event_cohort": "customers won in the summer sale return less than those won outside events",
    "refund_outlier": "some product's recent refund rate is over twice the portfolio's",
    "revenue_vs_margin": "some top seller's margin is below the portfolio's",
    "diminishing_returns": "some campaign pays far more per new customer in high-spend weeks",
    "cheap_acquisition": "some campaign returns less per dollar than a dearer one",
    "premium_ltp": "some campaign earns less per customer than a dearer one",
    "seasonality": "some category sells far more per day in summer than in winter",
    "event_margin": "daily margin is lower in the winter sale than in the rest of the quarter",
    "growth_vs_margin": "some product's revenue grew while its margin fell",
    "coupon_economics": "some coupon campaign wins more subscribers but less profit than search",
    "cac_spike": "some campaign's cost per new customer jumped above that of the weeks around it",
}


def run_validation(
    warehouse: Warehouse, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Run all checks eagerly and return `check_name`, `observed`, `passed` and a descriptive `message`.

    Integrity checks count violations and pass if there are none. Pattern checks count matches and
    pass if there is at least one. Pass a staged warehouse, since most checks share the same few views.
    """
    result_dfs = run_concurrently(
        warehouse.spark,
        lambda run_check: checkpoint(run_check()),
        _build_checks(warehouse, period),
    )
    message = map_lookup("check_name", CHECKS, None)
    return (
        union_by_name(result_dfs)
        .withColumn("message", message)
        .where(message.isNotNull())
    )


def _build_checks(
    warehouse: Warehouse, period: Period
) -> list[Callable[[], DataFrame]]:
    """Return the checks as callables, so each waits for its upstream views in its own thread."""

    def check_integrity() -> DataFrame:
        results_df = integrity.check_order_tables(
            warehouse.orders, warehouse.items, warehouse.customers, period
        )
        return results_df.withColumnRenamed("violations", "observed")

    def check_subscribers() -> DataFrame:
        results_df = patterns.check_subscriber_value(warehouse.customer_value)
        return results_df.select(
            "check_name", col("passed").cast("long").alias("observed"), "passed"
        )

    def compare_campaigns() -> DataFrame:
        results_df = patterns.check_cheap_acquisition(
            warehouse.acquisition_campaign_metrics
        )
        return _count_flags(results_df, "cheap_acquisition", "premium_ltp")

    return [
        check_integrity,
        check_subscribers,
        compare_campaigns,
        lambda: _summarize_pattern_check(
            "event_cohort",
            patterns.check_event_cohort(warehouse.customer_value, warehouse.events),
        ),
        lambda: _summarize_pattern_check(
            "coupon_economics",
            patterns.check_coupon_economics(
                warehouse.customer_value, warehouse.campaigns
            ),
        ),
        lambda: _summarize_pattern_check(
            "refund_outlier",
            patterns.check_refund_outlier(warehouse.product_days, period),
        ),
        lambda: _summarize_pattern_check(
            "revenue_vs_margin",
            patterns.check_revenue_vs_margin(warehouse.product_days),
        ),
        lambda: _summarize_pattern_check(
            "growth_vs_margin",
            patterns.check_growth_vs_margin(warehouse.product_days, period.year),
        ),
        lambda: _summarize_pattern_check(
            "seasonality",
            patterns.check_seasonality(warehouse.product_days, warehouse.products),
        ),
        lambda: _summarize_pattern_check(
            "event_margin",
            patterns.check_event_margin(
                warehouse.daily_business_metrics, warehouse.events
            ),
        ),
        lambda: _summarize_pattern_check(
            "cac_spike", patterns.check_cac_spike(warehouse.campaign_weekly_metrics)
        ),
        lambda: _summarize_pattern_check(
            "diminishing_returns",
            patterns.check_diminishing_returns(warehouse.campaign_weekly_metrics),
        ),
    ]


def _summarize_pattern_check(name: str, results_df: DataFrame) -> DataFrame:
    return _count_flags(results_df.select(col("passed").alias(name)), name)


def _count_flags(results_df: DataFrame, *flag_cols: str) -> DataFrame:
    """Return one check result per flag column, where `observed` counts the rows with that flag set."""
    return (
        results_df.agg(*[count_if(flag).alias(flag) for flag in flag_cols])
        .unpivot([], flag_cols, "check_name", "observed")
        .withColumn("passed", col("observed") > 0)
    )
