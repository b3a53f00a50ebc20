"""Run the business pattern checks for user-specified subjects: products, campaigns and a week."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marginloom.concurrency import run_concurrently
from marginloom.functions.columns import is_true
from marginloom.operators import patterns
from marginloom.operators.relational import union_by_name
from marginloom.settings import REPORTING_PERIOD, DEFAULT_SUBJECTS, Period, Subjects
from marginloom.sources.scratch import checkpoint
from marginloom.warehouse import Warehouse

_CHECK_MESSAGES = {
    "refund_outlier": "{refunded_product} is lately refunded over twice as much as the portfolio",
    "revenue_vs_margin": "{low_margin_product} is a top seller with a margin below the portfolio's",
    "growth_vs_margin": "{growing_product} grew in revenue while its margin fell",
    "seasonality": "{seasonal_products} sell far more per day in summer than in winter",
    "diminishing_returns": "{saturated_campaign} pays far more per new customer in high-spend weeks",
    "cac_spike": "{spiking_campaign} paid far more per new customer in the week of {spike_week}",
    "coupon_economics": "{coupon_campaign} wins more subscribers, but less profit than {coupon_rival}",
    "cheap_acquisition": "{cheap_campaign} costs less than {premium_campaign} and returns less per dollar",
    "premium_ltp": "{premium_campaign} earns more per customer than {cheap_campaign}",
}


def format_check_messages(subjects: Subjects) -> dict[str, str]:
    """Return each check's message, formatted with the given subjects."""
    template_args = vars(subjects) | {
        "seasonal_products": " and ".join(subjects.seasonal_products)
    }
    return {
        check: template.format(**template_args)
        for check, template in _CHECK_MESSAGES.items()
    }


def validate_subjects(
    warehouse: Warehouse,
    subjects: Subjects = DEFAULT_SUBJECTS,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Run the nine checks eagerly and return `check_name`, `observed`, `benchmark` and `passed`.

    Portfolio metrics and ranks use the full dataset. An unknown subject has null metrics and fails
    only its own check. Pass a staged warehouse, since the checks share the same few views.
    """
    checks = _build_checks(warehouse, subjects, period)

    def run_check(name: str) -> DataFrame:
        agg_exprs = [
            F.max(col_name).alias(col_name) for col_name in ("observed", "benchmark")
        ]
        results_df = checks[name]().toDF("observed", "benchmark", "passed")
        return checkpoint(
            results_df.agg(
                lit(name).alias("check_name"),
                *agg_exprs,
                is_true(F.max("passed")).alias("passed"),
            )
        )

    return union_by_name(run_concurrently(warehouse.spark, run_check, checks))


def _build_checks(
    warehouse: Warehouse, subjects: Subjects, period: Period
) -> dict[str, Callable[[], DataFrame]]:
    """Map each check to a callable returning its subject's row, if any: observed, benchmark and pass flag."""

    def select_result(
        results_df: DataFrame, observed_col: str, benchmark_col: str, **filters: object
    ) -> DataFrame:
        for col_name, value in filters.items():
            results_df = results_df.where(col(col_name) == value)
        return results_df.select(observed_col, benchmark_col, "passed")

    def check_seasonality() -> DataFrame:
        seasonal_products_df = warehouse.products.where(
            col("product_id").isin(*subjects.seasonal_products)
        )
        results_df = patterns.check_seasonality(
            warehouse.product_days,
            seasonal_products_df.withColumn("category", lit("chosen")),
        )
        return select_result(results_df, "summer_mean", "winter_mean")

    def check_coupon_economics() -> DataFrame:
        campaign_kwargs = {
            "subject_id": subjects.coupon_campaign,
            "rival_id": subjects.coupon_rival,
        }
        return select_result(
            patterns.check_coupon_economics(
                warehouse.customer_value, warehouse.campaigns, **campaign_kwargs
            ),
            "ltp",
            "rival_ltp",
        )

    def get_cheap_metric(metric: str) -> Column:
        return F.max(when(col("campaign_id") == subjects.cheap_campaign, col(metric)))

    def get_premium_metric(metric: str) -> Column:
        return F.max(when(col("campaign_id") == subjects.premium_campaign, col(metric)))

    return {
        "refund_outlier": lambda: select_result(
            patterns.check_refund_outlier(warehouse.product_days, period),
            "refund_rate",
            "portfolio_rate",
            product_id=subjects.refunded_product,
        ),
        "revenue_vs_margin": lambda: select_result(
            patterns.check_revenue_vs_margin(warehouse.product_days),
            "margin",
            "portfolio_margin",
            product_id=subjects.low_margin_product,
        ),
        "growth_vs_margin": lambda: select_result(
            patterns.check_growth_vs_margin(warehouse.product_days, period.year),
            f"margin_{period.year}",
            f"margin_{period.year - 1}",
            product_id=subjects.growing_product,
        ),
        "seasonality": check_seasonality,
        "diminishing_returns": lambda: select_result(
            patterns.check_diminishing_returns(warehouse.campaign_weekly_metrics),
            "high_cac",
            "moderate_cac",
            campaign_id=subjects.saturated_campaign,
        ),
        "cac_spike": lambda: select_result(
            patterns.check_cac_spike(warehouse.campaign_weekly_metrics),
            "new_customer_cac",
            "neighbour_cac",
            campaign_id=subjects.spiking_campaign,
            week_start=subjects.spike_week,
        ),
        "coupon_economics": check_coupon_economics,
        "cheap_acquisition": lambda: warehouse.acquisition_campaign_metrics.agg(
            get_cheap_metric("ltp_to_cac"),
            get_premium_metric("ltp_to_cac"),
            (get_cheap_metric("ltp_to_cac") < get_premium_metric("ltp_to_cac"))
            & (get_cheap_metric("cac") < get_premium_metric("cac")),
        ),
        "premium_ltp": lambda: warehouse.acquisition_campaign_metrics.agg(
            get_premium_metric("ltp"),
            get_cheap_metric("ltp"),
            get_premium_metric("ltp") > get_cheap_metric("ltp"),
        ),
    }
