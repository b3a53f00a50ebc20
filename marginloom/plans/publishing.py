"""Build and publish the store, SQL views, dashboard and insights from the raw tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from marginloom.jobs import catalog, dashboard, store
from marginloom.jobs.read_only_sql import run_query
from marginloom.jobs.refresh import RefreshJob
from marginloom.operators import acquisition, customers, insights, integrity, products
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.sources.scratch import checkpoint, new_scratch_path
from marginloom.warehouse import Warehouse

CATEGORY_PROFIT_BY_YEAR = """
SELECT p.category,
       year(m.date_day) AS year,
       count(DISTINCT m.product_id) AS products,
       CAST(sum(m.net_revenue) AS DECIMAL(22, 2)) AS net_revenue,
       CAST(sum(m.contribution_profit) AS DECIMAL(22, 2)) AS contribution_profit
FROM analytics.product_daily_metrics AS m
JOIN raw.dim_products AS p ON p.product_id = m.product_id
GROUP BY ALL
"""


def warehouse_build(
    spark: SparkSession, folder: str, output: str | None = None, by_day: bool = False
) -> DataFrame:
    """Rebuild the typed, compressed store and profile all of its columns."""
    output = output or new_scratch_path(spark, "store")
    store.build_store(spark, folder, output, by_day)
    return integrity.profile_columns(store.read_store_tables(spark, output))


def star_schema_build(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Write the 13-table star schema, register it for SQL queries and summarize its derived columns."""
    return store.build_star_schema(
        spark, folder, output or new_scratch_path(spark, "star-schema"), period
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each dimension and fact table."""
    return integrity.table_row_counts(store.read_store_tables(spark, folder))


def semantic_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Register the raw tables and semantic views for SQL queries, and return their row counts."""
    return catalog.count_view_rows(spark, folder)


def catalog_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw and semantic view column: data type, nulls and approximate distinct count."""
    return catalog.profile_views(spark, folder)


def published_views(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Materialize the nine semantic views as Parquet for downstream tools, and return their row counts."""
    output = output or new_scratch_path(spark, "published-views")
    return integrity.table_row_counts(catalog.materialize_views(spark, folder, output))


def adhoc_view_sql(
    spark: SparkSession, folder: str, statement: str = CATEGORY_PROFIT_BY_YEAR
) -> DataFrame:
    """Run a read-only SQL query against the views. Defaults to profit by category and year."""
    with catalog.views_of(spark, folder):
        return run_query(spark, statement)


def dashboard_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    brand: str = dashboard.DEFAULT_BRAND,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Write the dashboard's JSON snapshot to the file `output` and list its contents."""
    output = output or posixpath.join(
        new_scratch_path(spark, "dashboard"), "dashboard.json"
    )
    with Warehouse.staged(spark, folder) as warehouse:
        dashboard.export_dashboard(warehouse, output, brand, period)
    return dashboard.read_dashboard_contents(spark, output)


def full_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Build the store, resume in a second run to validate and export, and summarize all three steps."""
    output = output or new_scratch_path(spark, "refresh")
    RefreshJob(spark, folder, output, period=period).run(stop_after="build")
    resumed_job = RefreshJob(spark, folder, output, period=period)
    resumed_job.run()
    return resumed_job.summary()


def key_signals(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the highest-priority product and subscriber metrics."""
    with Warehouse.staged(spark, folder) as warehouse:
        warehouse.prepare("product_days", "order_economics")
        signals = insights.compute_key_signals(
            products.product_scorecard(
                warehouse.product_days, warehouse.products, period.year
            ),
            customers.customer_segments(warehouse.customer_lifetimes),
        )
        return checkpoint(signals)


def analyst_answers(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return metrics that answer recurring questions on margin, refunds, campaigns and subscribers."""
    with Warehouse.staged(spark, folder) as warehouse:
        warehouse.prepare("product_days", "customer_value")
        answers = insights.analyst_answers(
            products.product_scorecard(
                warehouse.product_days, warehouse.products, period.year
            ),
            acquisition.enrich_campaign_metrics(
                warehouse.acquisition_campaign_metrics, warehouse.campaigns
            ),
            customers.customer_segments(warehouse.customer_value),
        )
        return checkpoint(answers)


def recommended_actions(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Recommend actions on margins, refunds, ad spend and retention, highest value first."""
    with Warehouse.staged(spark, folder) as warehouse:
        warehouse.prepare("product_days", "customer_value", "campaign_weekly_metrics")
        actions = insights.recommend_actions(
            warehouse.product_days,
            warehouse.products,
            warehouse.campaign_weekly_metrics,
            acquisition.enrich_campaign_metrics(
                warehouse.acquisition_campaign_metrics, warehouse.campaigns
            ),
            warehouse.customer_value,
            period.year,
        )
        return checkpoint(actions)
