"""Business-wide profit and revenue reporting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marginloom.concurrency import run_concurrently
from marginloom.jobs.daily_profit import DailyProfit, split_batches_by_date
from marginloom.jobs.month_end import close_months
from marginloom.operators import closing, customers, growth, lines, profit, revenue
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.sources.scratch import checkpoint, new_scratch_path
from marginloom.warehouse import Warehouse


def order_item_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's profit after refunds, marketplace fees and COGS."""
    return Warehouse(spark, folder).order_item_economics


def daily_business_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the P&L for each day with sales, including profit after ad spend."""
    return Warehouse(spark, folder).daily_business_metrics


def monthly_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue, contribution profit and margin."""
    return profit.monthly_pnl(Warehouse(spark, folder).daily_business_metrics)


def kpi_snapshot(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the reporting year's headline KPIs as a single row."""
    warehouse = Warehouse(spark, folder)
    ytd_warehouse = warehouse.replacing(
        {"fact_orders": warehouse.orders.where(col("order_date") >= period.year_start)}
    )
    return profit.kpi_snapshot(ytd_warehouse.daily_business_metrics, period.year_start)


def annual_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute annual totals and ratios with year-over-year changes."""
    return profit.annual_kpis(Warehouse(spark, folder).daily_business_metrics)


def latest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily P&L for the last ten days with sales."""
    warehouse = Warehouse(spark, folder)
    start_date = profit.find_lookback_start_date(warehouse.orders, warehouse.items)
    recent_warehouse = warehouse.for_orders(
        warehouse.orders.where(col("order_date") >= start_date)
    )
    ads = warehouse.ads.where(col("date_day") >= start_date)
    return profit.latest_days(
        profit.daily_business_metrics(recent_warehouse.order_economics, ads)
    )


def revenue_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue, orders, units and COGS for each date, product, customer and event."""
    warehouse = Warehouse(spark, folder)
    items = lines.item_economics(
        warehouse.items, lines.item_charges(warehouse.refunds, cogs=warehouse.cogs)
    )
    return revenue.revenue_metrics(items, warehouse.orders, warehouse.events)


def revenue_by_order_type(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly revenue into new-customer orders, renewals and other repeat orders."""
    warehouse = Warehouse(spark, folder)
    return revenue.compute_revenue_by_order_type(
        warehouse.order_economics, customers.get_first_orders(warehouse.orders)
    )


def period_over_period(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute period-over-period net revenue growth for complete days, weeks, months and years."""
    warehouse = Warehouse(spark, folder)
    order_lines = lines.line_economics(warehouse.item_revenue, warehouse.orders)
    # Every order line has a product, so a null product is enough to identify the overall series.
    return growth.period_over_period(
        revenue.compute_product_daily_sales(order_lines), period=period
    ).drop("is_overall")


def metric_growth(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute growth in profit, margin, order value and ad efficiency between consecutive full periods."""
    with Warehouse.staged(spark, folder) as warehouse:
        business_metrics, product_metrics = (
            warehouse.daily_business_metrics,
            warehouse.product_daily_metrics,
        )
        business_metrics, product_metrics = run_concurrently(
            spark, checkpoint, [business_metrics, product_metrics]
        )
    return growth.metric_growth(
        business_metrics,
        product_metrics,
        warehouse.ads,
        warehouse.campaigns,
        period=period,
    )


def month_end_close(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write monthly profit by booking date, reconciled to the cent with reported profit."""
    return close_months(
        Warehouse(spark, folder), output or new_scratch_path(spark, "month-end")
    )


def refund_reserve(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate future refunds by product and month of sale."""
    warehouse = Warehouse(spark, folder)
    return closing.estimate_refund_reserve(
        warehouse.items, warehouse.orders, warehouse.refunds, period.end
    )


def cash_basis_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate refunds by product and payment month for cash-basis accounting."""
    return revenue.cash_basis_refunds(Warehouse(spark, folder).refunds)


def refund_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize refund reasons by product and quarter to separate defects from change-of-mind returns."""
    return revenue.summarize_refund_reasons(Warehouse(spark, folder).refunds)


def fee_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate billed marketplace fees by day, product and fee type."""
    return revenue.fee_breakdown(Warehouse(spark, folder).fees)


def daily_pnl_incremental(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Update daily P&L at the last two month ends and to date; return the days each batch adds or restates."""
    cutoff_dates = [
        period.last_months(2) - timedelta(1),
        period.last_months(1) - timedelta(1),
        date.max,
    ]
    daily_profit = DailyProfit(spark, output or new_scratch_path(spark, "daily-profit"))
    daily_profit.catch_up(split_batches_by_date(Warehouse(spark, folder), cutoff_dates))
    return daily_profit.history()
