"""Daily profit and loss (P&L) metrics and the business-level reports aggregated from them.

Contribution profit is profit before ads minus ad spend. Spend counts only on days (or product-days)
with sales unless `keep_idle_spend` is set; `ad_spend_reconciliation` reports the excluded spend.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, desc, explode, year

from marginloom.functions import measures
from marginloom.functions.dates import month_start
from marginloom.functions.money import (
    to_money,
    safe_divide,
    sum_money_columns,
    sum_cents_columns,
)
from marginloom.operators.relational import prefilter_by_keys, join_large_tables
from marginloom.settings import REPORTING_PERIOD

_REVENUE_COLUMNS = ("gross_revenue", "discounts", "refunds", "net_revenue")
_COST_COLUMNS = ("cogs", "amazon_fees")


def daily_business_metrics(
    orders: DataFrame, ads: DataFrame, keep_idle_spend: bool = False
) -> DataFrame:
    """Compute daily P&L for the whole business from `order_economics` and the ad table."""
    return _compute_pnl(orders, ads, ["date_day"], count("*"), keep_idle_spend).select(
        "date_day",
        *_REVENUE_COLUMNS,
        "orders",
        "units",
        measures.average_order_value().alias("average_order_value"),
        *_COST_COLUMNS,
        "ad_spend",
        "contribution_profit",
        measures.contribution_margin().alias("contribution_margin"),
        measures.tacos().alias("tacos"),
    )


def product_daily_metrics(
    lines: DataFrame, ads: DataFrame, keep_idle_spend: bool = False
) -> DataFrame:
    """Compute daily P&L per product from `line_economics` and the ads targeting each product.

    An order is counted once for each product it contains, so `orders` is not additive across products.
    """
    keys = ["date_day", "product_id"]
    return _compute_pnl(
        lines, ads, keys, count_distinct("order_id"), keep_idle_spend
    ).select(
        *keys,
        *_REVENUE_COLUMNS,
        "orders",
        "units",
        *_COST_COLUMNS,
        "profit_before_ads",
        "ad_spend",
        "attributed_sales",
        "contribution_profit",
        measures.contribution_margin().alias("contribution_margin"),
        measures.tacos().alias("tacos"),
        measures.acos().alias("acos"),
    )


def monthly_pnl(daily_metrics: DataFrame) -> DataFrame:
    """Compute monthly revenue, contribution profit and margin, deriving ratios from monthly totals."""
    monthly_totals = daily_metrics.groupBy(month_start("date_day").alias("month")).agg(
        *_period_total_aggs()
    )
    return monthly_totals.select(
        "month",
        year("month").alias("year"),
        "gross_revenue",
        "net_revenue",
        "contribution_profit",
        measures.contribution_margin().alias("contribution_margin"),
        "ad_spend",
        "refunds",
        "orders",
        measures.average_order_value().alias("aov"),
        measures.tacos().alias("tacos"),
    ).orderBy("month")


def kpi_snapshot(
    daily_metrics: DataFrame, since: date = REPORTING_PERIOD.year_start
) -> DataFrame:
    """Return one row of KPIs for dates on or after `since`. All values are null if no rows match."""
    totals = daily_metrics.where(col("date_day") >= since).agg(*_period_total_aggs())
    return totals.select(
        "gross_revenue",
        "net_revenue",
        "contribution_profit",
        measures.contribution_margin().alias("contribution_margin"),
        "orders",
        "units",
        measures.average_order_value().alias("aov"),
        measures.tacos().alias("tacos"),
    )


def annual_kpis(daily_metrics: DataFrame) -> DataFrame:
    """Compute annual totals, ratios and year-over-year changes."""
    amount_columns = ("gross_revenue", "net_revenue", "contribution_profit", "ad_spend")
    # Each day contributes to its own year's current totals and the next year's prior totals.
    calendar_year = year("date_day")
    annual_totals = (
        daily_metrics.withColumn(
            "year", explode(array(calendar_year, calendar_year + 1))
        )
        .groupBy("year")
        .agg(*measures.year_over_year_sums(col("year"), *amount_columns, "orders"))
        .where(col("current_orders").isNotNull())
    )
    profit_change = col("current_contribution_profit") - col(
        "prior_contribution_profit"
    )
    return annual_totals.select(
        "year",
        *[to_money(f"current_{name}").alias(name) for name in amount_columns],
        col("current_orders").alias("orders"),
        measures.contribution_margin("current_").alias("contribution_margin"),
        safe_divide("current_net_revenue", "current_orders").alias("aov"),
        safe_divide("current_ad_spend", "current_gross_revenue").alias("tacos"),
        measures.growth("current_gross_revenue", "prior_gross_revenue").alias(
            "gross_growth"
        ),
        measures.growth("current_net_revenue", "prior_net_revenue").alias("net_growth"),
        measures.growth("current_orders", "prior_orders").alias("orders_growth"),
        to_money(profit_change).alias("profit_change"),
        (
            measures.contribution_margin("current_")
            - measures.contribution_margin("prior_")
        ).alias("margin_change"),
    ).orderBy("year")


def latest_days(daily_metrics: DataFrame, days: int = 10) -> DataFrame:
    """Return the most recent days with sales, in descending date order."""
    return daily_metrics.orderBy(desc("date_day")).limit(days)


def find_lookback_start_date(
    orders: DataFrame, items: DataFrame, days: int = 10
) -> date | None:
    """Return a lower bound for the latest `days` dates with order lines, or None if there are no orders.

    Starts with the latest order dates and widens the lookback only if too few of them have items.
    """
    lookback_days = days
    while True:
        dates = (
            orders.select("order_date")
            .distinct()
            .orderBy(desc("order_date"))
            .limit(lookback_days)
        )
        date_count, start_date = dates.agg(count("*"), F.min("order_date")).first()
        if date_count < lookback_days:
            return start_date
        recent_orders = orders.where(col("order_date") >= start_date)
        order_ids = (
            prefilter_by_keys(items, recent_orders, ["order_id"])
            .select("order_id")
            .distinct()
        )
        matched = join_large_tables(
            recent_orders.select("order_id", "order_date").distinct(),
            order_ids,
            ["order_id"],
        )
        if matched.select("order_date").distinct().count() >= days:
            return start_date
        lookback_days *= 8


def _compute_pnl(
    sales: DataFrame,
    ads: DataFrame,
    keys: list[str],
    order_count: Column,
    keep_idle_spend: bool,
) -> DataFrame:
    sales_totals = (
        sales.withColumnRenamed("order_date", "date_day")
        .groupBy(keys)
        .agg(
            *sum_cents_columns(*_REVENUE_COLUMNS, *_COST_COLUMNS, "profit_before_ads"),
            order_count.alias("orders"),
            F.sum("units").alias("units"),
        )
    )
    ad_totals = ads.groupBy(keys).agg(
        *sum_money_columns("ad_spend", "attributed_sales")
    )
    return (
        join_large_tables(
            sales_totals, ad_totals, keys, "full" if keep_idle_spend else "left"
        )
        .fillna(0)
        .withColumn(
            "contribution_profit", to_money(col("profit_before_ads") - col("ad_spend"))
        )
    )


def _period_total_aggs() -> list[Column]:
    """Return the aggregates for period totals. Daily order counts are additive because each order has one date."""
    return [
        *sum_money_columns(
            "gross_revenue", "net_revenue", "contribution_profit", "ad_spend", "refunds"
        ),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
    ]
