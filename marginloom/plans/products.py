"""Product revenue and profitability analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.operators import baskets, lines, products
from marginloom.operators.relational import deduplicate
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.warehouse import Warehouse


def product_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's daily P&L, including the spend on ads targeting that product."""
    return Warehouse(spark, folder).product_daily_metrics


def product_scorecard(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return all-time revenue, profit and refunds per product, with year-over-year growth and margin change."""
    warehouse = Warehouse(spark, folder)
    return products.product_scorecard(
        warehouse.product_days, warehouse.products, period.year
    )


def revenue_leaders(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the top seven products by revenue, with any issues flagged."""
    return products.revenue_leaders(product_scorecard(spark, folder, period))


def best_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the product with the highest contribution profit."""
    return products.get_most_profitable_product(product_scorecard(spark, folder))


def top_sku_in_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most profitable product for each month."""
    warehouse = Warehouse(spark, folder)
    return products.top_sku_in_month(warehouse.product_days, warehouse.products)


def margin_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's margin alongside its refund and advertising metrics."""
    return products.margin_diagnosis(Warehouse(spark, folder).product_days)


def product_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by lowest margin and by revenue to identify high-revenue, low-margin products."""
    return products.product_risk(Warehouse(spark, folder).product_days)


def product_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue and margin by product and year."""
    return products.product_yearly_trend(Warehouse(spark, folder).product_days)


def margin_bridge(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Decompose each product's margin change into COGS, fee and advertising effects."""
    return products.margin_bridge(Warehouse(spark, folder).product_days, period.year)


def basket_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-purchase frequency, lift and earnings for each product pair."""
    warehouse = Warehouse(spark, folder)
    charges = lines.item_charges(
        warehouse.refunds, warehouse.fees, warehouse.cogs, once=True
    )
    items = lines.item_economics(deduplicate(warehouse.items, "order_item_id"), charges)
    return baskets.compute_basket_affinity(items, warehouse.orders)
