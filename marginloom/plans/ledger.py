"""Order tables at standard prices and rates, and variances from the recorded amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.jobs.derived_tables import correct_order_headers
from marginloom.jobs.standard_ledger import build_ledger, summarize_ledger
from marginloom.operators import ledger
from marginloom.sources.scratch import new_scratch_path
from marginloom.warehouse import Warehouse


def price_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Price each order line using list prices and standard discounts and coupons."""
    warehouse = Warehouse(spark, folder)
    coupon_orders = ledger.get_coupon_orders(
        warehouse.orders, warehouse.customers, warehouse.campaigns
    )
    priced_lines = ledger.build_priced_lines(
        warehouse.items,
        warehouse.orders,
        warehouse.products,
        warehouse.events,
        coupon_orders,
    )
    return priced_lines.select(warehouse.items.columns)


def item_cogs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute standard COGS for each order line, adjusted for inflation to the order year."""
    warehouse = Warehouse(spark, folder)
    return ledger.compute_item_cogs(
        ledger.build_catalog_lines(
            warehouse.items, warehouse.orders, warehouse.products
        )
    )


def marketplace_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute marketplace fees for each order line from the rate card."""
    warehouse = Warehouse(spark, folder)
    return ledger.compute_marketplace_fees(
        ledger.build_catalog_lines(
            warehouse.items, warehouse.orders, warehouse.products
        )
    )


def fee_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Find marketplace fees that differ from the rate card or were never billed."""
    warehouse = Warehouse(spark, folder)
    return ledger.fee_variance(
        warehouse.items, warehouse.orders, warehouse.products, warehouse.fees
    )


def value_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the outstanding refund balance for each returned order line."""
    warehouse = Warehouse(spark, folder)
    return ledger.value_refunds(warehouse.refunds, warehouse.items, warehouse.orders)


def order_headers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write order headers reconciled with their lines, and return those that were corrected."""
    return correct_order_headers(
        spark, folder, output or new_scratch_path(spark, "order-headers")
    )


def order_ledger_build(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the five order tables at standard prices and rates, and return monthly totals."""
    output = output or new_scratch_path(spark, "standard-ledger")
    build_ledger(spark, folder, output)
    return summarize_ledger(spark, output)
