"""Build tables that enrich or correct the raw data: calendar, acquisitions, customers and order headers."""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginloom.operators import acquisition, calendar, customers, ledger
from marginloom.settings import AS_OF, Period
from marginloom.sources.files import validate_output_path
from marginloom.sources.keyed_table import KeyedTable
from marginloom.sources.parquet import write_table
from marginloom.sources.schemas import conform_to_schema
from marginloom.sources.scratch import staged
from marginloom.warehouse import Warehouse


def build_calendar(
    spark: SparkSession, source: str, output: str, start: date, end: date
) -> DataFrame:
    """Write and return `dim_calendar` for dates from `start` to `end`. `end` must not precede `start`."""
    calendar_df = calendar.calendar_dimension(
        Warehouse(spark, source).events, Period(start, end)
    )
    return write_table(calendar_df, output, "dim_calendar")


def build_acquisitions(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write and return `fact_customer_acquisition`."""
    warehouse = Warehouse(spark, source)
    acquisitions_df = acquisition.allocate_acquisition_cost(
        warehouse.customers, warehouse.ads
    )
    return write_table(acquisitions_df, output, "fact_customer_acquisition")


def update_customers(
    spark: SparkSession, source: str, output: str, as_of: date = AS_OF
) -> KeyedTable:
    """Upsert new and changed customers into the customer table. Skip the write if there are no changes."""
    warehouse = Warehouse(spark, source)
    customers_df = customers.customer_dimension(
        warehouse.customers,
        warehouse.orders,
        warehouse.items,
        warehouse.subscriptions,
        warehouse.events,
        as_of,
    )
    target_table = KeyedTable(
        spark, posixpath.join(output, "customers"), ["customer_id"]
    )
    if not target_table.versions():
        target_table.upsert(customers_df)
        return target_table
    with staged(customers_df.subtract(target_table.read())) as changed_df:
        if not changed_df.isEmpty():
            target_table.upsert(changed_df)
    return target_table


def correct_order_headers(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write `fact_orders` with totals recomputed from line items, then write and return `order_corrections`."""
    validate_output_path(spark, source, output)
    warehouse = Warehouse(spark, source)
    with staged(
        ledger.rebuild_order_headers(warehouse.orders, warehouse.items)
    ) as headers_df:
        write_table(conform_to_schema(headers_df, "fact_orders"), output, "fact_orders")
        corrections_df = headers_df.where("is_corrected").select(
            "order_id", "order_date", *ledger.HEADER_TOTALS
        )
        return write_table(corrections_df, output, "order_corrections")
