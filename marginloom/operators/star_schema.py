"""The star schema: eleven raw tables with their derived columns, plus two derived tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marginloom.operators import acquisition, calendar, customers, subscriptions
from marginloom.operators.relational import join_large_tables
from marginloom.settings import REPORTING_PERIOD, Period

DERIVED_COLUMNS = {
    "dim_customers": ("first_product_id", "subscription_status", "acquisition_event"),
    "fact_orders": ("new_vs_returning", "event_name"),
    "fact_subscriptions": ("status_at_end",),
}


def drop_derived_columns(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Drop the columns added by `star_schema` from each table."""
    return {
        name: df.drop(*DERIVED_COLUMNS.get(name, ())) for name, df in tables.items()
    }


def star_schema(
    tables: Mapping[str, DataFrame], period: Period = REPORTING_PERIOD
) -> dict[str, DataFrame]:
    """Add `DERIVED_COLUMNS` to the tables, preserving all rows, and build the calendar and acquisition tables."""
    tables = drop_derived_columns(tables)
    raw_customers, orders, raw_subscriptions = (
        tables[name] for name in DERIVED_COLUMNS
    )
    events = tables["dim_events"]
    items = tables["fact_order_items"]
    ads = tables["fact_ad_performance"]
    customer_dim = customers.customer_dimension(
        raw_customers, orders, items, raw_subscriptions, events, period.end
    )
    customer_attributes = customer_dim.select(
        "customer_id", *DERIVED_COLUMNS["dim_customers"]
    )
    enriched_orders = calendar.with_event(
        customers.with_new_or_returning(orders), "order_date", events
    )
    return tables | {
        "dim_calendar": calendar.calendar_dimension(events, period),
        "dim_customers": join_large_tables(
            raw_customers, customer_attributes, ["customer_id"], "left"
        ),
        "fact_customer_acquisition": acquisition.allocate_acquisition_cost(
            raw_customers, ads
        ),
        "fact_orders": enriched_orders.drop("event_type"),
        "fact_subscriptions": raw_subscriptions.withColumn(
            "status_at_end", subscriptions.status_as_of(period.end)
        ),
    }
