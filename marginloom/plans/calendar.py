"""Reports and jobs for the calendar dimension and business events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.jobs.derived_tables import build_calendar
from marginloom.operators import calendar
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.sources.scratch import new_scratch_path
from marginloom.warehouse import Warehouse


def calendar_dimension(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Write the calendar dimension: one row per day with its month, week, weekday and event."""
    output = output or new_scratch_path(spark, "calendar")
    return build_calendar(spark, folder, output, period.start, period.end)


def tag_events(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each order with the event active on its order date, if any."""
    warehouse = Warehouse(spark, folder)
    return calendar.tag_events(warehouse.orders, warehouse.events)


def active_days(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the dates on which each campaign was active and each product was available."""
    warehouse = Warehouse(spark, folder)
    return calendar.explode_active_days(warehouse.campaigns, warehouse.products, period)


def event_impact(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the impact of each sales event, stockout or outage on daily revenue and profit."""
    warehouse = Warehouse(spark, folder)
    return calendar.event_impact(
        warehouse.daily_business_metrics, warehouse.events, period
    )
