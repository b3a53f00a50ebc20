"""Export the dashboard snapshot: nine reports in a single JSON file for a static front end."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat_ws,
    desc_nulls_last,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from marginloom.concurrency import run_concurrently
from marginloom.operators import (
    acquisition,
    advertising,
    calendar,
    cohorts,
    customers,
    products,
    profit,
)
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.sources import json_document
from marginloom.sources.scratch import scratch_folder
from marginloom.warehouse import Warehouse

DEFAULT_BRAND = "Online store"


@dataclass(frozen=True)
class Section:
    """Label columns, primary metric column and sort order for one JSON array in the snapshot."""

    label: tuple[str, ...]
    amount: str | None = None
    largest_first: bool = False

    def order(self) -> list[Column]:
        """Return the sort keys, nulls last: amount descending if `largest_first` is set, then label."""
        amount_sort_keys = [desc_nulls_last(self.amount)] if self.largest_first else []
        return [*amount_sort_keys, *map(asc_nulls_last, self.label)]


SECTIONS = {
    "monthly": Section(("month",), "contribution_profit"),
    "products": Section(("product_id",), "gross_revenue", largest_first=True),
    "customerSegments": Section(("customer_type",), "ltv_90d"),
    "channels": Section(("channel",), "ltp_to_cac", largest_first=True),
    "campaigns": Section(("campaign_id",), "ltp_to_cac", largest_first=True),
    "spendCurve": Section(("week_start",), "ad_spend"),
    "cohorts": Section(("cohort_month", "month_number"), "retention_rate"),
    "events": Section(("start_date", "event_id")),
}


def export_dashboard(
    warehouse: Warehouse,
    path: str,
    brand: str = DEFAULT_BRAND,
    period: Period = REPORTING_PERIOD,
) -> None:
    """Write `meta`, the KPI `snapshot` and all sections to `path`, overwriting the previous export.

    Pass a staged warehouse, since the reports share the same few views.
    """
    spark = warehouse.spark
    report_builders = _get_report_builders(warehouse, period)
    meta = {
        "brand": brand,
        "period": f"{period.start} / {period.end}",
        "currency": "USD",
    }
    with scratch_folder(spark, "dashboard") as scratch_dir:

        def render_report(name: str) -> json_document.JsonFragments:
            if name not in SECTIONS:
                return json_document.render_object(report_builders[name]())
            sorted_df = report_builders[name]().orderBy(SECTIONS[name].order())
            return json_document.render_array(
                sorted_df, posixpath.join(scratch_dir, name)
            )

        rendered_reports = dict(
            zip(
                report_builders,
                run_concurrently(spark, render_report, report_builders),
                strict=True,
            )
        )
        json_document.write_document(
            spark, path, {"meta": json_document.render_value(meta), **rendered_reports}
        )


def read_dashboard_contents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per exported array element: `section`, 1-based `row_position`, `label` and `amount`."""
    return (
        _read_sections(spark, path)
        .select("section", posexplode("elements").alias("index", "element"))
        .select(
            "section",
            (col("index") + 1).cast("long").alias("row_position"),
            "element.*",
        )
    )


def read_section_lengths(spark: SparkSession, path: str) -> DataFrame:
    """Return the `length` of each `section` in an export."""
    return _read_sections(spark, path).select(
        "section", size("elements").cast("long").alias("length")
    )


def _get_report_builders(
    warehouse: Warehouse, period: Period
) -> dict[str, Callable[[], DataFrame]]:
    """Return lazy report builders, so each report waits for its upstream views in its own thread."""
    return {
        "snapshot": lambda: profit.kpi_snapshot(
            warehouse.daily_business_metrics, period.year_start
        ),
        "monthly": lambda: profit.monthly_pnl(warehouse.daily_business_metrics),
        "products": lambda: products.product_scorecard(
            warehouse.product_days, warehouse.products, period.year
        ),
        "customerSegments": lambda: customers.customer_segments(
            warehouse.customer_value
        ),
        "channels": lambda: acquisition.channel_ranking(
            warehouse.acquisition_channel_metrics
        ),
        "campaigns": lambda: acquisition.campaign_ranking(
            warehouse.acquisition_campaign_metrics, warehouse.campaigns
        ),
        "spendCurve": lambda: advertising.spend_curve(
            advertising.filter_top_spend_campaign(warehouse.campaign_weekly_metrics)
        ),
        "cohorts": lambda: cohorts.filter_cohort_window(
            warehouse.cohort_monthly_retention, period
        ),
        "events": lambda: calendar.build_event_timeline(warehouse.events),
    }


def _read_sections(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per section with the label and amount of each element, ignoring other fields."""

    def build_section_ddl(name: str, section: Section) -> str:
        fields = [f"{col_name}: string" for col_name in section.label]
        fields += [f"{section.amount}: double"] if section.amount else []
        return f"{name} array<struct<{', '.join(fields)}>>"

    def summarize_section(name: str, section: Section) -> Column:
        def summarize_element(element: Column) -> Column:
            label_cols = [element[col_name] for col_name in section.label]
            label = (
                concat_ws("/", *label_cols) if len(label_cols) > 1 else label_cols[0]
            )
            amount = (
                element[section.amount] if section.amount else lit(None).cast("double")
            )
            return struct(label.alias("label"), amount.alias("amount"))

        return struct(
            lit(name).alias("section"),
            transform(name, summarize_element).alias("elements"),
        )

    schema = ", ".join(build_section_ddl(*section) for section in SECTIONS.items())
    dashboard_df = spark.read.json(path, schema=schema, multiLine=True, mode="FAILFAST")
    return dashboard_df.select(
        inline(array([summarize_section(*section) for section in SECTIONS.items()]))
    )
