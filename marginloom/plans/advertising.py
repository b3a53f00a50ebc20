"""Reports and jobs for advertising spend and performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.jobs.ad_reports import load_report_lines, merge_report_lines
from marginloom.jobs.derived_tables import build_acquisitions
from marginloom.operators import acquisition, advertising
from marginloom.sources.scratch import new_scratch_path
from marginloom.warehouse import Warehouse


def campaign_weekly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly spend and attribution metrics for each campaign."""
    return Warehouse(spark, folder).campaign_weekly_metrics


def ad_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute return on ad spend and cost per new customer by campaign, product, channel and date."""
    warehouse = Warehouse(spark, folder)
    return advertising.ad_efficiency(warehouse.ads, warehouse.campaigns)


def spend_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return data points of weekly spend versus cost per new customer for each campaign."""
    return advertising.spend_curve(Warehouse(spark, folder).campaign_weekly_metrics)


def spend_threshold_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag campaign weeks that reached the spend threshold and report the excess spend."""
    return advertising.spend_threshold_flags(
        Warehouse(spark, folder).campaign_weekly_metrics
    )


def nearest_threshold_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return the week in which each campaign's spend was closest to the threshold."""
    return advertising.nearest_threshold_week(
        Warehouse(spark, folder).campaign_weekly_metrics
    )


def allocate_acquisition_cost(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Allocate ad spend to customers as acquisition cost and write the result."""
    return build_acquisitions(
        spark, folder, output or new_scratch_path(spark, "acquisitions")
    )


def ad_spend_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each campaign's monthly spend, including spend with no acquisitions or no sales."""
    warehouse = Warehouse(spark, folder)
    return acquisition.ad_spend_reconciliation(
        warehouse.ads, warehouse.customers, warehouse.items, warehouse.orders
    )


def acquisition_channel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute acquisition cost and return per paid customer, by channel."""
    return Warehouse(spark, folder).acquisition_channel_metrics


def acquisition_campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute acquisition cost and return per customer, by campaign."""
    return Warehouse(spark, folder).acquisition_campaign_metrics


def channel_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank paid channels by return on acquisition cost, highest first."""
    return acquisition.channel_ranking(
        Warehouse(spark, folder).acquisition_channel_metrics
    )


def campaign_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank campaigns by return on acquisition cost, highest first, and flag those that recover their cost."""
    warehouse = Warehouse(spark, folder)
    return acquisition.campaign_ranking(
        warehouse.acquisition_campaign_metrics, warehouse.campaigns
    )


def top_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five campaigns by return on acquisition cost."""
    warehouse = Warehouse(spark, folder)
    return acquisition.get_top_campaigns(
        warehouse.acquisition_campaign_metrics, warehouse.campaigns
    )


def ad_report_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write ad platform report lines as typed rows and quarantine malformed lines."""
    lines = Warehouse(spark, folder).ad_report_lines
    return load_report_lines(lines, output or new_scratch_path(spark, "ad-reports"))


def ad_performance_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest report line for each day, campaign and product into the ad table."""
    warehouse = Warehouse(spark, folder)
    output = output or new_scratch_path(spark, "ad-performance")
    return (
        merge_report_lines(warehouse.ads, warehouse.ad_report_lines, output)
        .read()
        .drop("received_at")
    )
