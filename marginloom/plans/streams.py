"""Streaming plans that process all available input. Reusing `output` resumes the previous run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginloom.sources.scratch import new_scratch_path
from marginloom.streaming.advertising import SpendGuardrail
from marginloom.streaming.charges import FeeSettlement, RefundRestatement
from marginloom.streaming.line_ledger import LineLedger
from marginloom.streaming.orders import CustomerRevenue, DailySales


def stream_daily_sales(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate sales by day and channel, handling late-arriving and duplicate orders."""
    return DailySales(
        spark, folder, output or new_scratch_path(spark, "daily-sales")
    ).catch_up()


def stream_customer_value(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each customer's cumulative orders and revenue, plus revenue in their first 90 days."""
    return CustomerRevenue(
        spark, folder, output or new_scratch_path(spark, "customer-revenue")
    ).catch_up()


def stream_refund_restatement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the order dates and products whose net revenue was reduced by subsequent refunds."""
    return RefundRestatement(
        spark, folder, output or new_scratch_path(spark, "restatements")
    ).catch_up()


def stream_fee_settlement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return order lines with marketplace fees still pending."""
    return FeeSettlement(
        spark, folder, output or new_scratch_path(spark, "fee-settlement")
    ).catch_up()


def stream_spend_guardrail(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the campaign weeks that have reached the spend cap."""
    return SpendGuardrail(
        spark, folder, output or new_scratch_path(spark, "spend-guardrail")
    ).catch_up()


def stream_line_ledger(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Track each order line's profit to date, allowing items, orders and charges to arrive out of order."""
    return LineLedger(
        spark, folder, output or new_scratch_path(spark, "line-ledger")
    ).catch_up()
