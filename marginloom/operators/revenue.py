"""Revenue, refunds and fees aggregated by reporting dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from marginloom.functions import measures
from marginloom.functions.dates import month_start, period_start
from marginloom.functions.money import safe_divide, sum_money, sum_cents_columns
from marginloom.operators.calendar import with_event
from marginloom.operators.lines import convert_cents_to_dollars, sum_by
from marginloom.operators.relational import deduplicate_with_counts, join_large_tables


def compute_product_daily_sales(lines: DataFrame) -> DataFrame:
    """Sum the `line_economics` amounts by `date_day` and product, excluding advertising."""
    return convert_cents_to_dollars(
        sum_by(lines, col("order_date").alias("date_day"), "product_id")
    )


def revenue_metrics(
    items: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute revenue, orders, units, average order value and COGS by date, product, customer and event.

    `item_economics` rows are pre-aggregated per order, so order counts need no distinct count. Ad spend
    is excluded because it cannot be attributed to orders.
    """
    revenue_columns = ("gross_revenue", "discounts", "refunds", "net_revenue")
    additive_columns = [
        "units",
        *(f"{name}_cents" for name in (*revenue_columns, "cogs")),
    ]

    def build_entry(dimension: str, value_column: str) -> Column:
        return struct(
            lit(dimension).alias("dimension"),
            col(value_column).cast("string").alias("value"),
            *additive_columns,
        )

    # Each order gets one entry per product, regardless of how many lines or duplicates it has.
    order_totals = (
        sum_by(items, "order_id", "product_id")
        .groupBy("order_id")
        .agg(
            *[F.sum(name).alias(name) for name in additive_columns],
            collect_list(build_entry("product", "product_id")).alias("products"),
        )
    )
    order_headers = deduplicate_with_counts(
        orders.select("order_id", "customer_id", "order_date"), "order_id"
    )
    order_level_entries = array(
        build_entry("date", "order_date"),
        build_entry("customer", "customer_id"),
        build_entry("event", "event_name"),
    )
    totals = (
        with_event(
            join_large_tables(order_totals, order_headers, ["order_id"]),
            "order_date",
            events,
        )
        .select("copies", inline(concat(order_level_entries, "products")))
        .groupBy("dimension", col("value").alias("dimension_value"))
        .agg(
            count("*").alias("orders"),
            *[
                F.sum(col(name) * col("copies")).alias(name)
                for name in additive_columns
            ],
        )
    )
    aov = measures.average_order_value().alias("aov")
    return convert_cents_to_dollars(totals).select(
        "dimension", "dimension_value", *revenue_columns, "orders", "units", aov, "cogs"
    )


def compute_revenue_by_order_type(
    orders: DataFrame, first_orders: DataFrame
) -> DataFrame:
    """Aggregate `order_economics` by month and order type: `new`, `renewal`, `returning` or `guest`.

    This shows how much revenue comes from customer acquisition versus repeat business.
    """
    first_order_flags = first_orders.select("order_id", lit(True).alias("is_first"))
    order_type = (
        when(col("customer_id").isNull(), "guest")
        .when(col("is_first"), "new")
        .when(col("is_subscription_order"), "renewal")
        .otherwise("returning")
    )
    month_total = F.sum("net_revenue").over(Window.partitionBy("month"))
    return (
        join_large_tables(orders, first_order_flags, ["order_id"], "left")
        .groupBy(
            month_start("order_date").alias("month"), order_type.alias("order_type")
        )
        .agg(
            count("*").alias("orders"),
            *sum_cents_columns("net_revenue", "profit_before_ads"),
        )
        .withColumns(
            {
                "aov": measures.average_order_value(),
                "share_of_month": safe_divide("net_revenue", month_total),
            }
        )
    )


def cash_basis_refunds(
    refunds: DataFrame, grain: str = "month", group_by: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Aggregate refunds by the period they were paid in, rather than the order period. All rows are included."""
    return refunds.groupBy(
        period_start("refund_date", grain).alias(grain), *group_by
    ).agg(count("*").alias("refund_rows"), sum_money("refund_amount").alias("refunds"))


def summarize_refund_reasons(refunds: DataFrame) -> DataFrame:
    """Aggregate refunds by product, quarter and reason, with each reason's share of the product's quarterly total.

    Reasons are trimmed and lowercased. Null or empty reasons become `unspecified`.
    """
    reason = coalesce(nullif(lower(trim("refund_reason")), lit("")), lit("unspecified"))
    reason_totals = cash_basis_refunds(
        refunds.withColumn("reason", reason), "quarter", ("product_id", "reason")
    )
    quarter_total = F.sum("refunds").over(Window.partitionBy("quarter", "product_id"))
    return reason_totals.withColumn(
        "share_of_refunds", safe_divide("refunds", quarter_total)
    )


def fee_breakdown(
    fees: DataFrame, group_by: Sequence[str] = ("fee_date", "product_id", "fee_type")
) -> DataFrame:
    """Aggregate marketplace fees as billed, including credits and fees with no matching order line."""
    return fees.groupBy(*group_by).agg(
        count("*").alias("fee_rows"), sum_money("fee_amount").alias("amazon_fees")
    )
