"""Month-end close: profit by booking date and refund reserve estimates.

Duplicate rows are counted once, except in the reported profit that the close reconciles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    datediff,
    desc,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zeroifnull,
)

from marginloom.functions.dates import month_start
from marginloom.functions.money import to_cents, from_cents
from marginloom.operators.lines import convert_cents_to_dollars, sum_by
from marginloom.operators.relational import (
    deduplicate_with_counts,
    join_large_tables,
    union_by_name,
    join_orders,
)
from marginloom.settings import AS_OF

# Adjustment columns that reconcile reported profit to booked profit, mapped to their signs.
ADJUSTMENTS = {
    "copies_effect": 1,
    "charges_moved_out": 1,
    "charges_moved_in": -1,
    "unlinked_charges": -1,
    "idle_ad_spend": -1,
}


def build_dated_sales_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join deduplicated items to their orders, returning product, order date and `sales_cents`.

    `times_reported` is the number of times reports count the item, including duplicates.
    """
    headers = orders.groupBy("order_id", "order_date").agg(count("*").alias("headers"))
    return join_orders(deduplicate_with_counts(items, "order_item_id"), headers).select(
        "order_item_id",
        "product_id",
        "order_date",
        to_cents("net_revenue_before_refunds").alias("sales_cents"),
        (col("copies") * col("headers")).alias("times_reported"),
    )


def month_end_close(
    lines: DataFrame,
    refunds: DataFrame,
    fees: DataFrame,
    cogs: DataFrame,
    ads: DataFrame,
) -> DataFrame:
    """Reconcile `reported_profit` to `booked_profit` for each month with sales, charges or ads.

    `lines` is the output of `build_dated_sales_lines`. The `ADJUSTMENTS` columns itemize the difference.
    Reported profit assigns refunds, fees and COGS to the order month, while booked profit uses each
    charge's own date. Booked profit also includes unmatched charges and ad spend on days without sales.
    """
    charges = union_by_name(
        df.groupBy(
            f"{charge_type}_id",
            "order_item_id",
            f"{charge_type}_date",
            f"{charge_type}_amount",
        )
        .count()
        .select(
            "order_item_id",
            month_start(f"{charge_type}_date").alias("booked_in"),
            to_cents(f"{charge_type}_amount").alias("once_cents"),
            (to_cents(f"{charge_type}_amount") * col("count")).alias("stored_cents"),
        )
        for df, charge_type in ((refunds, "refund"), (fees, "fee"), (cogs, "cogs"))
    )
    # Pre-aggregate to one row per item and month for the join. A null month represents the sale itself.
    entries = union_by_name(
        [sum_by(charges, "order_item_id", "booked_in"), lines.select("order_item_id")]
    )

    order_date = col("order_date")
    booking_month = col("booked_in")
    sales = when(booking_month.isNull(), col("sales_cents")).otherwise(0)
    deduplicated_charges = zeroifnull("once_cents")
    raw_charges = zeroifnull("stored_cents")
    reported_profit = (sales - raw_charges) * col("times_reported")
    cross_month_charges = when(
        month_start(order_date) != booking_month, deduplicated_charges
    )
    order_amounts = {
        "reported_profit": reported_profit,
        "copies_effect": sales - deduplicated_charges - reported_profit,
        "charges_moved_out": cross_month_charges,
        "booked_profit": sales,
    }
    booking_amounts = {
        "charges_moved_in": cross_month_charges,
        "unlinked_charges": when(order_date.isNull(), deduplicated_charges),
        "booked_profit": -deduplicated_charges,
    }

    def build_posting(
        posting_date: Column, has_sales: bool, amounts: dict[str, Column]
    ) -> Column:
        columns = [
            amounts.get(name, lit(0)).alias(f"{name}_cents")
            for name in order_amounts | booking_amounts
        ]
        return struct(
            posting_date.alias("date_day"), lit(int(has_sales)).alias("lines"), *columns
        )

    postings = join_large_tables(entries, lines, ["order_item_id"], "left").select(
        inline(
            array(
                build_posting(order_date, True, order_amounts),
                build_posting(booking_month, False, booking_amounts),
            )
        )
    )
    ad_postings = ads.select("date_day", to_cents("ad_spend").alias("ad_spend_cents"))
    spend = col("ad_spend_cents")
    idle_spend = when(col("lines") == 0, spend).otherwise(0)
    daily_totals = (
        sum_by(
            union_by_name([postings, ad_postings]).where(col("date_day").isNotNull()),
            "date_day",
        )
        .fillna(0)
        .withColumns(
            {
                "reported_profit_cents": col("reported_profit_cents")
                - (spend - idle_spend),
                "idle_ad_spend_cents": idle_spend,
                "booked_profit_cents": col("booked_profit_cents") - spend,
            }
        )
    )
    monthly_totals = convert_cents_to_dollars(
        sum_by(daily_totals, month_start("date_day").alias("month"))
    )
    return monthly_totals.select(
        "month", "reported_profit", *ADJUSTMENTS, "booked_profit"
    )


def unexplained_profit() -> Column:
    """Return the residual between a month's booked and reported profit after applying `ADJUSTMENTS`."""
    total_adjustments = sum(col(name) * sign for name, sign in ADJUSTMENTS.items())
    return col("booked_profit") - col("reported_profit") - total_adjustments


def estimate_refund_reserve(
    items: DataFrame, orders: DataFrame, refunds: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Return `sales`, `refunds_paid`, `reserve` and expected net revenue per product and order month.

    A product's refund rate at a lag of N days is measured on sales lines that are at least N days old.
    A line's reserve is its sales multiplied by the sum of the rates for lags it has not yet reached.
    Orders and refunds dated after `as_of` are ignored.
    """
    # Aggregate by day first so each item's collected list has at most one entry per day.
    item_refunds = (
        refunds.where(col("refund_date") <= as_of)
        .select("refund_id", "order_item_id", "refund_date", "refund_amount")
        .distinct()
        .groupBy("order_item_id", "refund_date")
        .agg(F.sum(to_cents("refund_amount")).alias("cents"))
        .groupBy("order_item_id")
        .agg(
            F.sum("cents").alias("paid"),
            collect_list(struct("refund_date", "cents")).alias("payments"),
        )
    )

    def build_entry(days: Column, **amounts: Column) -> Column:
        columns = [
            amounts.get(name, lit(0)).alias(f"{name}_cents")
            for name in ("sales", "paid", "at_lag")
        ]
        return struct(days.alias("days"), *columns)

    def build_refund_entry(payment: Column) -> Column:
        lag_days = greatest(datediff(payment["refund_date"], "order_date"), lit(0))
        return build_entry(lag_days, at_lag=payment["cents"])

    sale_entry = build_entry(
        datediff(lit(as_of), "order_date"), sales=col("sales_cents"), paid=col("paid")
    )
    refund_entries = coalesce(transform("payments", build_refund_entry), array())
    lines = build_dated_sales_lines(items, orders.where(col("order_date") <= as_of))
    timeline = (
        join_large_tables(lines, item_refunds, ["order_item_id"], "left")
        .select("product_id", posexplode(concat(array(sale_entry), refund_entries)))
        .select("product_id", "col.*", (col("pos") == 0).cast("int").alias("lines"))
    )

    # Window partitions stay small: each product has one row per `days` value.
    oldest_first = Window.partitionBy("product_id").orderBy(desc("days"))
    sales_exposure = F.sum("sales_cents").over(oldest_first)
    remaining_refund_rate = F.sum("rate").over(
        oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sum_by(timeline, "product_id", "days")
        .withColumn(
            "rate", when(sales_exposure > 0, col("at_lag_cents") / sales_exposure)
        )
        .withColumn(
            "reserve", col("sales_cents") / 100 * zeroifnull(remaining_refund_rate)
        )
        .where(col("lines") > 0)
        .groupBy("product_id", month_start(date_sub(lit(as_of), "days")).alias("month"))
        .agg(
            from_cents(F.sum("sales_cents")).alias("sales"),
            from_cents(zeroifnull(F.sum("paid_cents"))).alias("refunds_paid"),
            F.sum("reserve").alias("reserve"),
        )
        .withColumn(
            "expected_net_revenue", col("sales") - col("refunds_paid") - col("reserve")
        )
    )
