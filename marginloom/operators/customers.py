"""Customer dimension and lifetime value metrics.

Lifetime value (LTV) is a customer's net revenue. Lifetime profit (LTP) is profit before acquisition cost.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    datediff,
    lit,
    min_by,
    struct,
    when,
)

from marginloom.functions.measures import mean, share
from marginloom.functions.money import from_cents, safe_divide
from marginloom.operators.calendar import with_event
from marginloom.operators.lines import sum_by
from marginloom.operators.relational import (
    join_lookup,
    disable_broadcast,
    join_large_tables,
    deduplicate,
)
from marginloom.operators.subscriptions import is_cancelled
from marginloom.settings import AS_OF, ONE_TIME, SUBSCRIBER

LTV_WINDOW_DAYS = (30, 60, 90)


def customer_lifetimes(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute 30/60/90-day and lifetime value from `order_economics` for each customer with orders.

    `ltv_30d` covers all orders before day 30, where day 0 is the recorded first order date.
    `lifetime_profit` is included only if `orders` has `profit_before_ads_cents`. Orders are aggregated
    to one row per customer and day before the join to limit skew from hot keys such as house accounts.
    """
    customer_days = sum_by(
        orders.withColumn("orders", lit(1)), "customer_id", "order_date"
    )
    net_revenue = col("net_revenue_cents")
    age_days = datediff("order_date", "first_order_date")
    amounts = {
        f"ltv_{days}d": when(age_days < days, net_revenue).otherwise(0)
        for days in LTV_WINDOW_DAYS
    }
    amounts["lifetime_value"] = net_revenue
    if "profit_before_ads_cents" in orders.columns:
        amounts["lifetime_profit"] = col("profit_before_ads_cents")
    return (
        join_large_tables(customer_days, customers, ["customer_id"])
        .groupBy(customers.columns)
        .agg(
            *[
                from_cents(F.sum(amount)).alias(name)
                for name, amount in amounts.items()
            ],
            F.sum("orders").alias("lifetime_orders"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("is_repeat_customer", col("lifetime_orders") > 1)
    )


def customer_value(orders: DataFrame, customers_with_cac: DataFrame) -> DataFrame:
    """Return `customer_lifetimes` with the ratios of LTV and LTP to each customer's `acquisition_cost`."""
    return customer_lifetimes(orders, customers_with_cac).withColumns(
        {
            "ltv_to_cac": safe_divide("lifetime_value", "acquisition_cost"),
            "ltp_to_cac": safe_divide("lifetime_profit", "acquisition_cost"),
        }
    )


def flag_repeat_customers(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Return customers who have an order with items, adding only `is_repeat_customer`."""
    headers = deduplicate(orders.select("order_id", "customer_id"), "order_id")
    repeat_flags = (
        join_large_tables(headers, items.select("order_id").distinct(), ["order_id"])
        .groupBy("customer_id")
        .agg((count("*") > 1).alias("is_repeat_customer"))
    )
    return join_large_tables(customers, repeat_flags, ["customer_id"])


def customer_segments(lifetimes: DataFrame) -> DataFrame:
    """Compute the repeat rate and mean 90-day LTV, lifetime profit and order count per customer type."""
    return lifetimes.groupBy("customer_type").agg(
        count("*").alias("customers"),
        mean("ltv_90d").alias("ltv_90d"),
        mean("lifetime_profit").alias("ltp"),
        avg("lifetime_orders").alias("average_orders"),
        share("is_repeat_customer").alias("repeat_rate"),
    )


def get_first_orders(orders: DataFrame) -> DataFrame:
    """Return the `order_id` of each customer's earliest order, breaking ties by lowest ID."""
    return (
        orders.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(struct("order_date", "order_id"))["order_id"].alias("order_id"))
    )


def with_new_or_returning(orders: DataFrame) -> DataFrame:
    """Add `new_vs_returning`: `new` for a customer's first order, `returning` after it, null for guests."""
    return _fill_returning_label(
        join_lookup(
            orders,
            disable_broadcast(_get_first_order_labels(orders)),
            ["order_id"],
            "left",
        )
    )


def classify_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders and label each as `new` or `returning`, or null for guest orders.

    First orders are joined back on `order_id` to avoid shuffling all of a customer's orders to one task.
    """
    headers = deduplicate(
        orders.select("order_id", "customer_id", "order_date"), "order_id"
    )
    return _fill_returning_label(
        join_large_tables(
            headers, _get_first_order_labels(orders), ["order_id"], "left"
        )
    )


def customer_dimension(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the customer dimension with first product, subscription status and acquisition event.

    Values in `customers` take precedence. Customers found only in `orders` use their earliest order
    date as `first_order_date` and have a null acquisition channel and campaign.
    """
    plan_statuses = subscriptions.groupBy("customer_id").agg(
        when(bool_and(is_cancelled(as_of)), "cancelled")
        .otherwise("active")
        .alias("plan_status")
    )
    all_customers = join_large_tables(
        customers, _get_first_purchases(orders, items), ["customer_id"], "full"
    )
    inferred_type = when(col("plan_status").isNull(), ONE_TIME).otherwise(SUBSCRIBER)
    enriched = join_large_tables(
        all_customers, plan_statuses, ["customer_id"], "left"
    ).select(
        "customer_id",
        coalesce("first_order_date", "earliest_order_date").alias("first_order_date"),
        "acquisition_channel",
        "acquisition_campaign_id",
        "first_product_id",
        coalesce("customer_type", inferred_type).alias("customer_type"),
        coalesce("plan_status", lit("never_subscribed")).alias("subscription_status"),
    )
    return with_event(enriched, "first_order_date", events).select(
        *enriched.columns, col("event_name").alias("acquisition_event")
    )


def _get_first_order_labels(orders: DataFrame) -> DataFrame:
    return get_first_orders(orders).select(
        "order_id", lit("new").alias("new_vs_returning")
    )


def _fill_returning_label(labeled_orders: DataFrame) -> DataFrame:
    returning_label = when(col("customer_id").isNotNull(), "returning")
    return labeled_orders.withColumn(
        "new_vs_returning", coalesce("new_vs_returning", returning_label)
    )


def _get_first_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each customer's earliest order date and the first product of their first order with items."""
    headers = deduplicate(orders.where(col("customer_id").isNotNull()), "order_id")
    first_products = items.groupBy("order_id").agg(
        min_by("product_id", "order_item_id").alias("product")
    )
    purchase = when(
        col("product").isNotNull(), struct("order_date", "order_id", "product")
    )
    return (
        join_large_tables(headers, first_products, ["order_id"], "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("earliest_order_date"),
            F.min(purchase)["product"].alias("first_product_id"),
        )
    )
