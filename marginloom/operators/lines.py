"""Revenue and profit per order line, from which all profit metrics are derived.

    gross revenue - discounts - coupons - refunds = net revenue
    net revenue - cost of goods - marketplace fees = profit before ads

Source data is used as is: duplicate rows count each time, and a duplicate order header duplicates
its lines. Refunds, fees and costs are attributed to their line regardless of posting date.

`order_item_economics` emits a row for every duplicate. The DataFrames that feed reports instead have
one row per item or order, with `units` and the `*_cents` columns multiplied by the number of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_repeat,
    col,
    count,
    explode,
    lit,
    zeroifnull,
)

from marginloom.functions.money import to_cents, from_cents
from marginloom.operators.relational import (
    deduplicate_with_counts,
    join_lookup,
    disable_broadcast,
    join_large_tables,
    repeat_rows,
    union_by_name,
    join_orders,
)
from marginloom.sources.schemas import SCHEMAS

_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "is_subscription_order")
_SMALL_DUPLICATE_COUNT = 16


def item_charges(
    refunds: DataFrame,
    fees: DataFrame | None = None,
    cogs: DataFrame | None = None,
    once: bool = False,
) -> DataFrame:
    """Sum refunds, and optionally fees and COGS, in cents per `order_item_id`.

    The tables are aggregated together, so all of a line's charges can be added in a single join.
    If `once` is true, duplicate rows are counted once.
    """

    def select_amounts(
        df: DataFrame, source_prefix: str, output_prefix: str
    ) -> DataFrame:
        amounts = df.select(
            "order_item_id",
            to_cents(f"{source_prefix}_amount").alias(f"{output_prefix}_cents"),
            f"{source_prefix}_id",
        )
        return (amounts.distinct() if once else amounts).drop(f"{source_prefix}_id")

    sources = (
        (refunds, "refund", "refunds"),
        (fees, "fee", "amazon_fees"),
        (cogs, "cogs", "cogs"),
    )
    charges = union_by_name(
        select_amounts(*source) for source in sources if source[0] is not None
    )
    return sum_by(charges.where(col("order_item_id").isNotNull()), "order_item_id")


def charged_items(items: DataFrame, charges: DataFrame | None = None) -> DataFrame:
    """Deduplicate items, adding a `copies` count and their `item_charges` if provided."""
    deduplicated_items = deduplicate_with_counts(items, "order_item_id")
    return (
        deduplicated_items
        if charges is None
        else join_large_tables(deduplicated_items, charges, ["order_item_id"], "left")
    )


def item_economics(items: DataFrame, charges: DataFrame | None = None) -> DataFrame:
    """Return one row per item with `order_id`, `product_id` and all amounts derivable from the inputs."""
    return to_item_economics(charged_items(items, charges))


def to_item_economics(df: DataFrame) -> DataFrame:
    """Compute `item_economics` from the output of `charged_items`."""
    amounts = {"units": col("quantity"), **_amounts_in_cents(df)}
    return df.select(
        "order_id",
        "product_id",
        *[(amount * col("copies")).alias(name) for name, amount in amounts.items()],
    )


def line_economics(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join `item_economics` rows to orders, adding the order date, customer and renewal flag."""
    # Group by the date and the flag so that report filters on them can be pushed down to the scan.
    headers = orders.groupBy("order_id", "order_date", "is_subscription_order").agg(
        F.max("customer_id").alias("customer_id"), count("*").alias("copies")
    )
    return _scale_by_duplicate_count(join_orders(items, headers))


def order_economics(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return `line_economics` summed to one row per order, so the row count equals the order count."""
    headers = deduplicate_with_counts(orders.select(*_ORDER_COLUMNS), "order_id")
    return _scale_by_duplicate_count(
        join_large_tables(sum_by(items, "order_id"), headers, ["order_id"])
    )


def order_item_economics(
    items: DataFrame, orders: DataFrame, charges: DataFrame
) -> DataFrame:
    """Compute net revenue and profit before ads for each matching pair of item and order rows.

    Order columns outside the declared schema come last. Each item is joined to its order once, then
    replicated per copy of the order: within the partition for small counts, otherwise across all tasks.
    """
    projected_items = items.select(SCHEMAS["fact_order_items"].names)
    items_with_charges = join_lookup(
        projected_items, disable_broadcast(charges), ["order_item_id"], "left"
    )
    return to_order_item_economics(
        items_with_charges.withColumn("copies", lit(1)), orders
    )


def to_order_item_economics(
    items_with_charges: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute `order_item_economics` from items joined to charges, each representing `copies` rows."""
    extra_cols = [
        name for name in orders.columns if name not in SCHEMAS["fact_orders"].names
    ]
    headers = orders.groupBy(*_ORDER_COLUMNS).agg(
        count("*").alias("_copies"),
        *[any_value(orders[name]).alias(name) for name in extra_cols],
    )
    amounts = _amounts_in_cents(items_with_charges)
    amount_cols = (
        "gross_revenue",
        "discounts",
        "refunds",
        "net_revenue",
        "cogs",
        "amazon_fees",
    )

    def build_lines(item_filter: Column, order_filter: Column) -> DataFrame:
        return join_orders(
            items_with_charges.where(item_filter), headers.where(order_filter)
        ).select(
            "order_item_id",
            "order_id",
            "customer_id",
            "order_date",
            "product_id",
            col("quantity").alias("units"),
            *[from_cents(amounts[f"{name}_cents"]).alias(name) for name in amount_cols],
            from_cents(amounts["profit_before_ads_cents"]).alias(
                "contribution_profit_before_ads"
            ),
            "is_subscription_order",
            *extra_cols,
            (col("copies") * col("_copies")).alias("_copies"),
        )

    copies = col("_copies")
    few_item_copies = col("copies") <= _SMALL_DUPLICATE_COUNT
    few_order_copies = copies <= _SMALL_DUPLICATE_COUNT
    unskewed_lines = build_lines(few_item_copies, few_order_copies)
    # Split each side on the same predicate throughout, so the four joins reuse their shuffle exchanges.
    skew_filters = [
        (few_item_copies, ~few_order_copies),
        (~few_item_copies, few_order_copies),
        (~few_item_copies, ~few_order_copies),
    ]
    skewed_lines = (
        union_by_name(build_lines(*filters) for filters in skew_filters)
        .groupBy(unskewed_lines.drop(*extra_cols, "_copies").columns)
        .agg(
            *[any_value(name).alias(name) for name in extra_cols],
            F.sum(copies).alias("_copies"),
        )
    )
    exploded_lines = unskewed_lines.withColumn(
        "_copies", explode(array_repeat(lit(0), copies.cast("int")))
    )
    return exploded_lines.drop("_copies").unionByName(
        repeat_rows(skewed_lines, "_copies")
    )


def sum_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum the counts and the `*_cents` columns to a coarser grain, keeping their names."""
    return df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _get_additive_columns(df)]
    )


def convert_cents_to_dollars(df: DataFrame) -> DataFrame:
    """Convert each `<name>_cents` column to a dollar amount named `<name>`."""
    return df.select(
        [
            (
                from_cents(name).alias(name.removesuffix("_cents"))
                if name.endswith("_cents")
                else name
            )
            for name in df.columns
        ]
    )


def _get_additive_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name in df.columns
        if name in ("units", "lines", "orders") or name.endswith("_cents")
    ]


def _scale_by_duplicate_count(df: DataFrame) -> DataFrame:
    scaled_cols = {
        name: col(name) * col("copies") for name in _get_additive_columns(df)
    }
    return df.withColumns(scaled_cols).drop("copies")


def _amounts_in_cents(items: DataFrame) -> dict[str, Column]:
    """Return item amounts in cents. Net revenue and profit are included only if their charges were joined."""
    charges = {
        name: zeroifnull(name) for name in items.columns if name.endswith("_cents")
    }
    amounts = {
        "gross_revenue_cents": to_cents("gross_revenue"),
        "discounts_cents": to_cents("discount_amount") + to_cents("coupon_amount"),
        **charges,
    }
    if "refunds_cents" in charges:
        net = to_cents("net_revenue_before_refunds") - charges["refunds_cents"]
        amounts["net_revenue_cents"] = net
        if "cogs_cents" in charges and "amazon_fees_cents" in charges:
            costs = charges["cogs_cents"] + charges["amazon_fees_cents"]
            amounts["profit_before_ads_cents"] = net - costs
    return amounts
