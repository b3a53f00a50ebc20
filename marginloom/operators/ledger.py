"""Accounting rules for the expected price, cost, fees and refund of each order line.

Unlike the profit reports, these rules count duplicate rows once. All arithmetic uses exact
decimals and is rounded to cents only at the end, with halves rounded away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    min_by,
    month,
    struct,
    when,
    year,
    zeroifnull,
)

from marginloom.functions.columns import map_lookup, is_true
from marginloom.functions.dates import month_start
from marginloom.functions.money import to_cents, from_cents, to_money, sum_money
from marginloom.operators.calendar import with_event
from marginloom.operators.customers import get_first_orders
from marginloom.operators.relational import (
    join_lookup,
    join_large_tables,
    join_orders,
    deduplicate,
)
from marginloom.settings import (
    COUPON_OBJECTIVE,
    FEE_TYPES,
    STANDARD_COSTS,
    STANDARD_PRICING,
    STANDARD_RATES,
    CostRules,
    PricingRules,
    RateCard,
)

# Maps each order header total to the item column that it sums.
HEADER_TOTALS = {
    "gross_revenue": "gross_revenue",
    "discounts": "discount_amount",
    "coupons": "coupon_amount",
    "net_revenue_before_refunds": "net_revenue_before_refunds",
    "units": "quantity",
}


def build_catalog_lines(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate items and add their order and product attributes, dropping unmatched items."""
    return _enrich_items(
        deduplicate(items, "order_item_id"), _deduplicate_headers(orders), products
    )


def build_priced_lines(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    events: DataFrame,
    coupon_orders: DataFrame,
    rules: PricingRules = STANDARD_PRICING,
) -> DataFrame:
    """Price catalog lines at list price, less standard discounts and a coupon for `coupon_orders`.

    Discount rates are summed and then capped. The coupon does not count toward the cap.
    """
    coupon_flags = coupon_orders.select("order_id", lit(True).alias("has_coupon"))
    headers = with_event(
        join_large_tables(
            _deduplicate_headers(orders), coupon_flags, ["order_id"], "left"
        ),
        "order_date",
        events,
    )
    sale_rates = [
        when(col("event_name").contains(name), rate)
        for name, rate in rules.sale_discounts.items()
    ]
    discount_rate = least(
        when(col("is_subscription_order"), rules.renewal_discount).otherwise(0)
        + coalesce(*sale_rates, lit(0))
        + map_lookup("product_id", rules.product_discounts, 0),
        lit(rules.discount_cap),
    )
    coupon_rate = when(col("has_coupon"), rules.first_order_coupon).otherwise(0)
    gross = col("list_price") * col("quantity")
    return _enrich_items(
        deduplicate(items, "order_item_id"), headers, products
    ).withColumns(
        {
            "unit_price": to_money("list_price"),
            "gross_revenue": to_money(gross),
            "discount_amount": to_money(gross * discount_rate),
            "coupon_amount": to_money(gross * coupon_rate),
            "net_revenue_before_refunds": to_money(
                gross * (1 - discount_rate - coupon_rate)
            ),
        }
    )


def get_coupon_orders(
    orders: DataFrame,
    customers: DataFrame,
    campaigns: DataFrame,
    objective: str = COUPON_OBJECTIVE,
) -> DataFrame:
    """Return the `order_id` of the first order of each customer acquired through a coupon campaign."""
    coupon_campaigns = campaigns.where(col("objective") == objective).select(
        col("campaign_id").alias("acquisition_campaign_id")
    )
    eligible_customers = join_lookup(
        customers, coupon_campaigns, ["acquisition_campaign_id"]
    )
    return join_large_tables(
        get_first_orders(orders), eligible_customers, ["customer_id"]
    ).select("order_id")


def compute_item_cogs(lines: DataFrame, rules: CostRules = STANDARD_COSTS) -> DataFrame:
    """Compute COGS for `build_catalog_lines` rows at standard cost, inflation-adjusted to the order year."""
    years_since_base = greatest(year("order_date") - rules.base_year, lit(0)).cast(
        "decimal(5,0)"
    )
    inflation_rate = map_lookup(
        "product_id", rules.inflation_by_product, rules.inflation
    )
    adjusted_unit_cost = col("unit_cost") * (1 + inflation_rate * years_since_base)
    return lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        col("order_date").alias("cogs_date"),
        "quantity",
        to_money(adjusted_unit_cost).alias("unit_cost"),
        to_money(adjusted_unit_cost * col("quantity")).alias("cogs_amount"),
    )


def compute_marketplace_fees(
    lines: DataFrame, rates: RateCard = STANDARD_RATES
) -> DataFrame:
    """Compute the four rate card fees for `build_catalog_lines` rows, with one row per line and fee type."""
    fees = [
        struct(lit(fee_type).alias("fee_type"), amount.alias("fee_amount"))
        for fee_type, amount in _standard_fees(rates).items()
    ]
    return lines.select("*", inline(array(fees))).select(
        "order_item_id",
        "fee_type",
        "order_id",
        "product_id",
        col("order_date").alias("fee_date"),
        "fee_amount",
    )


def fee_variance(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    fees: DataFrame,
    rates: RateCard = STANDARD_RATES,
) -> DataFrame:
    """Compare charged fees with the rate card by order month, product and fee type.

    The four fee types are pivoted into one row per item and unpivoted only after aggregation.
    """
    charged_fees = (
        fees.where(col("fee_type").isin(*FEE_TYPES) & col("order_item_id").isNotNull())
        .select(
            "fee_id", "order_item_id", "fee_type", to_cents("fee_amount").alias("cents")
        )
        .distinct()
        .groupBy("order_item_id")
        .agg(
            *[
                F.sum(when(col("fee_type") == t, col("cents"))).alias(t)
                for t in FEE_TYPES
            ]
        )
    )
    items_with_fees = join_large_tables(
        deduplicate(items, "order_item_id"), charged_fees, ["order_item_id"], "left"
    )

    def build_comparison(fee_type: str, standard_fee: Column) -> Column:
        standard_cents = to_cents(standard_fee)
        charged_cents = zeroifnull(fee_type)
        return struct(
            lit(fee_type).alias("fee_type"),
            from_cents(F.sum(standard_cents)).alias("standard_fees"),
            from_cents(F.sum(charged_cents)).alias("charged_fees"),
            from_cents(F.sum(charged_cents) - F.sum(standard_cents)).alias(
                "difference"
            ),
            count_if(charged_cents > standard_cents).alias("overcharged_items"),
            count_if(col(fee_type).isNull()).alias("unbilled_items"),
        )

    comparisons = array(
        [build_comparison(*fee) for fee in _standard_fees(rates).items()]
    )
    return (
        _enrich_items(items_with_fees, _deduplicate_headers(orders), products)
        .groupBy(month_start("order_date").alias("month"), "product_id")
        .agg(comparisons.alias("comparisons"))
        .select("month", "product_id", inline("comparisons"))
    )


def aggregate_refunds_by_item(refunds: DataFrame) -> DataFrame:
    """Return the earliest refund's date and reason, and the total paid, for each refunded item."""
    return (
        deduplicate(refunds.where(col("order_item_id").isNotNull()), "refund_id")
        .groupBy("order_item_id")
        .agg(
            F.min("refund_date").alias("refund_date"),
            min_by("refund_reason", struct("refund_date", "refund_id")).alias(
                "refund_reason"
            ),
            sum_money("refund_amount").alias("refund_paid"),
        )
    )


def value_refunds(refunds: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the refund due, paid and outstanding per returned item. The full net price is due."""
    returned_items = join_large_tables(
        deduplicate(items, "order_item_id"),
        aggregate_refunds_by_item(refunds),
        ["order_item_id"],
    )
    refund_due = col("net_revenue_before_refunds")
    return join_orders(returned_items, _deduplicate_headers(orders)).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "refund_date",
        to_money(refund_due).alias("refund_due"),
        "refund_paid",
        to_money(refund_due - col("refund_paid")).alias("outstanding"),
    )


def sum_items_by_order(items: DataFrame) -> DataFrame:
    """Sum each order's item rows into header totals named `summed_<total>`."""
    sums = {name: sum_money(source) for name, source in HEADER_TOTALS.items()}
    sums["units"] = F.sum("quantity")
    return items.groupBy("order_id").agg(
        *[sums[name].alias(f"summed_{name}") for name in sums]
    )


def rebuild_order_headers(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Deduplicate orders and recompute their totals from items, setting `is_corrected` if any changed.

    Orders without items keep their stored totals.
    """
    item_totals = sum_items_by_order(deduplicate(items, "order_item_id"))
    rebuilt_totals = {name: coalesce(f"summed_{name}", name) for name in HEADER_TOTALS}
    change_flags = array(
        [~value.eqNullSafe(col(name)) for name, value in rebuilt_totals.items()]
    )
    return (
        join_large_tables(
            deduplicate(orders, "order_id"), item_totals, ["order_id"], "left"
        )
        .withColumns(
            {
                **rebuilt_totals,
                "is_corrected": is_true(array_contains(change_flags, True)),
            }
        )
        .select(*orders.columns, "is_corrected")
    )


def _deduplicate_headers(orders: DataFrame) -> DataFrame:
    return deduplicate(orders.drop(*HEADER_TOTALS), "order_id")


def _enrich_items(
    items: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    catalog = products.select("product_id", "category", "unit_cost", "list_price")
    return join_lookup(join_orders(items, headers), catalog, ["product_id"])


def _standard_fees(rates: RateCard) -> dict[str, Column]:
    net = col("net_revenue_before_refunds")
    units = col("quantity")
    category_rate = map_lookup(
        "category", rates.fulfillment_by_category, rates.fulfillment
    )
    is_peak_month = month("order_date").isin(*rates.peak_months)
    amounts = (
        net * map_lookup("product_id", rates.referral_by_product, rates.referral),
        units * map_lookup("product_id", rates.fulfillment_by_product, category_rate),
        units * when(is_peak_month, rates.peak_storage).otherwise(rates.storage),
        net * rates.other,
    )
    return {
        fee_type: to_money(amount)
        for fee_type, amount in zip(FEE_TYPES, amounts, strict=True)
    }
