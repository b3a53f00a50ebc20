"""Build the standard ledger: the five order tables recomputed at list prices and standard rates.

The ledger uses the raw table schemas, so every report can run on it once the dimension tables are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, zeroifnull

from marginloom.concurrency import run_concurrently
from marginloom.functions.dates import month_start
from marginloom.functions.money import to_money, sum_money, sum_money_columns
from marginloom.operators import integrity, ledger
from marginloom.operators.relational import (
    join_large_tables,
    union_by_name,
    deduplicate,
)
from marginloom.settings import (
    STANDARD_COSTS,
    STANDARD_PRICING,
    STANDARD_RATES,
    CostRules,
    PricingRules,
    RateCard,
)
from marginloom.sources.files import validate_output_path
from marginloom.sources.parquet import write_table
from marginloom.sources.schemas import conform_to_schema
from marginloom.sources.scratch import staged
from marginloom.warehouse import Warehouse


def build_ledger(
    spark: SparkSession,
    source: str,
    output: str,
    pricing: PricingRules = STANDARD_PRICING,
    costs: CostRules = STANDARD_COSTS,
    rates: RateCard = STANDARD_RATES,
) -> None:
    """Overwrite the item, COGS, fee, refund and order header tables, then verify the header totals.

    A returned item is refunded its full repriced net revenue; its fees and COGS are not reversed.
    Row IDs are derived from the order item ID, so they are deterministic across runs.
    """
    validate_output_path(spark, source, output)
    warehouse = Warehouse(spark, source)
    coupon_orders_df = ledger.get_coupon_orders(
        warehouse.orders, warehouse.customers, warehouse.campaigns
    )
    priced_df = ledger.build_priced_lines(
        warehouse.items,
        warehouse.orders,
        warehouse.products,
        warehouse.events,
        coupon_orders_df,
        pricing,
    )
    with staged(priced_df) as lines_df:
        refunded_df = join_large_tables(
            lines_df,
            ledger.aggregate_refunds_by_item(warehouse.refunds),
            ["order_item_id"],
        )
        headers_df = join_large_tables(
            deduplicate(warehouse.orders, "order_id"),
            ledger.sum_items_by_order(lines_df),
            ["order_id"],
        )
        tables = {
            "fact_order_items": lines_df,
            "fact_cogs": ledger.compute_item_cogs(lines_df, costs).withColumn(
                "cogs_id", _row_id(lit("cogs"))
            ),
            "fact_amazon_fees": ledger.compute_marketplace_fees(
                lines_df, rates
            ).withColumn("fee_id", _row_id(col("fee_type"))),
            "fact_refunds": refunded_df.withColumns(
                {
                    "refund_id": _row_id(lit("refund")),
                    "refund_amount": col("net_revenue_before_refunds"),
                }
            ),
            "fact_orders": headers_df.withColumns(
                {name: col(f"summed_{name}") for name in ledger.HEADER_TOTALS}
            ),
        }
        run_concurrently(
            spark,
            lambda name: write_table(
                conform_to_schema(tables[name], name), output, name
            ),
            tables,
        )
    verify_ledger(spark, output)


def verify_ledger(spark: SparkSession, ledger_dir: str) -> None:
    """Raise if any stored order header does not reconcile with the totals of its line items."""
    warehouse = Warehouse(spark, ledger_dir)
    for check in integrity.check_order_totals(
        warehouse.orders, warehouse.items
    ).collect():
        if not check.passed:
            raise ValueError(
                f"{check.violations} headers in {ledger_dir} fail {check.check_name}"
            )


def summarize_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Aggregate a stored ledger by order month. Refunds are attributed to the month of the original order."""
    warehouse = Warehouse(spark, ledger_dir)
    order_totals_df = (
        union_by_name([warehouse.items, warehouse.refunds])
        .groupBy("order_id")
        .agg(
            count("quantity").alias("items"),
            zeroifnull(sum_money("refund_amount")).alias("refunds"),
        )
    )
    # Ledger COGS and fee rows already use the order date, so they need no join to orders.
    postings_df = union_by_name(
        [
            join_large_tables(warehouse.orders, order_totals_df, ["order_id"]),
            warehouse.cogs.select("cogs_date", "cogs_amount").toDF(
                "order_date", "cogs"
            ),
            warehouse.fees.select("fee_date", "fee_amount").toDF(
                "order_date", "amazon_fees"
            ),
        ]
    )
    deduction_cols = ("refunds", "cogs", "amazon_fees")
    profit = sum_money("net_revenue_before_refunds") - sum(
        sum_money(name) for name in deduction_cols
    )
    return postings_df.groupBy(month_start("order_date").alias("month")).agg(
        count("items").alias("orders"),
        F.sum("items").alias("items"),
        *sum_money_columns("gross_revenue", "discounts", "coupons", *deduction_cols),
        to_money(profit).alias("profit_before_ads"),
    )


def _row_id(suffix: Column) -> Column:
    return concat_ws("/", "order_item_id", suffix)
