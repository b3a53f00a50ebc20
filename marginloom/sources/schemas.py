"""Schemas of the raw tables, with columns in storage order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
COUNT = IntegerType()
USD = DecimalType(12, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "dim_products": _build_schema(
        product_id=TEXT,
        sku=TEXT,
        asin=TEXT,
        product_name=TEXT,
        category=TEXT,
        launch_date=DATE,
        unit_cost=USD,
        list_price=USD,
    ),
    "dim_events": _build_schema(
        event_id=TEXT,
        start_date=DATE,
        end_date=DATE,
        event_type=TEXT,
        event_name=TEXT,
        description=TEXT,
    ),
    "dim_campaigns": _build_schema(
        campaign_id=TEXT,
        campaign_name=TEXT,
        channel=TEXT,
        campaign_type=TEXT,
        target_product_id=TEXT,
        start_date=DATE,
        end_date=DATE,
        objective=TEXT,
        planned_cac=USD,
    ),
    "dim_customers": _build_schema(
        customer_id=TEXT,
        first_order_date=DATE,
        acquisition_channel=TEXT,
        acquisition_campaign_id=TEXT,
        customer_type=TEXT,
    ),
    "fact_ad_performance": _build_schema(
        date_day=DATE,
        campaign_id=TEXT,
        product_id=TEXT,
        ad_spend=USD,
        impressions=COUNT,
        clicks=COUNT,
        attributed_orders=COUNT,
        attributed_sales=USD,
        new_customers=COUNT,
    ),
    "fact_orders": _build_schema(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=DATE,
        order_status=TEXT,
        gross_revenue=USD,
        discounts=USD,
        coupons=USD,
        net_revenue_before_refunds=USD,
        units=COUNT,
        is_subscription_order=BooleanType(),
        sales_channel=TEXT,
    ),
    "fact_order_items": _build_schema(
        order_item_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        quantity=COUNT,
        unit_price=USD,
        gross_revenue=USD,
        discount_amount=USD,
        coupon_amount=USD,
        net_revenue_before_refunds=USD,
    ),
    "fact_refunds": _build_schema(
        refund_id=TEXT,
        order_item_id=TEXT,
        order_id=TEXT,
        customer_id=TEXT,
        product_id=TEXT,
        refund_date=DATE,
        refund_amount=USD,
        refund_reason=TEXT,
    ),
    "fact_amazon_fees": _build_schema(
        fee_id=TEXT,
        order_item_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        fee_date=DATE,
        fee_type=TEXT,
        fee_amount=USD,
    ),
    "fact_cogs": _build_schema(
        cogs_id=TEXT,
        order_item_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        cogs_date=DATE,
        quantity=COUNT,
        unit_cost=USD,
        cogs_amount=USD,
    ),
    "fact_subscriptions": _build_schema(
        subscription_id=TEXT,
        customer_id=TEXT,
        product_id=TEXT,
        start_date=DATE,
        cancellation_date=DATE,
        initial_coupon_code=TEXT,
        billing_frequency_days=COUNT,
        cancellation_reason=TEXT,
    ),
    "ad_report_lines": _build_schema(
        line_id=LongType(),
        file_name=TEXT,
        received_at=TimestampType(),
        csv_line=TEXT,
    ),
}

# Dimension and fact tables. `ad_report_lines` is excluded because it only feeds the ad table.
STORE_TABLES = tuple(name for name in SCHEMAS if name != "ad_report_lines")


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the columns of `table` in schema order and cast them to their declared types."""
    return df.select([col(field.name).cast(field.dataType) for field in SCHEMAS[table]])
