"""Live tables built from refunds and marketplace fees, which arrive long after their orders."""

from __future__ import annotations

import posixpath
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, lit, zeroifnull

from marginloom.functions.columns import map_lookup
from marginloom.functions.money import to_money, sum_money, sum_money_columns
from marginloom.operators.relational import (
    join_large_tables,
    union_by_name,
    join_orders,
    deduplicate,
)
from marginloom.settings import FEE_TYPES
from marginloom.sources.buckets import BucketLookup, bucket_by_keys
from marginloom.sources.keyed_table import KeyedTable
from marginloom.sources.parquet import read_table, write_table
from marginloom.sources.scratch import staged
from marginloom.streaming.live_table import LiveTable, deduplicate_stream
from marginloom.warehouse import Warehouse

_ITEM_KEY = ["order_item_id"]


class RefundRestatement(LiveTable):
    """Net revenue per order date and product, restated as refunds arrive.

    Items and orders are static inputs, read once during the job's first batch. Refunds for unknown
    items are ignored. The stream keeps a running total per item. Each batch looks up only its own
    items and applies the deltas in their totals to the matching dates and products.
    """

    keys = ("order_date", "product_id")

    def updates(self) -> DataFrame:
        refunds_df = (
            self.stream("fact_refunds")
            .where(col("order_item_id").isNotNull())
            .select("refund_id", "order_item_id", "refund_date", "refund_amount")
        )
        return (
            deduplicate_stream(refunds_df, "refund_id")
            .groupBy("order_item_id")
            .agg(
                sum_money("refund_amount").alias("refunds"),
                F.max("refund_date").alias("last_refund_date"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = list(self.keys)
        has_history = bool(self.table.versions(before=batch_id))
        items_df, daily_sales_df = self._sales
        self._refunded.upsert(batch_df, batch_id)
        totals_df = self._refunded.written_by(batch_id)
        item_deltas = [totals_df.withColumn("refunded_items", lit(1))]
        if has_history:
            retraction_exprs = {"refunded_items": lit(-1), "refunds": -col("refunds")}
            item_deltas.append(
                self._refunded.read_keys(totals_df, before=batch_id).withColumns(
                    retraction_exprs
                )
            )

        agg_exprs = [
            F.sum("refunded_items").alias("refunded_items"),
            *sum_money_columns("refunds"),
            F.max("last_refund_date").alias("last_refund_date"),
        ]
        joined_df = join_large_tables(
            union_by_name(item_deltas),
            BucketLookup(totals_df, _ITEM_KEY)(items_df),
            _ITEM_KEY,
        )
        with staged(joined_df.groupBy(keys).agg(*agg_exprs)) as deltas_df:
            previous_totals = (
                [self.table.read_keys(deltas_df, before=batch_id)]
                if has_history
                else []
            )
            restated_df = (
                union_by_name([deltas_df, *previous_totals])
                .groupBy(keys)
                .agg(*agg_exprs)
            )
            net_revenue = to_money(col("sales") - col("refunds")).alias("net_revenue")
            with_sales_df = join_large_tables(
                restated_df, BucketLookup(deltas_df, keys)(daily_sales_df), keys
            )
            self.table.upsert(
                with_sales_df.select(*restated_df.columns, net_revenue), batch_id
            )
        self._refunded.expire_own_versions()

    @cached_property
    def _refunded(self) -> KeyedTable:
        """State table of cumulative refunds per refunded item."""
        return KeyedTable(
            self.spark, posixpath.join(self.output, "refunded_items"), _ITEM_KEY
        )

    @cached_property
    def _sales(self) -> list[DataFrame]:
        """Lookups of each item's date and product and of daily product sales, persisted across batches and runs."""
        if not self.table.versions():
            warehouse = Warehouse(self.spark, self.source)
            order_dates_df = warehouse.orders.select(
                "order_id", "order_date"
            ).distinct()
            items_df = join_orders(
                deduplicate(warehouse.items, "order_item_id"), order_dates_df
            )
            items_df = items_df.select(
                *_ITEM_KEY, *self.keys, col("net_revenue_before_refunds").alias("sales")
            )
            items_df = write_table(
                bucket_by_keys(items_df, _ITEM_KEY), self.output, "sold_items"
            )
            daily_sales_df = items_df.groupBy(*self.keys).agg(
                *sum_money_columns("sales")
            )
            write_table(
                bucket_by_keys(daily_sales_df, self.keys), self.output, "day_sales"
            )
        return [
            read_table(self.spark, self.output, table)
            for table in ("sold_items", "day_sales")
        ]


class FeeSettlement(LiveTable):
    """Order lines for which the marketplace has not yet billed all four fee types.

    Lines and fees are unioned and aggregated per item instead of using a stream-stream join. Either
    may arrive first, and the state is one small row per item regardless of its number of fees.
    """

    keys = ("order_item_id",)

    def updates(self) -> DataFrame:
        fee_type_bits = {
            fee_type: 1 << index for index, fee_type in enumerate(FEE_TYPES)
        }
        lines_df = self.stream("fact_order_items").select(
            "order_item_id", "order_id", "product_id"
        )
        fees_df = (
            self.stream("fact_amazon_fees")
            .where(col("order_item_id").isNotNull())
            .select(
                "fee_id",
                "order_item_id",
                "fee_amount",
                map_lookup("fee_type", fee_type_bits, 0).alias("bit"),
            )
        )
        billed_type_count = bit_count(zeroifnull(bit_or("bit")))
        return (
            union_by_name([lines_df, deduplicate_stream(fees_df, "fee_id")])
            .groupBy("order_item_id")
            .agg(
                F.max("order_id").alias("order_id"),
                F.max("product_id").alias("product_id"),
                (len(FEE_TYPES) - billed_type_count).alias("missing_types"),
                zeroifnull(sum_money("fee_amount")).alias("billed_fees"),
            )
        )

    def is_obsolete(self) -> Column:
        is_line_missing = col("order_id").isNull()
        return is_line_missing | (col("missing_types") == 0)
