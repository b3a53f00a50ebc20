"""Live profit per order line, built from five streams whose rows may arrive in any order."""

from __future__ import annotations

import posixpath
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from marginloom.functions.money import to_cents, from_cents, to_money
from marginloom.operators.relational import (
    join_lookup,
    disable_broadcast,
    join_large_tables,
    union_by_name,
    deduplicate,
)
from marginloom.sources.keyed_table import KeyedTable
from marginloom.streaming.live_table import LiveTable

_CHARGE_SOURCES = {
    "refunds": ("fact_refunds", "refund"),
    "amazon_fees": ("fact_amazon_fees", "fee"),
    "cogs": ("fact_cogs", "cogs"),
}
_ITEM_COLUMNS = ("order_item_id", "order_id", "product_id")
_DETAIL_COLUMNS = ("order_id", "product_id", "net_revenue_before_refunds")
_ORDER_COLUMNS = ("order_date", "customer_id")
_AMOUNT_COLUMNS = (*_CHARGE_SOURCES, "net_revenue", "profit_before_ads")


class LineLedger(LiveTable):
    """One row per order item, with its charges, profit and, once available, order details.

    Items and charges are merged into a table of running totals regardless of arrival order. Separate
    tables track orders, processed charges and items still waiting for their order. Each batch
    therefore reads and writes only the lines affected by its items, charges or orders.

    These tables hold all of the job's state. Batches are joined to them in bulk, whereas Spark's state
    store would require a read and a write for every row.
    """

    keys = ("order_item_id",)

    def updates(self) -> DataFrame:
        def read_tagged_stream(
            table: str, kind: str, key: str, *columns: object
        ) -> DataFrame:
            df = self.stream(table).where(col(key).isNotNull())
            return df.select(lit(kind).alias("kind"), key, *columns)

        charge_dfs = [
            read_tagged_stream(
                table,
                kind,
                "order_item_id",
                col(f"{kind}_id").alias("charge_id"),
                to_cents(f"{kind}_amount").alias("cents"),
            )
            for table, kind in _CHARGE_SOURCES.values()
        ]
        items_df = read_tagged_stream(
            "fact_order_items", "item", "order_item_id", *_DETAIL_COLUMNS
        )
        orders_df = read_tagged_stream(
            "fact_orders", "order", "order_id", *_ORDER_COLUMNS
        )
        return union_by_name([items_df, orders_df, *charge_dfs])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        headers_df = batch_df.where("kind = 'order'").select(
            "order_id", *_ORDER_COLUMNS
        )
        self._orders.upsert(deduplicate(headers_df, "order_id"), batch_id)
        orders_df = self._orders.written_by(batch_id)

        charges_df = self._record_charges(
            batch_df.where("kind NOT IN ('order', 'item')"), batch_id
        )
        net_revenue = col("net_revenue_before_refunds") - col("refunds")
        lines_df = (
            self._add_to_totals(batch_df.where("kind = 'item'"), charges_df, batch_id)
            .where(col("order_id").isNotNull())
            .withColumns(
                {name: from_cents(zeroifnull(name)) for name in _CHARGE_SOURCES}
            )
            .withColumn("net_revenue", to_money(net_revenue))
            .withColumn(
                "profit_before_ads",
                to_money(net_revenue - col("amazon_fees") - col("cogs")),
            )
            .select(*_ITEM_COLUMNS, *_AMOUNT_COLUMNS)
        )
        if self._waiting.versions(before=batch_id):
            matched_pending_df = self._waiting.read_keys(orders_df, before=batch_id)
            orders_df = self._orders.read_keys(union_by_name([lines_df, orders_df]))
            backfill_df = join_large_tables(
                matched_pending_df, lines_df, ["order_item_id"], "left_anti"
            )
            lines_df = union_by_name(
                [
                    lines_df,
                    self.table.read_keys(backfill_df, before=batch_id).select(
                        lines_df.columns
                    ),
                ]
            )

        has_order = col("order_date").isNotNull().alias("has_order")
        enriched_df = join_lookup(
            lines_df, disable_broadcast(orders_df), ["order_id"], "left"
        )
        self.table.upsert(
            enriched_df.select(
                *_ITEM_COLUMNS, has_order, *_ORDER_COLUMNS, *_AMOUNT_COLUMNS
            ),
            batch_id,
        )
        pending_df = self.table.written_by(batch_id).where("NOT has_order")
        self._waiting.upsert(pending_df.select("order_id", "order_item_id"), batch_id)
        for table in (self._orders, self._counted, self._totals, self._waiting):
            table.expire_own_versions()

    def _record_charges(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate charges within and across batches, then store and return the new ones."""
        charges_df = incoming_df.select(
            "charge_id", "kind", "order_item_id", "cents"
        ).distinct()
        if self._counted.versions(before=batch_id):
            processed_df = self._counted.read_keys(incoming_df, before=batch_id)
            charges_df = join_large_tables(
                charges_df, processed_df, self._counted.keys, "left_anti"
            )
        self._counted.upsert(charges_df, batch_id)
        return self._counted.written_by(batch_id)

    def _add_to_totals(
        self, items_df: DataFrame, charges_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert and return the details and cumulative charges, in cents, of each item the batch affects."""
        agg_exprs = [
            F.sum(when(col("kind") == kind, col("cents"))).alias(name)
            for name, (_, kind) in _CHARGE_SOURCES.items()
        ]
        details_df = deduplicate(
            items_df.select("order_item_id", *_DETAIL_COLUMNS), "order_item_id"
        )
        totals_df = join_large_tables(
            details_df,
            charges_df.groupBy("order_item_id").agg(*agg_exprs),
            ["order_item_id"],
            "full",
        )
        if self._totals.versions(before=batch_id):
            previous_df = self._totals.read_keys(
                union_by_name([items_df, charges_df]), before=batch_id
            )
            totals_df = (
                union_by_name([previous_df, totals_df])
                .groupBy("order_item_id")
                .agg(
                    *[F.max(name).alias(name) for name in _DETAIL_COLUMNS],
                    *[F.sum(name).alias(name) for name in _CHARGE_SOURCES],
                )
            )
        self._totals.upsert(totals_df, batch_id)
        return self._totals.written_by(batch_id)

    @cached_property
    def _counted(self) -> KeyedTable:
        """State table of processed charges, used to detect duplicates however late they arrive."""
        return KeyedTable(
            self.spark, posixpath.join(self.output, "charges"), ["charge_id", "kind"]
        )

    @cached_property
    def _totals(self) -> KeyedTable:
        """State table of charge totals per item in cents, plus item details once they arrive."""
        return KeyedTable(
            self.spark, posixpath.join(self.output, "item_totals"), ["order_item_id"]
        )

    @cached_property
    def _orders(self) -> KeyedTable:
        return KeyedTable(
            self.spark, posixpath.join(self.output, "orders"), ["order_id"]
        )

    @cached_property
    def _waiting(self) -> KeyedTable:
        """State table of items that arrived before their order, looked up by `order_id`."""
        path = posixpath.join(self.output, "early_items")
        return KeyedTable(
            self.spark, path, ["order_id", "order_item_id"], found_by=["order_id"]
        )
