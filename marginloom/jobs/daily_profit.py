"""A daily profit table, updated incrementally from batches of new rows.

Profit is a sum over two joins: items to orders, and the resulting order lines to charges. Each batch
is therefore applied as a delta: the joined rows where at least one side is new. Historical rows are
read only for the batch's join keys, from four narrow index tables.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from marginloom.concurrency import run_concurrently
from marginloom.functions.money import to_cents, from_cents, to_money
from marginloom.operators.lines import item_charges
from marginloom.operators.relational import (
    join_lookup,
    prefilter_by_keys,
    disable_broadcast,
    union_by_name,
    join_orders,
)
from marginloom.sources.buckets import BUCKET_COLUMN, BucketLookup, bucket_by_keys
from marginloom.sources.keyed_table import KeyedTable
from marginloom.sources.parquet import table_path, write_table
from marginloom.warehouse import Warehouse

_AMOUNT_COLUMNS = ("net_revenue", "contribution_profit")

# Booking date column of each table. Order items have none and are batched with their order.
_BOOKING_DATE_COLUMNS = {
    "fact_orders": "order_date",
    "fact_refunds": "refund_date",
    "fact_amazon_fees": "fee_date",
    "fact_cogs": "cogs_date",
    "fact_ad_performance": "date_day",
}


def split_batches_by_date(
    warehouse: Warehouse, cutoff_dates: Sequence[date]
) -> list[Warehouse]:
    """Return one batch per cutoff date, containing the rows booked in (previous cutoff, cutoff]."""
    if list(cutoff_dates) != sorted(cutoff_dates):
        raise ValueError("closing dates must be in rising order")

    def filter_by_booking_date(
        table: str, previous_cutoff: date | None, cutoff: date
    ) -> DataFrame:
        booking_date = col(_BOOKING_DATE_COLUMNS[table])
        df = warehouse.table(table).where(booking_date <= cutoff)
        return df.where(booking_date > previous_cutoff) if previous_cutoff else df

    def build_batch(previous_cutoff: date | None, cutoff: date) -> Warehouse:
        tables = {
            table: filter_by_booking_date(table, previous_cutoff, cutoff)
            for table in _BOOKING_DATE_COLUMNS
        }
        order_ids_df = tables["fact_orders"].select("order_id")
        items_df = join_orders(
            prefilter_by_keys(warehouse.items, order_ids_df, ["order_id"]),
            order_ids_df.distinct(),
        )
        return warehouse.replacing({**tables, "fact_order_items": items_df})

    return [build_batch(*bounds) for bounds in pairwise([None, *cutoff_dates])]


class DailyProfit:
    """Net revenue and contribution profit per order date, stored in `folder`.

    A batch is a warehouse containing only new rows. Rows may arrive out of order: an item before or
    after its order, or a refund before its item. A row is counted from the batch that completes its
    order line. Resent rows are not deduplicated, consistent with the other profit reports.

    Batches are numbered from 1. Each appends to the indexes under its batch id, then upserts the
    daily totals with that id as the table version, which marks the batch as applied.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder
        self._days = KeyedTable(spark, posixpath.join(folder, "days"), ["date_day"])

    def catch_up(self, batches: Sequence[Warehouse]) -> list[int]:
        """Apply any pending batches and return their ids."""
        return [
            batch_id
            for batch_id, batch in enumerate(batches, 1)
            if self.apply(batch_id, batch)
        ]

    def apply(self, batch_id: int, batch: Warehouse) -> bool:
        """Apply the next batch. Return False without making changes if it was already applied."""
        last_batch_id = max(self._days.versions(), default=0)
        if batch_id <= last_batch_id:
            return False
        if batch_id != last_batch_id + 1:
            raise ValueError(
                f"delivery {last_batch_id + 1} must be applied before delivery {batch_id}"
            )
        self._days.upsert(
            self._restate(batch_id, self._changes(batch_id, batch)), batch_id
        )
        return True

    def read(self) -> DataFrame:
        """Return the totals for each day with sales."""
        return (
            self._days.read()
            .where(col("lines") > 0)
            .select("date_day", *_AMOUNT_COLUMNS)
        )

    def history(self) -> DataFrame:
        """Return the days each batch inserted or restated, with the resulting totals. `delivery` is the batch id."""
        return union_by_name(
            self._days.written_by(batch_id)
            .where(col("action").isNotNull())
            .select(
                lit(batch_id).alias("delivery"), "date_day", "action", *_AMOUNT_COLUMNS
            )
            for batch_id in self._days.versions()
        )

    def _changes(self, batch_id: int, batch: Warehouse) -> DataFrame:
        """Add the batch to the indexes and return its daily deltas, with amounts in cents."""
        header_index, item_index, charge_index = run_concurrently(
            self.spark,
            lambda index_args: self._add_to_index(batch_id, *index_args),
            [
                ("headers", _aggregate_headers(batch), "order_id"),
                ("items", _aggregate_items(batch), "order_id"),
                ("charges", _get_charge_deltas(batch), "order_item_id"),
            ],
        )
        weighted_cols = [
            (col(name) * col("headers")).alias(name) for name in ("lines", "sales")
        ]
        new_lines_df = _join_delta(item_index, header_index, "order_id").select(
            "order_item_id", "date_day", *weighted_cols
        )
        line_index = self._add_to_index(
            batch_id, "lines", new_lines_df, "order_item_id"
        )

        sales_df = line_index.new.select(
            "date_day", "lines", *[col("sales").alias(name) for name in _AMOUNT_COLUMNS]
        )
        charges_df = _join_delta(line_index, charge_index, "order_item_id").select(
            "date_day",
            *[(col(name) * col("lines")).alias(name) for name in _AMOUNT_COLUMNS],
        )
        ad_spend_df = batch.ads.select(
            "date_day", (-to_cents("ad_spend")).alias("contribution_profit")
        )
        return (
            union_by_name([sales_df, charges_df, ad_spend_df])
            .groupBy("date_day")
            .agg(
                *[
                    zeroifnull(F.sum(name)).alias(name)
                    for name in ("lines", *_AMOUNT_COLUMNS)
                ]
            )
        )

    def _add_to_index(
        self, batch_id: int, index_name: str, df: DataFrame, join_key: str
    ) -> _IncrementalIndex:
        index_dir = posixpath.join(self._folder, index_name)
        new_df = write_table(bucket_by_keys(df, [join_key]), index_dir, str(batch_id))
        paths = [
            table_path(index_dir, str(previous_id))
            for previous_id in range(1, batch_id)
        ]
        return _IncrementalIndex(
            new_df,
            self.spark.read.schema(new_df.schema).parquet(*paths) if paths else None,
        )

    def _restate(self, batch_id: int, delta_cents_df: DataFrame) -> DataFrame:
        """Add the deltas to the stored daily totals. A day with ad spend but no lines yet has a null `action`."""
        delta_df = delta_cents_df.select(
            "date_day",
            "lines",
            *[from_cents(name).alias(name) for name in _AMOUNT_COLUMNS],
        )
        if batch_id == 1:
            return delta_df.withColumn("action", when(col("lines") > 0, "inserted"))
        stored_df = self._days.read(before=batch_id).select(
            "date_day", struct("*").alias("stored")
        )
        has_changed = (col("net_revenue") != 0) | (col("contribution_profit") != 0)
        action = when(col("stored.lines") > 0, when(has_changed, "restated"))
        return delta_df.join(stored_df, "date_day", "left").select(
            "date_day",
            (col("lines") + zeroifnull("stored.lines")).alias("lines"),
            *[
                to_money(col(name) + zeroifnull(f"stored.{name}")).alias(name)
                for name in _AMOUNT_COLUMNS
            ],
            action.when(col("lines") > 0, "inserted").alias("action"),
        )


class _IncrementalIndex(NamedTuple):
    """Index rows from the current batch and from all previous batches, if any."""

    new: DataFrame
    earlier: DataFrame | None


def _join_delta(
    left: _IncrementalIndex, right: _IncrementalIndex, join_key: str
) -> DataFrame:
    """Incrementally join two indexes, returning only the rows where at least one side is new."""
    join_pairs = [(left.new, right.new)]
    if left.earlier is not None:
        join_pairs = [
            (
                left.new,
                union_by_name(
                    [right.new, BucketLookup(left.new, [join_key])(right.earlier)]
                ),
            ),
            (BucketLookup(right.new, [join_key])(left.earlier), right.new),
        ]
    return union_by_name(
        join_lookup(
            left_df.drop(BUCKET_COLUMN), disable_broadcast(right_df), [join_key]
        )
        for left_df, right_df in join_pairs
    )


def _aggregate_headers(batch: Warehouse) -> DataFrame:
    grouped_orders = batch.orders.groupBy(
        "order_id", col("order_date").alias("date_day")
    )
    return grouped_orders.agg(count("*").alias("headers"))


def _aggregate_items(batch: Warehouse) -> DataFrame:
    return batch.items.groupBy("order_id", "order_item_id").agg(
        count("*").alias("lines"),
        F.sum(to_cents("net_revenue_before_refunds")).alias("sales"),
    )


def _get_charge_deltas(batch: Warehouse) -> DataFrame:
    refund_cents = zeroifnull("refunds_cents")
    cost_cents = zeroifnull("amazon_fees_cents") + zeroifnull("cogs_cents")
    return item_charges(batch.refunds, batch.fees, batch.cogs).select(
        "order_item_id",
        (-refund_cents).alias("net_revenue"),
        (-refund_cents - cost_cents).alias("contribution_profit"),
    )
