"""Live tables built from the order header stream, deduplicated by order ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from marginloom.functions.money import sum_money
from marginloom.sources.scratch import staged
from marginloom.streaming.live_table import LiveTable, deduplicate_stream


class DailySales(LiveTable):
    """Orders, revenue and units per day and sales channel. Null header amounts count as zero."""

    keys = ("order_date", "sales_channel")

    def updates(self) -> DataFrame:
        amount_columns = ("gross_revenue", "net_revenue_before_refunds")
        orders_df = self.stream("fact_orders").select(
            "order_id", *self.keys, *amount_columns, "units"
        )
        return (
            deduplicate_stream(orders_df, "order_id")
            .groupBy(*self.keys)
            .agg(
                count("*").alias("orders"),
                *[zeroifnull(sum_money(name)).alias(name) for name in amount_columns],
                zeroifnull(F.sum("units")).alias("units"),
            )
        )


class CustomerRevenue(LiveTable):
    """Order count, lifetime revenue and first-90-day revenue per customer.

    A late-arriving order can move the 90-day window earlier, but never later. Each stored row
    therefore keeps daily totals within the window and rolls up all later days into one entry,
    giving at most 91 entries regardless of order count.
    """

    keys = ("customer_id",)
    window_days = 90

    def updates(self) -> DataFrame:
        revenue = zeroifnull("net_revenue_before_refunds")
        orders_df = (
            self.stream("fact_orders")
            .where(col("customer_id").isNotNull())
            .select("order_id", "customer_id", "order_date", revenue.alias("revenue"))
        )
        return (
            deduplicate_stream(orders_df, "order_id")
            .drop("order_id")
            .withColumn("orders", lit(1))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.versions(before=batch_id):
            self.table.upsert(self._summarise(batch_df), batch_id)
            return
        with staged(batch_df) as incoming_df:
            history_df = self.table.read_keys(incoming_df, before=batch_id).select(
                "customer_id", inline("days")
            )
            self.table.upsert(
                self._summarise(history_df.unionByName(incoming_df)), batch_id
            )

    def read(self) -> DataFrame:
        return super().read().drop("days")

    def _summarise(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum("orders").alias("orders"),
            sum_money("revenue").alias("revenue"),
        )
        order_date = col("order_date")
        customer_window = Window.partitionBy("customer_id")
        in_initial_period = (
            datediff(order_date, F.min(order_date).over(customer_window))
            < self.window_days
        )
        rollup_date = when(in_initial_period, order_date).otherwise(
            F.max(order_date).over(customer_window)
        )
        return (
            df.groupBy("customer_id", order_date)
            .agg(*agg_exprs)
            .withColumns({"is_early": in_initial_period, "order_date": rollup_date})
            .groupBy("customer_id", order_date, "is_early")
            .agg(*agg_exprs)
            .groupBy("customer_id")
            .agg(
                F.min(order_date).alias("first_order_date"),
                F.max(order_date).alias("last_order_date"),
                F.sum("orders").alias("orders"),
                sum_money("revenue").alias("lifetime_revenue"),
                sum_money(when(col("is_early"), col("revenue"))).alias("revenue_90d"),
                collect_list(struct(order_date, "orders", "revenue")).alias("days"),
            )
        )
