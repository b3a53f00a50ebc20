"""Clean the five order tables by quarantining duplicate and orphaned rows."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from marginloom.concurrency import run_concurrently
from marginloom.operators.integrity import audit_rows, build_invalid_key_bitmap
from marginloom.operators.relational import (
    disable_broadcast,
    repeat_rows,
    split_by_bitmap,
    union_by_name,
)
from marginloom.sources.files import validate_output_path
from marginloom.sources.parquet import read_table, table_path, write_table
from marginloom.sources.schemas import SCHEMAS
from marginloom.sources.scratch import staged

CLEAN, REMOVED = "clean", "removed"

_CHARGE_TABLES = ("fact_refunds", "fact_amazon_fees", "fact_cogs")
ORDER_TABLES = ("fact_orders", "fact_order_items", *_CHARGE_TABLES)


def quarantine_facts(spark: SparkSession, source: str, output: str) -> None:
    """Split each order table into `clean/` (original schema) and `removed/` (with a `reason` column).

    Orders are validated first, then items against the valid orders, then refunds, fees and costs
    against the valid items. Every input row is written to exactly one of the two directories.

    All keys are checked up front, so only potentially invalid rows are shuffled with all their columns.
    """
    clean_dir = posixpath.join(output, CLEAN)
    removed_dir = posixpath.join(output, REMOVED)
    validate_output_path(spark, source, clean_dir)
    validate_output_path(spark, source, removed_dir)

    def clean_table(
        table: str, parent_df: DataFrame, foreign_key: str, orphan_reason: str
    ) -> DataFrame:
        df = read_table(spark, source, table)
        primary_key = _get_id_column(table)
        with staged(
            build_invalid_key_bitmap(df, primary_key, parent_df, foreign_key)
        ) as invalid_key_bitmap:
            flagged_df, valid_df = split_by_bitmap(
                df, invalid_key_bitmap, [primary_key, foreign_key]
            )
            with staged(
                audit_rows(
                    flagged_df, primary_key, parent_df, foreign_key, orphan_reason
                )
            ) as audit_df:
                clean_df = write_table(
                    union_by_name(
                        [valid_df, audit_df.where("is_kept").select(df.columns)]
                    ),
                    clean_dir,
                    table,
                )
                write_table(
                    repeat_rows(audit_df.drop("is_kept"), "rows_removed"),
                    removed_dir,
                    table,
                )
        return clean_df

    customers_df = read_table(spark, source, "dim_customers")
    orders_df = disable_broadcast(
        clean_table("fact_orders", customers_df, "customer_id", "no_customer")
    )
    items_df = disable_broadcast(
        clean_table("fact_order_items", orders_df, "order_id", "no_order")
    )
    run_concurrently(
        spark,
        lambda table: clean_table(table, items_df, "order_item_id", "no_item"),
        _CHARGE_TABLES,
    )


def summarize_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Return the count of quarantined rows (`rows_removed`) by `table_name`, `row_id` and `reason`."""

    def read_removed_rows(table: str) -> DataFrame:
        path = table_path(posixpath.join(output, REMOVED), table)
        df = spark.read.schema(
            f"{_get_id_column(table)} string, reason string"
        ).parquet(path)
        return df.select(lit(table), "*").toDF("table_name", "row_id", "reason")

    removed_df = union_by_name(read_removed_rows(table) for table in ORDER_TABLES)
    return removed_df.groupBy(removed_df.columns).agg(count("*").alias("rows_removed"))


def _get_id_column(table: str) -> str:
    return SCHEMAS[table].names[0]
