"""Load ad platform report lines and merge them into the stored ad table."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginloom.operators.ad_reports import (
    AD_KEY,
    parse_report_lines,
    compute_report_upserts,
    with_merge_metadata,
)
from marginloom.operators.relational import union_by_name
from marginloom.sources.keyed_table import KeyedTable
from marginloom.sources.parquet import write_table
from marginloom.sources.schemas import SCHEMAS
from marginloom.sources.scratch import staged

ACCEPTED_TABLE = "ad_report_rows"
REJECTED_TABLE = "ad_report_rejects"

_AD_COLUMNS = SCHEMAS["fact_ad_performance"].names


def load_report_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines as typed rows, and quarantine invalid ones with their file, text and reject reason.

    Returns the status of every line, read back from the two tables.
    """
    with staged(parse_report_lines(lines_df)) as parsed_df:
        accepted_df = parsed_df.where("accepted").select(
            "line_id", "file_name", "received_at", *_AD_COLUMNS
        )
        rejected_df = parsed_df.where(~col("accepted")).select(
            *lines_df.columns, "reject_reason"
        )
        tables = [
            write_table(accepted_df, output_dir, ACCEPTED_TABLE),
            write_table(rejected_df, output_dir, REJECTED_TABLE),
        ]
    is_accepted = col("reject_reason").isNull().alias("accepted")
    return union_by_name(tables).select(
        "line_id", is_accepted, *_AD_COLUMNS, "reject_reason"
    )


def merge_report_lines(
    ads_df: DataFrame, lines_df: DataFrame, output_dir: str
) -> KeyedTable:
    """Upsert report lines into the stored ad table, initializing it from `ads_df` on the first run.

    The result does not depend on line order, batching or duplicates. Invalid lines are skipped.
    """
    target_table = KeyedTable(
        ads_df.sparkSession, posixpath.join(output_dir, "ad_performance"), AD_KEY
    )
    if not target_table.versions():
        target_table.upsert(with_merge_metadata(ads_df))
    # Materialize before filtering so that Spark does not re-parse each line for every predicate.
    with (
        staged(parse_report_lines(lines_df).drop("csv_line")) as parsed_df,
        staged(
            compute_report_upserts(target_table.read(), parsed_df.where("accepted"))
        ) as upserts_df,
    ):
        if not upserts_df.isEmpty():
            target_table.upsert(upserts_df)
    return target_table
