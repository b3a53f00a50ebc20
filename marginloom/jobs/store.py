"""Build the store: cast the raw tables to their schemas via a CSV round trip and write ZSTD Parquet."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, zeroifnull

from marginloom.concurrency import run_concurrently
from marginloom.functions.money import to_money, sum_money
from marginloom.jobs.catalog import read_tables, register_views, views_of
from marginloom.operators.relational import aggregate_by_dimensions, union_by_name
from marginloom.operators.star_schema import DERIVED_COLUMNS, star_schema
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.sources.csv_files import read_csv, write_csv
from marginloom.sources.files import validate_output_path
from marginloom.sources.parquet import read_table, table_path, write_table
from marginloom.sources.schemas import SCHEMAS, STORE_TABLES
from marginloom.sources.scratch import scratch_folder, staged

_DATE_PARTITION_COLUMNS = {
    "fact_orders": ("order_date",),
    "fact_ad_performance": ("date_day",),
}


def load_csv(
    spark: SparkSession,
    path: str,
    store_dir: str,
    table: str,
    line_sep: str = "\n",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a store table with data from headerless CSV.

    A type mismatch fails the load before the existing table is modified.
    """
    with staged(read_csv(spark, path, SCHEMAS[table], line_sep)) as parsed_df:
        return write_table(parsed_df, store_dir, table, partition_by)


def build_store(
    spark: SparkSession, source: str, store_dir: str, by_day: bool = False
) -> None:
    """Rebuild every store table from the source directory and register the SQL views over the store.

    The source must have the declared columns, in any type whose string form parses as the declared type.
    Each table is fully overwritten, so rerunning after an interruption leaves no partial or duplicate data.

    `by_day` partitions orders and ads by date, so reports on recent days benefit from partition pruning.
    This is worthwhile once each day has enough data to fill a file.
    """
    validate_output_path(spark, source, store_dir)
    with scratch_folder(spark, "csv") as staging_dir:

        def rebuild_table(table: str) -> None:
            path = posixpath.join(staging_dir, table)
            schema = SCHEMAS[table]
            source_df = spark.read.parquet(table_path(source, table)).select(
                schema.names
            )
            write_csv(source_df, path, compressed=True)
            partition_cols = (
                _DATE_PARTITION_COLUMNS.get(table, ())
                if by_day and not source_df.isEmpty()
                else ()
            )
            if source_df.schema == schema:
                # The schemas match, so skip the staging pass that `load_csv` uses to catch type errors.
                write_table(
                    read_csv(spark, path, schema), store_dir, table, partition_cols
                )
            else:
                load_csv(spark, path, store_dir, table, partition_by=partition_cols)

        run_concurrently(spark, rebuild_table, STORE_TABLES)
    register_views(spark, store_dir)


def build_star_schema(
    spark: SparkSession, source: str, store_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Overwrite all thirteen star schema tables and register the SQL views over them.

    Returns the row count for each `value` of each derived column, plus the total `amount` where
    applicable: gross revenue for orders and acquisition cost for acquisitions.
    """
    validate_output_path(spark, source, store_dir)
    source_tables = read_tables(spark, source)
    if missing_tables := set(STORE_TABLES) - source_tables.keys():
        raise FileNotFoundError(f"{table_path(source, min(missing_tables))} is missing")
    model_tables = star_schema(
        {name: source_tables[name] for name in STORE_TABLES}, period
    )
    run_concurrently(
        spark,
        lambda name: write_table(model_tables[name], store_dir, name),
        model_tables,
    )

    profile_cols = DERIVED_COLUMNS | {
        "dim_calendar": ("event_name",),
        "fact_customer_acquisition": ("is_paid",),
    }
    amount_cols = {
        "fact_orders": "gross_revenue",
        "fact_customer_acquisition": "acquisition_cost",
    }

    def profile_table(table: str) -> DataFrame:
        amount = (
            zeroifnull(sum_money(amount_cols[table]))
            if table in amount_cols
            else lit(None)
        )
        agg_exprs = [count("*").alias("row_count"), to_money(amount).alias("amount")]
        aggregated_df = aggregate_by_dimensions(
            spark.table(f"raw_{table}"),
            {name: name for name in profile_cols[table]},
            agg_exprs,
        )
        profile_df = aggregated_df.withColumnsRenamed(
            {"dimension": "column_name", "dimension_value": "value"}
        )
        return profile_df.select(lit(table).alias("table_name"), "*")

    with views_of(spark, store_dir, period):
        return union_by_name([profile_table(table) for table in profile_cols])


def read_store_tables(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """Return the tables of a fully built store, keyed by name."""
    return {table: read_table(spark, store_dir, table) for table in STORE_TABLES}
