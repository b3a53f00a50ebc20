"""SQL access to a folder of tables, through three layers of views.

raw_<table>        each table in the folder, as stored
model_<table>      the thirteen tables of the star schema, with their derived columns
analytics_<view>   the nine semantic views
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from marginloom.concurrency import run_concurrently
from marginloom.functions.columns import verbatim
from marginloom.jobs.read_only_sql import run_query
from marginloom.operators.relational import union_by_name
from marginloom.operators.star_schema import star_schema, drop_derived_columns
from marginloom.settings import REPORTING_PERIOD, Period
from marginloom.sources.parquet import list_tables, table_path, write_table
from marginloom.sources.schemas import STORE_TABLES
from marginloom.sources.scratch import checkpoint, scratch_folder
from marginloom.warehouse import SEMANTIC_VIEWS, Warehouse

_STANDARD_VIEWS = {"raw": STORE_TABLES, "analytics": SEMANTIC_VIEWS}
_VIEW_LOCK = RLock()


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read every table in the folder with all of its columns, keyed by table name."""
    names = list_tables(spark, folder)
    tables = run_concurrently(
        spark, lambda name: spark.read.parquet(table_path(folder, name)), names
    )
    return dict(zip(names, tables, strict=True))


def register_views(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> Warehouse:
    """Create or replace the session's temp views over the folder. The views are evaluated lazily.

    Custom columns on the customer and order tables propagate to `customer_value` and
    `order_item_economics`. The calendar and acquisition tables get raw views even if they are not stored.
    Returns the warehouse backing the analytics views.
    """
    tables = read_tables(spark, folder)
    base_tables = _select_base_tables(tables)
    model_tables = (
        star_schema(base_tables, period)
        if len(base_tables) == len(STORE_TABLES)
        else {}
    )
    warehouse = Warehouse(spark, folder, base_tables)
    with _VIEW_LOCK:
        _create_temp_views("model", model_tables)
        _create_temp_views("raw", model_tables | tables)
        _create_temp_views(
            "analytics", {name: getattr(warehouse, name) for name in SEMANTIC_VIEWS}
        )
    return warehouse


@contextmanager
def views_of(
    spark: SparkSession, folder: str, period: Period = REPORTING_PERIOD
) -> Iterator[Warehouse]:
    """Register the views and hold a lock so that other threads cannot replace them until the context exits."""
    with _VIEW_LOCK:
        yield register_views(spark, folder, period)


def count_view_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Register the views, and return the `layer`, `view_name` and `row_count` of each standard view."""

    def count_rows(view: tuple[str, str]) -> DataFrame:
        return checkpoint(
            spark.table("_".join(view)).agg(
                *_view_label_columns(*view), count("*").alias("row_count")
            )
        )

    with _views_with_shared_joins(spark, folder) as views:
        return union_by_name(run_concurrently(spark, count_rows, views))


def profile_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the views, and profile the columns of each standard view in one pass per view.

    Reports each column's `position`, `data_type`, exact `null_count` and, except for doubles,
    `distinct_values`, estimated by a HyperLogLog sketch with a standard error of about 1%.
    """

    def build_column_stats(position: int, name: str, data_type: str) -> Column:
        value = verbatim(name)
        distinct_count = hll_sketch_estimate(
            hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 13)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            count_if(value.isNull()).alias("null_count"),
            (lit(None).cast("long") if data_type == "double" else distinct_count).alias(
                "distinct_values"
            ),
        )

    def profile_view(view: tuple[str, str]) -> DataFrame:
        schema_rows = run_query(spark, f"DESCRIBE {'.'.join(view)}").collect()
        stats = [
            build_column_stats(position, row.col_name, row.data_type)
            for position, row in enumerate(schema_rows, 1)
        ]
        stats_df = spark.table("_".join(view)).agg(array(stats).alias("columns"))
        return checkpoint(
            stats_df.select(*_view_label_columns(*view), inline("columns"))
        )

    with _views_with_shared_joins(spark, folder) as views:
        return union_by_name(run_concurrently(spark, profile_view, views))


def materialize_views(
    spark: SparkSession, folder: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write the semantic views as tables, overwriting existing ones, and return them keyed by name.

    Other tools can read them directly, and passing them to a `Warehouse` avoids scanning the fact tables.
    """
    with Warehouse.staged(spark, folder) as warehouse:
        warehouse.share_charged_items()

        def write_view(name: str) -> DataFrame:
            return write_table(getattr(warehouse, name), output_dir, name)

        return dict(
            zip(
                SEMANTIC_VIEWS,
                run_concurrently(spark, write_view, SEMANTIC_VIEWS),
                strict=True,
            )
        )


@contextmanager
def _views_with_shared_joins(
    spark: SparkSession, folder: str
) -> Iterator[list[tuple[str, str]]]:
    """Yield the standard views as (layer, name) pairs. Within the context, large joins are staged and reused."""
    with views_of(spark, folder) as lazy_warehouse, scratch_folder(
        spark, "views"
    ) as staging_dir:
        base_tables = _select_base_tables(
            {name: spark.table(f"raw_{name}") for name in STORE_TABLES}
        )

        def register_analytics_views(warehouse: Warehouse) -> None:
            views = run_concurrently(
                spark, lambda name: getattr(warehouse, name), SEMANTIC_VIEWS
            )
            _create_temp_views(
                "analytics", dict(zip(SEMANTIC_VIEWS, views, strict=True))
            )

        try:
            register_analytics_views(Warehouse(spark, folder, base_tables, staging_dir))
            all_views = (
                row.tableName.partition("_")[::2]
                for row in run_query(spark, "SHOW TABLES").collect()
            )
            yield [
                (layer, name)
                for layer, name in all_views
                if name in _STANDARD_VIEWS.get(layer, ())
            ]
        finally:
            register_analytics_views(lazy_warehouse)


def _select_base_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return drop_derived_columns(
        {name: tables[name] for name in STORE_TABLES if name in tables}
    )


def _create_temp_views(layer: str, views: dict[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(f"`{layer}_{name}`")


def _view_label_columns(layer: str, name: str) -> list[Column]:
    return [lit(layer).alias("layer"), lit(name).alias("view_name")]
