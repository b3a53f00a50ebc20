"""Distributed ranking and running aggregates for data too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from marginloom.functions.columns import ColumnOrName, score_desc_key
from marginloom.operators.relational import union_by_name
from marginloom.sources.scratch import checkpoint


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    aggregates: Mapping[str, Callable[[str], Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Replace each named column with its running aggregate through the current row, per `by` group.

    Each aggregate must be able to merge its own partial results, like `F.sum`, `F.min` and `F.max`.
    A plain window would sort a whole group in one task. Instead, the data is range partitioned and
    each partition is seeded with an extra row holding the aggregate of the preceding partitions. The
    partitions are checkpointed because their bounds are sampled and must not change on a retry.
    """
    partition_cols = {
        "_group": struct(*by) if by else lit("all rows"),
        "_slice": spark_partition_id(),
    }
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumns(partition_cols)
    )
    # Each group has one row per range partition here, so its size is bounded by the shuffle partition count.
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned_df.groupBy(*partition_cols)
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregates.items()])
        .withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, agg_func in aggregates.items()
            }
        )
        .withColumn("_carried", lit(True))
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(asc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([partitioned_df, prefix_aggregates])
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in aggregates.items()
            }
        )
        .where(col("_carried").isNull())
        .drop(*partition_cols, "_carried")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "ranking"
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` should produce no ties."""
    return with_running_aggregates(
        df.withColumn(output_col, lit(1).cast("long")), order_by, {output_col: F.sum}
    )


def get_top_n(df: DataFrame, score_col: str, tiebreaker_col: str, n: int) -> DataFrame:
    """Return the `n` highest-scoring rows with a `ranking` column starting at 1."""
    sort_key = score_desc_key(score_col, tiebreaker_col)
    sorted_rows = sort_array(
        collect_list(struct(sort_key, struct(df.columns).alias("row")))
    )
    return (
        df.orderBy(sort_key)
        .limit(n)
        .agg(sorted_rows.alias("leaders"))
        .select(posexplode("leaders.row").alias("index", "row"))
        .select("row.*", (col("index") + 1).cast("long").alias("ranking"))
    )
