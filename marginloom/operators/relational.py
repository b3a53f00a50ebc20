"""Generic DataFrame operations that stay distributed under heavy key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    first,
    floor,
    grouping,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from marginloom.functions.columns import ColumnOrName, column, verbatim
from marginloom.functions.dates import span

_REPEATS_PER_CHUNK = 10_000
_MOST_KEYS_TO_BROADCAST = 2_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_with_counts(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key and add a `copies` count. Rows that share a key must be identical.

    Map-side aggregation collapses any number of duplicates into one row before the shuffle.
    """
    # Any duplicate would do, but `max` has the smallest aggregation buffer and is deterministic on retry.
    value_aggs = [F.max(name).alias(name) for name in rows.columns if name != key]
    return rows.groupBy(key).agg(*value_aggs, F.count("*").alias("copies"))


def deduplicate(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key. Rows that share a key must be identical."""
    return deduplicate_with_counts(rows, key).drop("copies")


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is broadcast. Use for DataFrames that scale with order volume.

    Spark estimates size from compressed files, which can understate the real size by a factor of 100.
    """
    return rows.hint("merge")


def join_large_tables(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two large DataFrames without key skew: one row per key, or per key and day.

    A side that was just grouped by the join keys reuses its partitioning and avoids another shuffle.
    """
    return left.join(disable_broadcast(right), list(keys), how)


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if both sides come directly from a shuffle, which a table
    just grouped by the keys does not. Adding the key hash to the join condition forces that shuffle.
    Supports inner and left join types. The join keys come first in the result.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    # Materializing the hash as a column would add eight incompressible bytes to every shuffled row.
    hash_condition = xxhash64(*keys) == xxhash64(*right_keys.values())
    key_conditions = [col(key) == col(right_keys[key]) for key in keys]
    left = rows.select(
        *keys, *[verbatim(name) for name in rows.columns if name not in keys]
    )
    joined = left.join(
        table.withColumnsRenamed(right_keys), [hash_condition, *key_conditions], how
    )
    return joined.drop(*right_keys.values())


def join_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join `rows` to `orders` on `order_id`. `orders` must have one row per order."""
    return join_lookup(rows, disable_broadcast(orders), ["order_id"])


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str], count: int | None = None
) -> DataFrame:
    """Return a superset of the rows whose keys occur in `wanted`, to reduce the shuffle in a later join.

    If `count`, the row count of `wanted`, is within the broadcast limit, its key hashes are broadcast
    for a map-side semi join. Otherwise all rows are returned. Key matching is null-safe.
    """
    if (wanted.count() if count is None else count) > _MOST_KEYS_TO_BROADCAST:
        return rows
    hashes = broadcast(wanted.select(xxhash64(*keys).alias("_wanted_hash")))
    return rows.join(hashes, xxhash64(*keys) == col("_wanted_hash"), "left_semi")


def build_hash_bitmap(rows: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of key hashes, including null keys. Its size is bounded, so it is safe to broadcast."""
    word_index, bit_mask = _bitmap_position(key)
    return rows.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))


def split_by_bitmap(
    rows: DataFrame, bitmap: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches on any key and definite non-matches, using a `build_hash_bitmap` result.

    The split happens map-side. The false positive rate rises as the bitmap fills up.
    """
    flagged = rows.withColumn("_marked", lit(False))
    for key in keys:
        word_index, bit_mask = _bitmap_position(key)
        flagged = (
            flagged.join(broadcast(bitmap), word_index == col("_word"), "left")
            .withColumn(
                "_marked",
                col("_marked") | (zeroifnull("_bits").bitwiseAND(bit_mask) != 0),
            )
            .drop("_word", "_bits")
        )
    return flagged.where("_marked").drop("_marked"), flagged.where("NOT _marked").drop(
        "_marked"
    )


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by the value in `count_column`, distributing large counts across tasks."""
    last_chunk = floor((col(count_column) - 1) / _REPEATS_PER_CHUNK)
    chunks = rows.withColumn("_chunk", explode(span(lit(0), last_chunk)))
    chunk_size = least(
        col(count_column) - col("_chunk") * _REPEATS_PER_CHUNK, lit(_REPEATS_PER_CHUNK)
    )
    # Use a fixed partition count because AQE would coalesce the chunks, which are small before the explode.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("_repeat", explode(sequence(lit(1), chunk_size)))
        .drop(count_column, "_chunk", "_repeat")
    )


def aggregate_by_dimensions(
    rows: DataFrame,
    dimensions: Mapping[str, ColumnOrName],
    aggregates: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each dimension separately in a single pass, using grouping sets.

    Returns the `within` columns, `dimension` (the dimension name), `dimension_value` (cast to string,
    with null as its own group) and the aggregates.
    """
    keys = {name: f"_by_{name}" for name in dimensions}
    dimension_name = coalesce(
        *[when(grouping(key) == 0, name) for name, key in keys.items()]
    )
    grouped = (
        rows.withColumns(
            {keys[name]: column(value) for name, value in dimensions.items()}
        )
        .groupingSets(
            [[*within, key] for key in keys.values()], *within, *keys.values()
        )
        .agg(dimension_name.alias("dimension"), *aggregates)
    )
    value = coalesce(*[col(key).cast("string") for key in keys.values()])
    measure_columns = grouped.columns[-len(aggregates) :]
    return grouped.select(
        *within, "dimension", value.alias("dimension_value"), *measure_columns
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )


def _bitmap_position(key: str) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftrightunsigned(key_hash, 6) % _MOST_KEYS_TO_BROADCAST, bit_mask
