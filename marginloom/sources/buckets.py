"""Hash bucketing for looking up a small set of keys without a full table scan or shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, lit, pmod, xxhash64

from marginloom.operators.relational import prefilter_by_keys

BUCKET_COLUMN = "_bucket"

_NUM_BUCKETS = 4096
_MAX_PUSHDOWN_BUCKETS = 512


def bucket_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash bucket column for `keys` and sort each partition by it in preparation for writing."""
    return df.withColumn(BUCKET_COLUMN, _bucket_id(keys)).sortWithinPartitions(
        BUCKET_COLUMN
    )


class BucketLookup:
    """Look up the keys of `wanted` in tables written with `bucket_by_keys`.

    `wanted` is evaluated more than once.
    """

    def __init__(self, wanted: DataFrame, keys: Sequence[str]) -> None:
        self._wanted, self._keys = wanted, keys
        self._count, self._buckets = wanted.agg(
            count("*"), collect_set(_bucket_id(keys))
        ).first()

    def __call__(self, bucketed_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the lookup keys.

        When the bucket filter is applied, predicate pushdown skips Parquet pages for other buckets.
        """
        if len(self._buckets) <= _MAX_PUSHDOWN_BUCKETS:
            bucketed_df = bucketed_df.where(col(BUCKET_COLUMN).isin(self._buckets))
        return prefilter_by_keys(bucketed_df, self._wanted, self._keys, self._count)


def _bucket_id(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_NUM_BUCKETS)).cast("int")
