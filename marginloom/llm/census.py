"""Count corpus-wide occurrences of each shard's 64-bit fingerprints.

Fingerprints are primary or secondary, and a secondary fingerprint is relevant only if it matches a primary one.
Each shard emits its distinct fingerprints as a bucket ID and a 31-bit key, and receives counts only for those that
occur more than once. Fingerprints that collide on bucket and key are counted together, so a count may rarely be
overestimated, but is never underestimated and is consistent across shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marginloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    get_bytes_and_offsets,
)
from marginloom.llm.shards import Shard, ShardedCorpus

_FINGERPRINTS_PER_BUCKET = 1 << 20
_PACKED_COUNTS_SCHEMA = "shard int, bucket int, keys binary, counts binary"


@dataclass(frozen=True)
class BucketedCounter:
    """Distributed fingerprint counter, hash-partitioned into `buckets` buckets."""

    buckets: int

    @classmethod
    def for_about(
        cls, num_fingerprints: float, corpus: ShardedCorpus
    ) -> BucketedCounter:
        """Create a counter whose buckets each fit in one task, given the estimated number of fingerprints."""
        parallelism = corpus.rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(math.ceil(num_fingerprints / _FINGERPRINTS_PER_BUCKET), 2 * parallelism)
        )

    def take(
        self,
        corpus: ShardedCorpus,
        fingerprint_fn: Callable[[Shard], tuple[np.ndarray, ...]],
    ) -> DataFrame:
        """Return packed corpus-wide counts for each shard's primary and optional secondary fingerprints."""

        def count_shard(shard: Shard) -> pa.Table:
            keys_by_kind = [
                self._keys(values) | kind
                for kind, values in enumerate(fingerprint_fn(shard))
            ]
            keys = np.sort(np.concatenate(keys_by_kind))
            run_starts, counts = find_runs(keys)
            keys = keys[run_starts]
            bucket_starts, sizes = find_runs(keys >> 32)
            return _pack_counts(
                np.full(len(sizes), shard.number),
                keys[bucket_starts] >> 32,
                sizes,
                keys,
                counts,
            )

        return (
            corpus.visit(count_shard, _PACKED_COUNTS_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(_count, _PACKED_COUNTS_SCHEMA)
        )

    def counts(self, packed_counts: pa.Table, fingerprints: np.ndarray) -> np.ndarray:
        """Return a (2, n) array of primary and secondary counts. Both are 0 for fingerprints without duplicates."""
        keys, row_indices, counts = _unpack_counts(packed_counts)
        known_keys = pa.array(
            packed_counts["bucket"].to_numpy().astype(np.uint64)[row_indices] << 32
            | keys
        )
        indices = (
            pc.index_in(self._keys(fingerprints), known_keys)
            .fill_null(len(known_keys))
            .to_numpy()
        )
        return np.append(counts, [0, 0]).reshape(-1, 2).take(indices, axis=0).T

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Build 64-bit keys: a 32-bit bucket ID, 31 fingerprint bits and a low bit reserved for the secondary flag."""
        return ((fingerprints >> 32) * self.buckets >> 32 << 32) | (
            fingerprints & 0xFFFFFFFE
        )


def _count(reports: pa.Table) -> pa.Table:
    reports = reports.sort_by("shard")
    keys, row_indices, counts = _unpack_counts(reports)
    # Sorting keys packed with their indices into one integer is several times faster than `argsort`.
    indexed_keys = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
    order = indexed_keys & 0x7FFFFFFF
    is_secondary = indexed_keys >> 31 & 1
    counts, (run_starts, run_lengths) = counts[order], find_runs(indexed_keys >> 32)
    total = np.add.reduceat(counts, run_starts, dtype=np.int64)
    secondary = np.add.reduceat(counts * is_secondary, run_starts)

    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = parent_indices(run_lengths)
    dup_indices = np.flatnonzero(((total > 1) & (total > secondary))[group_ids])
    total = total[group_ids[dup_indices]]
    secondary = secondary[group_ids[dup_indices]]
    count_pairs = np.stack([total - secondary, secondary], axis=1).clip(max=0xFFFFFFFF)
    row_starts, sizes = find_runs(row_indices[dup_indices])
    shard_ids, bucket_ids = (
        reports[name].to_numpy()[row_indices[dup_indices[row_starts]]]
        for name in ("shard", "bucket")
    )
    return _pack_counts(
        shard_ids, bucket_ids, sizes, keys[dup_indices] & 0xFFFFFFFE, count_pairs
    )


def _pack_counts(
    shard_ids: np.ndarray,
    bucket_ids: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack keys and counts as raw uint32 bytes, one row per shard and bucket. A row per key would be far larger."""
    packed_columns = [
        to_binary_array(values.astype(np.uint32), lengths_to_offsets(sizes))
        for values in (keys, counts)
    ]
    id_columns = [ids.astype(np.int32) for ids in (shard_ids, bucket_ids)]
    return pa.table(
        [*id_columns, *packed_columns], ["shard", "bucket", "keys", "counts"]
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unpacked keys, the source row index of each key, and the counts."""
    (keys, offsets), (counts, _) = get_bytes_and_offsets(
        table["keys"]
    ), get_bytes_and_offsets(table["counts"])
    return (
        keys.view(np.uint32),
        parent_indices(np.diff(offsets) // 4),
        counts.view(np.uint32),
    )
