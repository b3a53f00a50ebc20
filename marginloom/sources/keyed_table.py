"""Upserts into a table of plain Parquet files."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from marginloom.sources import files
from marginloom.sources.buckets import BUCKET_COLUMN, BucketLookup, bucket_by_keys

_CHANGES, _SNAPSHOTS = "changes", "snapshots"
_VERSION, _DELETED = "_version", "_deleted"
# Compaction skips a segment that is more than this many times the combined size of all newer ones.
_COMPACTION_FACTOR = 4


class _Segment(NamedTuple):
    """A directory holding the latest row per key written by versions `first` through `last`."""

    first: int
    last: int
    folder: str


class KeyedTable:
    """A merge-on-read table with one row per key and null-safe key matching.

    Each upsert writes only its own rows as a numbered version, committed by Spark's success marker,
    so an interrupted write leaves the table unchanged. Reads return the latest row per key. When a
    read would span more than `snapshot_every` segments, the newest are compacted into a snapshot.
    Compaction includes an older segment only if it is not much larger, so write cost scales with
    upsert volume rather than table size. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
        found_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.found_by = list(found_by or keys)
        self.snapshot_every = snapshot_every
        self._own_folders: set[str] = set()

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return [segment.last for segment in self._finished(_CHANGES, before)]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given version."""
        return self._visible(self._merged(self._current(before)))

    def read_keys(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows that match `keys_df` on the `found_by` columns, which default to the table keys."""
        candidates_df = self._visible(
            self._merged(self._current(before), BucketLookup(keys_df, self.found_by))
        )
        return _join_null_safe(
            candidates_df, keys_df.select(self.found_by).distinct(), "left_semi"
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in the given version."""
        return self._visible(self.spark.read.parquet(self._changes(version).folder))

    def upsert(
        self, df: DataFrame, version: int | None = None, delete_if: Column | None = None
    ) -> None:
        """Upsert `df`, which must have unique keys. Rows matching `delete_if` are treated as deletes.

        `version` defaults to the next version. The latest version may be overwritten, as happens
        when a stream replays its last batch after a restart.
        """
        latest_version = max(self.versions(), default=-1)
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot go back to {version}"
            )
        is_deleted = lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        segments = [*self._current(before=version), self._changes(version)]
        if len(segments) == 1:
            df = df.where(~is_deleted)
        self._write(
            df.withColumns({_DELETED: is_deleted, _VERSION: lit(version).cast("long")}),
            segments[-1],
        )
        if len(segments) > self.snapshot_every:
            self._take_snapshot(segments)

    def superseded(self) -> list[str]:
        """List directories no longer needed for reads or upsert replay, which a retention policy can expire."""
        required_segments = {
            *self._current(),
            *self._current(before=max(self.versions(), default=0)),
        }
        required_segments |= {
            self._changes(segment.last) for segment in required_segments
        }
        committed = self._finished(_CHANGES) + self._finished(_SNAPSHOTS)
        return [
            segment.folder for segment in committed if segment not in required_segments
        ]

    def expire_own_versions(self) -> None:
        """Delete the `superseded` directories written by this instance, keeping those from earlier runs."""
        for segment_dir in self._own_folders.intersection(self.superseded()):
            fs, hadoop_path = files.locate(self.spark, segment_dir)
            fs.delete(hadoop_path, True)
            self._own_folders.remove(segment_dir)

    def _changes(self, version: int) -> _Segment:
        return _Segment(
            version, version, posixpath.join(self.path, _CHANGES, f"{version:010d}")
        )

    def _finished(self, segment_type: str, before: int | None = None) -> list[_Segment]:
        fs, marker_glob = files.locate(
            self.spark, posixpath.join(self.path, segment_type, "*", "_SUCCESS")
        )
        names = (
            marker.getPath().getParent().getName()
            for marker in fs.globStatus(marker_glob)
        )
        segments = (
            _Segment(
                int(name[:10]),
                int(name[-10:]),
                posixpath.join(self.path, segment_type, name),
            )
            for name in names
        )
        return sorted(
            segment for segment in segments if before is None or segment.last < before
        )

    def _current(self, before: int | None = None) -> list[_Segment]:
        """Return the minimal set of segments that covers all versions, oldest first."""
        committed = self._finished(_CHANGES, before) + self._finished(
            _SNAPSHOTS, before
        )
        selected = []
        for segment in sorted(
            committed, key=lambda segment: (-segment.last, segment.first)
        ):
            if not selected or segment.last < selected[0].first:
                selected.insert(0, segment)
        return selected

    def _merged(
        self,
        segments: Sequence[_Segment],
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if not segments:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        base_df = filter_fn(self.spark.read.parquet(segments[0].folder))
        if len(segments) == 1:
            return base_df
        # Deduplicate only the changes, then anti-join their keys out of the much larger base.
        changes_df = (
            filter_fn(
                self.spark.read.schema(base_df.schema).parquet(
                    *[segment.folder for segment in segments[1:]]
                )
            )
            .groupBy(self.keys)
            .agg(max_by(struct(base_df.columns), _VERSION).alias("latest"))
            .select("latest.*")
        )
        return _join_null_safe(
            base_df, changes_df.select(self.keys), "left_anti"
        ).unionByName(changes_df)

    def _take_snapshot(self, segments: Sequence[_Segment]) -> None:
        sizes = [files.size(self.spark, segment.folder) for segment in segments]
        start = max(len(segments) - 2, 0)
        while start and (
            sizes[start - 1] <= _COMPACTION_FACTOR * sum(sizes[start:])
            or start > len(segments) // 2
        ):
            start -= 1
        first = segments[start].first
        last = segments[-1].last
        merged_df = self._merged(segments[start:])
        snapshot = _Segment(
            first,
            last,
            posixpath.join(self.path, _SNAPSHOTS, f"{first:010d}-{last:010d}"),
        )
        # Keep tombstones as long as an older segment may still contain the key.
        self._write(merged_df if start else merged_df.where(~col(_DELETED)), snapshot)

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        writer = bucket_by_keys(df, self.found_by).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(segment.folder, mode="overwrite", compression="zstd")
        self._own_folders.add(segment.folder)

    @staticmethod
    def _visible(df: DataFrame) -> DataFrame:
        return df.where(~col(_DELETED)).drop(_VERSION, _DELETED, BUCKET_COLUMN)


def _join_null_safe(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    right_df = keys_df.toDF(*[f"_their_{key}" for key in keys_df.columns])
    return df.join(
        right_df,
        [col(key).eqNullSafe(col(f"_their_{key}")) for key in keys_df.columns],
        how,
    )
