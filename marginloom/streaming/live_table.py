"""Base class and helpers for streaming jobs that upsert file input into a table exactly once."""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marginloom.sources.keyed_table import KeyedTable
from marginloom.sources.parquet import stream_table

# State grows with the number of distinct IDs, so keep it on disk rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


class LiveTable(ABC):
    """A table in `output` that is incrementally updated from the raw table files in `source`.

    No job sets a watermark: rows and their duplicates may arrive months late, and none may be
    dropped or double-counted. Each micro-batch uses its batch ID as the table version, so a batch
    replayed after a restart overwrites its previous attempt.
    """

    keys: ClassVar[tuple[str, ...]]

    def __init__(
        self, spark: SparkSession, source: str, output: str, files_per_batch: int = 1000
    ) -> None:
        self.spark = spark
        self.source = source
        self.output = output
        self.files_per_batch = files_per_batch
        self.table = KeyedTable(spark, posixpath.join(output, "table"), self.keys)

    @abstractmethod
    def updates(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `store`."""

    def is_obsolete(self) -> Column | None:
        """Return the delete condition for updated rows, or None if there is none."""
        return None

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the table."""
        self.table.upsert(batch_df, batch_id, self.is_obsolete())

    def stream(self, table: str) -> DataFrame:
        """Read a raw table from the source directory as a stream."""
        return stream_table(self.spark, self.source, table, self.files_per_batch)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with a trigger interval such as "5 minutes", or `availableNow` by default."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store(batch_df, batch_id)
            self.table.expire_own_versions()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.updates().writeStream.outputMode("update").foreachBatch(process_batch)
        )
        with _QUERY_START_LOCK, _apply_default_conf(self.spark, _STATE_STORE_CONF):
            return writer.trigger(**trigger).start(
                checkpointLocation=posixpath.join(self.output, "checkpoint")
            )

    def catch_up(self) -> DataFrame:
        """Process all files that have arrived since the last run and return the table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, assuming rows with the same key are identical.

    Unlike an aggregation, Spark's streaming deduplication has no map-side combine. Each Arrow batch
    is therefore deduplicated before the shuffle, so a heavily duplicated row does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
