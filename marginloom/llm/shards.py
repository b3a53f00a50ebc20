"""Hash-partition the distinct texts of a corpus into task-sized shards.

Deduplication makes several passes over every text. Within one query, all passes reuse the same shuffle
output, and only cross-shard messages are shuffled between passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
)
from zstandard import ZstdCompressor, ZstdDecompressor

from marginloom.llm.arrays import find_runs
from marginloom.llm.frames import configure_workers

Rows = TypeVar("Rows", pa.Table, pa.RecordBatch)

SHARD_BYTES = 2 << 20
# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = (1 << 63) - 1

_DEDUP_CACHE_SIZE = 100_000


def utf8_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def text_digest() -> Column:
    """Return the first 128 bits of the SHA-256 of `text`, used as the exact deduplication key."""
    return unhex(substring(sha2(utf8_bytes(), 256), 1, 32))


def doc_id_sort_key() -> Column:
    """Return `doc_id` with nulls replaced by `NULL_ID_SENTINEL`."""
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))


class Shard(NamedTuple):
    """Deduplicated texts (`digest`, minimum `doc_id`, `text`), in the same order on every pass."""

    number: int
    texts: pa.Table


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus partitioned into shards. `total_bytes` is its text size before deduplication."""

    rows: DataFrame
    total_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> ShardedCorpus:
        """Assign texts to shards by digest, with partial deduplication before the shuffle."""
        spark = docs.sparkSession
        configure_workers(spark)
        total_bytes = docs.agg(F.sum(length(utf8_bytes()))).first()[0] or 0
        num_shards = max(
            math.ceil(total_bytes / shard_bytes),
            2 * spark.sparkContext.defaultParallelism,
        )
        rows = docs.select(
            text_digest().alias("digest"),
            doc_id_sort_key().alias("doc_id"),
            utf8_bytes().alias("text"),
        )
        rows = rows.mapInArrow(_deduplicate_before_shuffle, rows.schema)
        return cls(
            rows.withColumn("shard", pmod(F.hash("digest"), lit(num_shards))),
            total_bytes,
        )

    def visit(self, func: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each shard."""
        return self.rows.groupBy("shard").applyInArrow(
            lambda rows: func(_build_shard(rows)), schema
        )

    def visit_with(
        self,
        messages: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with `messages` on `shard` and apply `func` to each shard and its messages."""
        cogrouped = self.rows.groupBy("shard").cogroup(messages.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, received: func(_build_shard(rows), received), schema
        )


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and compress each batch, skipping cached texts unless they have a smaller id."""
    min_doc_ids: dict[bytes, int] = {}
    # Spark's shuffle codec is LZ4, which has no entropy coder and leaves prose a third larger than zstd.
    compress = ZstdCompressor(level=1).compress
    for batch in batches:
        if len(min_doc_ids) > _DEDUP_CACHE_SIZE:
            min_doc_ids.clear()
        selected_rows = {}
        for row, (digest, doc_id) in enumerate(
            zip(batch["digest"].to_pylist(), batch["doc_id"].to_pylist())
        ):
            if doc_id < min_doc_ids.get(digest, math.inf):
                min_doc_ids[digest], selected_rows[digest] = doc_id, row
        if selected_rows:
            yield _map_texts(batch.take(list(selected_rows.values())), compress)


def _build_shard(rows: pa.Table) -> Shard:
    order = pc.sort_indices(rows, [("digest", "ascending"), ("doc_id", "ascending")])
    run_starts, _ = find_runs(rows["digest"].take(order).to_numpy())
    distinct = rows.select(["digest", "doc_id", "text"]).take(order.take(run_starts))
    return Shard(
        rows["shard"][0].as_py(), _map_texts(distinct, ZstdDecompressor().decompress)
    )


def _map_texts(rows: Rows, convert: Callable[[bytes], bytes]) -> Rows:
    texts = pa.array(map(convert, rows["text"].to_pylist()), pa.binary())
    return rows.drop_columns("text").append_column("text", texts)
