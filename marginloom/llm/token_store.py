"""Store a corpus as one ordered sequence of token ids, compressed with rANS.

A store is a directory with two tables. Parquet serves only as a container, so that Spark commits the files
exactly once on any file system, regardless of task retries.

    segments  whole documents, about two million tokens per row: `part` (the writer's partition id), `offset`
              (token offset within that part), the document ids and lengths, and a `stream` in `rans` format
    parts     `part` and `start` (its token offset in the corpus); written last to mark the store complete
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, substring
from tokenizers import Tokenizer

from marginloom.llm import rans
from marginloom.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from marginloom.llm.frames import configure_workers, text_or_empty
from marginloom.llm.word_memo import CachedWordEncoder, broadcast_vocabulary
from marginloom.operators.ordering import with_running_aggregates
from marginloom.sources.parquet import read_table, table_path, write_table

_SEGMENT_SCHEMA = """part int, offset long, n_ids long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, lengths array<int>, stream binary"""
# Each row holds megabytes of incompressible bytes, which Parquet's defaults are not tuned for.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    segment_ids: int = 1 << 21,
) -> None:
    """Tokenize each text with a `tokenizers` file, append `end_id`, and write the tokens in `doc_id` order.

    Special token strings are encoded as ordinary text, and a null or empty text yields only `end_id`.
    Every row is stored: duplicate ids are ordered by text, and null ids sort last. Other columns are
    dropped. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    to_segments = partial(
        _segments, broadcast_vocabulary(spark, tokenizer_path), end_id, segment_ids
    )
    by_id = asc_nulls_last("doc_id")
    (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        # Including a text prefix lets a skewed doc_id spread across several partitions.
        .repartitionByRange(by_id, substring("text", 1, 64))
        .sortWithinPartitions(by_id, "text")
        .mapInArrow(to_segments, _SEGMENT_SCHEMA)
        .write.options(**_PARQUET_OPTIONS)
        .parquet(table_path(store_dir, "segments"))
    )
    sizes = (
        read_table(spark, store_dir, "segments")
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    ends = with_running_aggregates(
        sizes.withColumn("end", col("n_ids")), ["part"], {"end": F.sum}
    )
    write_table(
        ends.select("part", (col("end") - col("n_ids")).alias("start")),
        store_dir,
        "parts",
    )


def read_token_store(
    spark: SparkSession,
    store_dir: str,
    doc_ids: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (corpus token offset), `n_tokens` and `token_ids`.

    `token_ids` includes the end id. It is an array or, if `packed`, little-endian uint32 bytes that a
    trainer can memory-map. If `doc_ids` gives an inclusive (first, last) range, only the blocks containing
    those documents are decoded. Corrupt data fails the read with `rans.CorruptStreamError`.
    """
    configure_workers(spark)
    # Small enough to broadcast: one row of two numbers per writer task.
    parts = broadcast(read_table(spark, store_dir, "parts"))
    segments = read_table(spark, store_dir, "segments")
    if doc_ids:
        segments = segments.where(
            (segments.last_doc_id >= doc_ids[0]) & (segments.first_doc_id <= doc_ids[1])
        )
    id_type = "binary" if packed else "array<int>"
    schema = f"part int, doc_id long, offset long, n_tokens long, token_ids {id_type}"
    return (
        segments.mapInArrow(partial(_decode_segments, doc_ids, packed), schema)
        .join(parts, "part")
        .select(
            "doc_id",
            (col("start") + col("offset")).alias("start"),
            "n_tokens",
            "token_ids",
        )
    )


@lru_cache(maxsize=1)
def _build_text_encoder(definition: bytes) -> Callable[[pa.Array], pa.ListArray]:
    # Disable tokenizer threads by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if _encodes_words_separately(json.loads(definition)):
        return CachedWordEncoder(encode).encode
    return lambda texts: pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))


def _encodes_words_separately(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _segments(
    tokenizer: Broadcast[bytes],
    end_id: int,
    segment_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = _build_text_encoder(tokenizer.value)
    offset = 0
    encoded = (
        pa.table({"doc_id": batch["doc_id"], "ids": encode(batch["text"])})
        for batch in batches
    )
    for documents in _rebatch_into_segments(encoded, segment_ids):
        doc_ids = documents["doc_id"].combine_chunks()
        tokens = documents["ids"].combine_chunks()
        lengths = tokens.value_lengths().to_numpy()
        ids = np.insert(
            tokens.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], end_id
        )
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "n_ids": [len(ids)],
                "first_doc_id": pa.array([pc.min(doc_ids)], pa.int64()),
                "last_doc_id": pa.array([pc.max(doc_ids)], pa.int64()),
                "doc_ids": to_list_array(doc_ids, np.array([len(lengths)])),
                "lengths": to_list_array(lengths + 1, np.array([len(lengths)])),
                "stream": [rans.encode(ids)],
            }
        )
        offset += len(ids)


def _rebatch_into_segments(
    tables: Iterator[pa.Table], segment_ids: int
) -> Iterator[pa.Table]:
    """Rebatch whole documents into segments, flushing each once it reaches `segment_ids` tokens."""
    pending = None
    for table in tables:
        pending = pa.concat_tables([pending, table]) if pending else table
        offsets = lengths_to_offsets(
            pc.list_value_length(pending["ids"]).to_numpy() + 1
        )
        start = 0
        while (end := offsets.searchsorted(offsets[start] + segment_ids)) < len(
            offsets
        ):
            yield pending[start:end]
            start = end
        pending = pending[start:]
    if pending:
        yield pending


def _decode_segments(
    wanted: tuple[int, int] | None, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in (row for batch in batches for row in batch.to_pylist()):
        doc_ids, offsets = segment["doc_ids"], lengths_to_offsets(segment["lengths"])
        start, end = 0, len(doc_ids)
        if wanted:
            non_null_ids = np.array(
                [doc_id for doc_id in doc_ids if doc_id is not None], np.int64
            )
            start = non_null_ids.searchsorted(wanted[0])
            end = non_null_ids.searchsorted(wanted[1], side="right")
        lengths = np.diff(offsets[start : end + 1])
        ids = rans.decode(segment["stream"], offsets[start], offsets[end]).view(
            np.int32
        )
        yield pa.record_batch(
            {
                "part": np.full(len(lengths), segment["part"], np.int32),
                "doc_id": pa.array(doc_ids[start:end], pa.int64()),
                "offset": segment["offset"] + offsets[start:end],
                "n_tokens": lengths,
                "token_ids": (
                    to_binary_array(ids, lengths_to_offsets(lengths))
                    if packed
                    else to_list_array(ids, lengths)
                ),
            }
        )
