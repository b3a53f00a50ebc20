"""Exact substring deduplication across documents, using a bucketed suffix array.

A *window* is the first `min_bytes` bytes of a suffix. Its *anchor* is its minimizer, the minimum hash of its
k-grams. Equal windows have equal anchors, so suffixes can be partitioned by anchor and sorted per bucket.
Adjacent windows usually share an anchor and are shuffled together as one *piece* of text.

1. Count anchors to find those that occur in only one text. Their pieces, the majority, are not shuffled.
2. Shuffle the remaining pieces and sort their suffixes. In each run of equal windows, all but those with
   the smallest document id are duplicates.
3. Frequent anchors are salted across buckets to handle skew. Repartition the earliest windows from each
   salted group by window hash and sort them again.
4. Shuffle the results back to their source shards and merge them into spans.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    length,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marginloom.llm import arrays
from marginloom.llm.arrays import (
    GOLDEN_RATIO,
    Slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    get_bytes_and_offsets,
)
from marginloom.llm.census import BucketedCounter
from marginloom.llm.deep_shallow import sort_suffixes
from marginloom.llm.frames import make_arrow_udf, materialize, unique_column_name
from marginloom.llm.shards import (
    SHARD_BYTES,
    Shard,
    ShardedCorpus,
    doc_id_sort_key,
    text_digest,
    utf8_bytes,
)
from marginloom.operators.relational import join_lookup

_WINDOWS_PER_CHUNK = 64
_WINDOWS_IN_CACHE = 1 << 15
# `place` is a global position: shard number * 2 ** 32 + byte offset in the shard. Rows with null `content`
# are results for the source shard rather than pieces. Either `windows` consecutive windows starting at
# `place` are duplicates, or the window at `place` inherits the duplicate status of the one at offset `follows`.
_SHUFFLE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "family": pa.int32(),
        "doc_id": pa.int64(),
        "place": pa.int64(),
        "windows": pa.int32(),
        "follows": pa.int32(),
        "content": pa.binary(),
    }
)


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    pieces_per_salt: int = 1024,
) -> DataFrame:
    """Add `repeated_spans`, the maximal `[start, end)` ranges of duplicated UTF-8 bytes in each text.

    A byte is duplicated if it is in a `min_bytes`-byte substring that also occurs in a document with a smaller
    id. Rows with the same id are not deduplicated against each other, null ids sort last, and text that is
    null or shorter than `min_bytes` has no spans. `shard_bytes` and `pieces_per_salt` control task size and
    do not affect the result.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be 16 or more")
    shards = ShardedCorpus.of(docs, shard_bytes)
    counter = BucketedCounter.for_about(
        4 * shards.total_bytes / min(min_bytes, 2 * _WINDOWS_PER_CHUNK), shards
    )
    num_buckets = max(counter.buckets, math.ceil(4 * shards.total_bytes / shard_bytes))
    finder = _RepeatedSpanFinder(min_bytes, counter, num_buckets, pieces_per_salt)

    anchor_counts = counter.take(shards, finder.anchors)
    shuffle_rows = shards.visit_with(
        anchor_counts, finder.send_pieces, from_arrow_schema(_SHUFFLE_SCHEMA).toDDL()
    )
    for _ in range(2):
        shuffle_rows = shuffle_rows.groupBy("bucket").applyInArrow(
            lambda rows: finder.sort_bucket(rows), shuffle_rows.schema
        )
    results = shuffle_rows.select(
        shiftright("place", 32).cast("int").alias("shard"),
        "place",
        "windows",
        "follows",
    )
    schema = "digest binary, doc_id long, spans array<struct<start: int, end: int>>"
    span_lookup = materialize(
        shards.visit_with(results, finder.merge_spans, schema), "repeated-spans"
    )

    digest_col = unique_column_name(docs, "digest")
    rank_col = unique_column_name(docs, "rank")
    keyed_docs = docs.drop("repeated_spans").withColumns(
        {digest_col: text_digest(), rank_col: doc_id_sort_key()}
    )
    # A row with no match in the lookup is an exact duplicate of an earlier text.
    num_bytes = length(utf8_bytes())
    full_span = array(struct(lit(0).alias("start"), num_bytes.alias("end")))
    spans = coalesce(
        "repeated_spans", F.slice(full_span, 1, (num_bytes >= min_bytes).cast("int"))
    )
    joined = join_lookup(
        keyed_docs,
        span_lookup.toDF(digest_col, rank_col, "repeated_spans"),
        [digest_col, rank_col],
        "left",
    )
    return joined.withColumn("repeated_spans", spans).drop(digest_col, rank_col)


def deduplicated_bytes(whole_characters: bool = False) -> Column:
    """Return the bytes of `text` outside `repeated_spans`, dropping partial characters if `whole_characters`."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    def remove_spans_batch(rows: pa.StructArray) -> pa.Array:
        return pa.array(
            [
                remove_spans(row["text"], row["repeated_spans"])
                for row in rows.to_pylist()
            ],
            pa.binary(),
        )

    return make_arrow_udf(remove_spans_batch, "binary")(
        struct(utf8_bytes().alias("text"), "repeated_spans")
    )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add `repeated_spans` and remove them from `text`, along with any characters split by a span boundary.

    Rows whose entire text is duplicated are dropped. Null text stays null.
    """
    first_span = get("repeated_spans", 0)
    is_fully_duplicated = (first_span["end"] - first_span["start"]).eqNullSafe(
        length(utf8_bytes())
    )
    deduplicated_text = when(
        col("text").isNotNull(),
        deduplicated_bytes(whole_characters=True).cast("string"),
    )
    return (
        find_repeated_spans(docs, min_bytes)
        .where(~is_fully_duplicated)
        .withColumn("text", deduplicated_text)
    )


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    """Executor-side steps for finding duplicate windows of `width` bytes."""

    width: int
    census: BucketedCounter
    buckets: int
    pieces_per_salt: int

    def pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split the texts into pieces and return each piece's anchor, start offset and window count."""
        start_limits = np.maximum(offsets[1:] - self.width + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[start_limits] = True
        padded = np.pad(data, (0, self.width))
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(data), _WINDOWS_IN_CACHE):
            end = min(start + _WINDOWS_IN_CACHE, len(data))
            min_hashes = self._least_hashes(padded[start : end + self.width - 1])
            is_boundary[start] = True
            is_boundary[start + 1 : end] |= min_hashes[1:] != min_hashes[:-1]
            anchors.append(min_hashes[is_boundary[start:end]])
        boundaries = np.flatnonzero(is_boundary)
        starts, ends = boundaries[:-1], boundaries[1:]
        is_within_text = starts < np.repeat(
            start_limits, np.diff(boundaries.searchsorted(offsets))
        )
        piece_counts = -((starts - ends) // _WINDOWS_PER_CHUNK) * is_within_text
        starts = np.repeat(starts, piece_counts) + _WINDOWS_PER_CHUNK * concat_ranges(
            0, piece_counts
        )
        window_counts = np.minimum(
            np.repeat(ends, piece_counts) - starts, _WINDOWS_PER_CHUNK
        )
        return (
            arrays.mix64(np.repeat(np.concatenate(anchors), piece_counts)),
            starts,
            window_counts,
        )

    def anchors(self, shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchors to count: each text's distinct anchors, and their extra occurrences in that text."""
        data, offsets = get_bytes_and_offsets(shard.texts["text"])
        anchors, starts, _ = self.pieces(data, offsets)
        _, distinct_anchors, counts = arrays.segment_value_counts(
            anchors, np.diff(starts.searchsorted(offsets))
        )
        return distinct_anchors, np.repeat(distinct_anchors, counts - 1)

    def send_pieces(self, shard: Shard, anchor_counts: pa.Table) -> pa.Table:
        """Return shuffle rows for the pieces whose anchor occurs in multiple texts.

        The group key (`family`) is a hash of the anchor and salt. Its low bit is set if the anchor has
        multiple salts.
        """
        data, offsets = get_bytes_and_offsets(shard.texts["text"])
        anchors, starts, window_counts = self.pieces(data, offsets)
        doc_frequencies, extra_counts = self.census.counts(anchor_counts, anchors)
        is_shared = doc_frequencies > 1
        starts = starts[is_shared]
        window_counts = window_counts[is_shared]
        occurrences = (doc_frequencies + extra_counts)[is_shared]
        positions = (shard.number << 32) + starts
        # The second sort gets one window per salt, so the square root balances both passes for the hottest keys.
        group_sizes = np.maximum(self.pieces_per_salt, np.sqrt(occurrences))
        salt_counts = np.ceil(occurrences / group_sizes).astype(np.uint64)
        group_keys = arrays.mix64(
            anchors[is_shared] + arrays.mix64(positions) % salt_counts
        ) << 1 | (salt_counts > 1)
        doc_ids = shard.texts["doc_id"].to_numpy()[
            offsets.searchsorted(starts, side="right") - 1
        ]
        return self._pieces(
            group_keys,
            doc_ids,
            positions,
            _extract_slices(data, starts, window_counts + self.width - 1),
        )

    def sort_bucket(self, rows: pa.Table) -> pa.Table:
        """Sort a bucket's suffixes and emit results, plus single windows still to be compared across salts."""
        prior_results = rows.filter(rows["content"].is_null())
        pieces = rows.filter(rows["content"].is_valid()).sort_by("family")
        if not pieces:
            return prior_results
        data, offsets = get_bytes_and_offsets(pieces["content"])
        group_keys = pieces["family"].to_numpy()
        lengths = np.diff(offsets)
        window_counts = lengths - self.width + 1
        group_ids = np.repeat(parent_indices(find_runs(group_keys)[1]), window_counts)
        suffixes, is_run_start = sort_suffixes(
            data, concat_ranges(offsets[:-1], window_counts), group_ids, self.width
        )

        byte_to_piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        position_deltas = pieces["place"].to_numpy() - offsets[:-1]
        piece_ids = byte_to_piece[suffixes]
        run_ids = np.cumsum(is_run_start) - 1
        doc_ids = pieces["doc_id"].to_numpy()[piece_ids]
        is_duplicate = (
            doc_ids
            > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[run_ids]
        )
        duplicate_mask = np.zeros(len(data), bool)
        duplicate_mask[suffixes[is_duplicate]] = True
        duplicates = arrays.mask_to_slices(duplicate_mask, offsets)
        results = self._findings(
            duplicates.starts + position_deltas[byte_to_piece[duplicates.starts]],
            windows=duplicates.lengths,
        )

        unresolved = np.flatnonzero(~is_duplicate & (group_keys & 1 == 1)[piece_ids])
        positions = suffixes[unresolved] + position_deltas[piece_ids[unresolved]]
        second_pass_tables = self._finalists(
            data,
            suffixes[unresolved],
            run_ids[unresolved],
            doc_ids[unresolved],
            positions,
        )
        return pa.concat_tables(
            [prior_results, results, *second_pass_tables]
        ).combine_chunks()

    def merge_spans(self, shard: Shard, results: pa.Table) -> pa.Table:
        """Merge duplicate windows into spans and return each text's digest, id and spans."""
        offsets = get_bytes_and_offsets(shard.texts["text"])[1]
        duplicates, references = (
            results.filter(results[column].is_valid())
            for column in ("windows", "follows")
        )
        duplicate_mask = np.zeros(offsets[-1], bool)
        duplicate_mask[
            concat_ranges(
                duplicates["place"].to_numpy() & 0xFFFFFFFF,
                duplicates["windows"].to_numpy(),
            )
        ] = True
        duplicate_mask[references["place"].to_numpy() & 0xFFFFFFFF] = duplicate_mask[
            references["follows"].to_numpy()
        ]
        window_runs = arrays.mask_to_slices(duplicate_mask, offsets)
        for step in range(self.width - 1):
            duplicate_mask[window_runs.starts + window_runs.lengths + step] = True
        spans = arrays.mask_to_slices(duplicate_mask, offsets)
        starts = (spans.starts - np.repeat(offsets[:-1], spans.counts)).astype(np.int32)
        bounds = pa.StructArray.from_arrays(
            [starts, starts + spans.lengths.astype(np.int32)], ["start", "end"]
        )
        return shard.texts.drop_columns("text").append_column(
            "spans", arrays.to_list_array(bounds, spans.counts)
        )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: its minimum k-gram hash, with k about half the window width."""
        kgram_size = 8 * (self.width // 16)
        words = arrays.sliding_64bit_words(data)[: len(data) - 7] * GOLDEN_RATIO
        words ^= words >> 32
        hashes = np.zeros(len(data) - kgram_size + 1, np.uint64)
        for offset in range(0, kgram_size, 8):
            hashes += words[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO
        covered = 1
        kgrams_per_window = self.width - kgram_size + 1
        while step := min(covered, kgrams_per_window - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _finalists(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        run_ids: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
    ) -> tuple[pa.Table, pa.Table]:
        """Select one representative per run of equal windows and shard for the second sort.

        Returns the representatives, and result rows linking every other window to its representative.
        """
        order = np.lexsort((positions, run_ids))
        group_starts, group_sizes = find_runs(run_ids[order], positions[order] >> 32)
        representatives = order[group_starts]
        widths = np.full(len(representatives), self.width)
        group_keys = (
            arrays.hash_slices(
                data,
                Slices(
                    starts[representatives], widths, np.array([len(representatives)])
                ),
            )
            << 1
        )
        windows = self._pieces(
            group_keys,
            doc_ids[representatives],
            positions[representatives],
            _extract_slices(data, starts[representatives], widths),
        )
        targets = np.repeat(representatives, group_sizes)
        is_reference = order != targets
        return windows, self._findings(
            positions[order[is_reference]],
            follows=positions[targets[is_reference]] & 0xFFFFFFFF,
        )

    def _pieces(
        self,
        group_keys: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
        content: pa.Array,
    ) -> pa.Table:
        # 16 bits distinguish most groups within a bucket. Collisions are harmless: the groups are sorted together.
        return self._traffic(
            group_keys,
            family=group_keys & 0xFFFF,
            doc_id=doc_ids,
            place=positions,
            content=content,
        )

    def _findings(self, positions: np.ndarray, **columns: np.ndarray) -> pa.Table:
        return self._traffic(
            arrays.mix64(positions >> 32), place=positions, **columns
        ).sort_by("place")

    def _traffic(
        self, hashes: np.ndarray, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        columns["bucket"] = (hashes >> 32) * self.buckets >> 32
        return pa.table(
            [
                columns.get(name, pa.nulls(len(hashes)))
                for name in _SHUFFLE_SCHEMA.names
            ],
            schema=_SHUFFLE_SCHEMA,
        )


def _extract_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping slices of `data` as an Arrow binary array."""
    width = lengths.max(initial=1)
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    return arrays.to_binary_array(
        rows[np.arange(width) < lengths[:, None]], lengths_to_offsets(lengths)
    )
