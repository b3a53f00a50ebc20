"""Byte-level BPE from a ranks file, with merges ordered by a hierarchical-bitmap priority queue.

Scanning a pre-token for each merge takes time quadratic in its length. The queue makes this nearly
linear, so even a megabyte of text without spaces needs no special handling. No shuffle is required.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginloom.llm.arrays import to_binary_array
from marginloom.llm.frames import make_arrow_udf, text_or_empty
from marginloom.llm.word_memo import (
    SPLIT_PATTERN,
    CachedWordEncoder,
    broadcast_vocabulary,
)

_BIT_MASKS = [1 << bit for bit in reversed(range(256))]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each text into a `token_ids` column, using a `.tiktoken` file of base64 tokens and ranks.

    There are no special tokens. Null or empty text yields an empty array. Each row is encoded
    independently, regardless of its other columns.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)
    encode_udf = make_arrow_udf(
        lambda texts: _build_encoder(ranks.value).encode(texts), "array<int>"
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode_documents(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null input or an unknown id yields null."""
    ranks = broadcast_vocabulary(df.sparkSession, ranks_path)
    decode_udf = make_arrow_udf(lambda ids: _decode(ranks.value, ids), "binary")
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode each text in a single Python UDF, adding a `round_trip` struct column.

    The struct holds `packed_ids` (little-endian unsigned 32-bit integers) and the `decoded` bytes.
    """
    ranks = broadcast_vocabulary(docs.sparkSession, ranks_path)

    def round_trip_batch(texts: pa.Array) -> pa.StructArray:
        ids = _build_encoder(ranks.value).encode(texts)
        packed = to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy().astype(int)
        )
        return pa.StructArray.from_arrays(
            [packed, _decode(ranks.value, ids)], ["packed_ids", "decoded"]
        )

    round_trip_udf = make_arrow_udf(
        round_trip_batch, "struct<packed_ids: binary, decoded: binary>"
    )
    return docs.withColumn("round_trip", round_trip_udf(text_or_empty()))


class RankQueue:
    """Priority queue of candidate merge positions, with one bucket per rank.

    A bitmap of 256-bit words tracks the non-empty buckets, and a summary bitmap tracks the non-zero
    words, so two find-first-set operations give the lowest rank. Both bitmaps are ordered from the most
    significant bit, which is the faster end to search in Python.
    """

    def __init__(self, rank_count: int):
        self._buckets: list[list[int]] = [[] for _ in range(rank_count)]
        self._words = [0] * (rank_count // 256 + 1)
        self._word_bits = [1 << bit for bit in reversed(range(len(self._words)))]
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Add a position to the bucket for its rank."""
        heappush(self._buckets[rank], position)
        word_index = rank >> 8
        if word := self._words[word_index]:
            self._words[word_index] = word | _BIT_MASKS[rank & 255]
        else:
            self._words[word_index] = _BIT_MASKS[rank & 255]
            self._summary += self._word_bits[word_index]

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the smallest `(rank, position)` until empty, including entries pushed during iteration."""
        buckets = self._buckets
        words = self._words
        word_count = len(self._words)
        while self._summary:
            word_index = word_count - self._summary.bit_length()
            bit_index = 256 - words[word_index].bit_length()
            rank = 256 * word_index + bit_index
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                words[word_index] -= _BIT_MASKS[bit_index]
                if not words[word_index]:
                    self._summary -= self._word_bits[word_index]
            yield rank, position


class BytePairMerger:
    """Merges adjacent symbols of a pre-token, lowest rank first, until no pair is in the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._token_lengths = [0] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._token_lengths[rank] = len(token)
        self._queue = RankQueue(len(self._token_lengths))

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token ids."""
        get_rank = self._ranks.get
        token_lengths = self._token_lengths
        push = self._queue.push
        if (token_id := get_rank(piece)) is not None:
            return [token_id]
        size = len(piece)
        # Symbols form a linked list of start offsets. A symbol removed by a merge points past the end.
        tombstone = size + 1
        next_start = [*range(1, tombstone), tombstone, tombstone]
        prev_start = list(range(-1, size))
        for start in range(size - 1):
            if (rank := get_rank(piece[start : start + 2])) is not None:
                push(rank, start)
        for rank, start in self._queue.drain():
            middle = next_start[start]
            end = next_start[middle]
            # Symbols only grow, so an entry is stale exactly when its pair and token lengths differ.
            if end - start != token_lengths[rank]:
                continue
            next_start[start], next_start[middle], prev_start[end] = (
                end,
                tombstone,
                start,
            )
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                push(rank, prev_start[start])
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                push(rank, start)
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse the contents of a `.tiktoken` file into a token-to-rank mapping."""
    lines = (line.split(b" ") for line in content.splitlines() if line)
    return {b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=1)
def _build_encoder(content: bytes) -> CachedWordEncoder:
    merge = BytePairMerger(parse_ranks(content)).merge
    split = regex.compile(SPLIT_PATTERN).findall

    def encode(words: list[str]) -> list[list[int]]:
        return [
            [token for piece in split(word) for token in merge(piece.encode())]
            for word in words
        ]

    return CachedWordEncoder(encode)


@lru_cache(maxsize=1)
def _load_vocabulary(content: bytes) -> tuple[pa.Array, pa.Array]:
    ranks = parse_ranks(content)
    return pa.array(ranks.keys(), pa.binary()), pa.array(ranks.values(), pa.int32())


def _decode(content: bytes, ids: pa.ListArray) -> pa.Array:
    tokens, vocab_ids = _load_vocabulary(content)
    pieces = pa.ListArray.from_arrays(
        ids.offsets, tokens.take(pc.index_in(ids.values, vocab_ids))
    )
    return pc.if_else(ids.is_valid(), pc.binary_join(pieces, b""), None)
