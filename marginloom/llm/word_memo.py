"""A per-word tokenization cache for byte-level tokenizers that split text with `SPLIT_PATTERN`."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from marginloom.llm.arrays import to_binary_array, get_bytes_and_offsets

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_VOCABULARY_BYTES = 64 << 20

_BLANK, _SOLID, _LETTER, _MARK = 1, 2, 4, 8
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] |= _BLANK
# UTF-8 leading bytes of characters that cannot be whitespace.
_BYTE_CLASSES[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] |= _SOLID
_BYTE_CLASSES[list(string.ascii_letters.encode())] |= _LETTER
_BYTE_CLASSES[list(string.punctuation.encode())] |= _MARK


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a driver-local vocabulary file so that executors do not need their own copy."""
    if os.path.getsize(path) > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


class CachedWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    When the cache exceeds `max_bytes`, the newer half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        max_bytes: int = 64 << 20,
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Look up cached words in the batch so that the hash table is built on the smaller side.
        batch_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[batch_idx[hits]] = hits
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        chunks = (
            misses.slice(start, 256).cast(pa.string()).to_pylist()
            for start in range(0, len(misses), 256)
        )
        new_ids = [pa.array(self._encode(chunk), self._ids.type) for chunk in chunks]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where texts can be split without changing the `SPLIT_PATTERN` matches.

    The last whitespace character before a word starts a match, and is a match by itself unless it is a
    space. Punctuation after a letter also starts a match.
    """
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES) + bytes(2), np.uint8
    )
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:].copy()
    next_class[offsets - 1] = 0
    is_boundary = (current_class & _BLANK != 0) & (next_class & _SOLID != 0)
    letter_before_punct = (current_class & _LETTER != 0) & (next_class & _MARK != 0)
    is_boundary[1:] |= letter_before_punct[:-1] | (is_boundary[:-1] & (data != 0x20))
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
