"""Word shingle sets: hashed for candidate generation and dictionary-encoded for exact comparison.

Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than the shingle
width yields one shingle, and a text with no words yields none.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marginloom.llm import arrays


class ShingleSets(NamedTuple):
    """The concatenated shingle sets of several texts, each sorted ascending, and the size of each set."""

    members: np.ndarray
    sizes: np.ndarray


def hashed_shingles(texts: pa.ChunkedArray, width: int) -> ShingleSets:
    """Return each text's shingles as 64-bit hashes that are stable across tasks."""
    data, offsets = _lowercase_bytes(texts)
    words = arrays.mask_to_slices(arrays.non_whitespace_mask(data), offsets)
    windows, counts = _sliding_windows(
        arrays.hash_slices(data, words), words.counts, width
    )
    return _build_shingle_sets(
        arrays.mix64(windows @ (arrays.mix64(np.arange(width)) | 1)), counts
    )


def dictionary_encoded_shingles(texts: pa.ChunkedArray, width: int) -> ShingleSets:
    """Return each text's shingles as collision-free integer ids, comparable only within this call."""
    data, offsets = _lowercase_bytes(texts)
    word_mask = arrays.non_whitespace_mask(data)
    words = arrays.mask_to_slices(word_mask, offsets)
    word_ids = 1 + _dictionary_encode(
        data[word_mask], arrays.lengths_to_offsets(words.lengths)
    )
    windows, counts = _sliding_windows(word_ids, words.counts, width)
    return _build_shingle_sets(
        _dictionary_encode(windows, np.arange(len(windows) + 1)), counts
    )


def _lowercase_bytes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.get_bytes_and_offsets(texts)
    return np.frombuffer(data.tobytes().lower(), np.uint8), offsets


def _dictionary_encode(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (
        arrays.to_binary_array(values, offsets).dictionary_encode().indices.to_numpy()
    )


def _sliding_windows(
    words: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of words per shingle, zero-padded for short texts, and the row count per text."""
    starts = arrays.lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(starts[-1] + width, words.dtype)
    padded[arrays.concat_ranges(starts[:-1], word_counts)] = words
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return (
        sliding_window_view(padded, width)[arrays.concat_ranges(starts[:-1], counts)],
        counts,
    )


def _build_shingle_sets(shingles: np.ndarray, counts: np.ndarray) -> ShingleSets:
    text_idx, members, _ = arrays.segment_value_counts(shingles, counts)
    return ShingleSets(members, np.bincount(text_idx, minlength=len(counts)))
