"""NumPy helpers for ragged arrays: variable-length segments stored contiguously in one flat array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Slices(NamedTuple):
    """Byte ranges in a buffer of concatenated texts, with the number of ranges per text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0, and unsigned sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=prefix_sums.dtype, out=prefix_sums[1:])
    return np.diff(prefix_sums[lengths_to_offsets(lengths)])


def segment_value_counts(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, value and count of each segment's distinct values, in ascending order."""
    sorted_values = values.copy()
    offsets = lengths_to_offsets(lengths).tolist()
    segment_ids = parent_indices(lengths)
    for start, end in zip(offsets, offsets[1:]):
        sorted_values[start:end].sort()
    run_starts, counts = find_runs(segment_ids, sorted_values)
    return segment_ids[run_starts], sorted_values[run_starts], counts


def get_bytes_and_offsets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment."""
    item_size = values.nbytes // max(len(values), 1)
    byte_offsets = pa.array(offsets * item_size).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def mask_to_slices(mask: np.ndarray, offsets: np.ndarray) -> Slices:
    """Return the maximal runs of true values in a byte mask, split at text boundaries."""
    prev_set = np.insert(mask, 0, False)
    next_set = np.append(mask, False)
    is_boundary = ~(prev_set & next_set)
    is_boundary[offsets] = True
    starts = np.flatnonzero(next_set & is_boundary)
    return Slices(
        starts,
        np.flatnonzero(prev_set & is_boundary) - starts,
        np.diff(starts.searchsorted(offsets)),
    )


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def sliding_64bit_words(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 64-bit word starting at each byte offset, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def hash_slices(data: np.ndarray, slices: Slices) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each slice."""
    word_counts = (slices.lengths + 7) >> 3
    positions = np.repeat(slices.starts, word_counts) + 8 * concat_ranges(
        0, word_counts
    )
    remaining_bytes = np.repeat(slices.starts + slices.lengths, word_counts) - positions
    words = (
        sliding_64bit_words(data)[positions]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return segment_sums(
        mix64(words + remaining_bytes.view(np.uint64) * GOLDEN_RATIO), word_counts
    )
