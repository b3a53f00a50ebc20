"""Static range asymmetric numeral system (rANS) codec for token ids.

The ids are split into independent blocks that share one frequency table. Within a block, 16 coders process
the ids round-robin and interleave their 32-bit words. Coding is vectorized across blocks with NumPy.

Stream layout (little-endian):

    header       "RANS", precision (u32), symbol count (u32), id count (u64)
    table        per symbol: id (u32), frequency (u32); the frequencies sum to 2 ** precision
    checkpoints  per block: coder states (16 x u64), first word offset (u64), CRC-32 of its ids (u32)
    CRC-32       of all the above (u32)
    words        (u32)
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

from marginloom.llm.arrays import lengths_to_offsets, concat_ranges

_LANES, _STEPS = 16, 512
IDS_PER_BLOCK = _LANES * _STEPS

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4sIIQ")
_CHECKSUM = struct.Struct("<I")
_SYMBOL_DTYPE = np.dtype([("id", "<u4"), ("frequency", "<u4")])
_CHECKPOINT_DTYPE = np.dtype(
    [("states", "<u8", _LANES), ("first_word", "<u8"), ("checksum", "<u4")]
)
# Renormalization keeps each coder state between this bound and 2 ** 63.
_STATE_LOWER_BOUND = 1 << 31


class CorruptStreamError(ValueError):
    """Raised when a stream is malformed or fails checksum validation."""


def encode(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids in the range [0, 2 ** 24)."""
    if not 0 <= ids.min() <= ids.max() < 1 << 24:
        raise ValueError("token ids must lie between 0 and 2 ** 24")
    ids, counts = ids.astype("<u4"), np.bincount(ids)
    table = np.zeros(np.count_nonzero(counts), _SYMBOL_DTYPE)
    precision = max(16, len(table).bit_length() + 4)
    frequencies = _normalize_frequencies(counts, 1 << precision)
    table["id"], table["frequency"] = np.flatnonzero(counts), frequencies[counts > 0]

    checkpoints = np.zeros(-(-len(ids) // IDS_PER_BLOCK), _CHECKPOINT_DTYPE)
    checkpoints["states"], words, word_counts = _encode_blocks(
        ids, frequencies, precision
    )
    checkpoints["first_word"] = lengths_to_offsets(word_counts)[:-1]
    checkpoints["checksum"] = _block_checksums(ids)

    metadata = (
        _HEADER.pack(_MAGIC, precision, len(table), len(ids))
        + table.tobytes()
        + checkpoints.tobytes()
    )
    return metadata + _CHECKSUM.pack(crc32(metadata)) + words.tobytes()


def decode(stream: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Return the ids at positions `[start, stop)`, decoding only their blocks and verifying each checksum."""
    precision, id_count, table, checkpoints, words = _parse_stream(stream)
    stop = id_count if stop is None else min(stop, id_count)
    if start >= stop:
        return np.empty(0, "<u4")
    block_start = start - start % IDS_PER_BLOCK
    checkpoints = checkpoints[start // IDS_PER_BLOCK : -(-stop // IDS_PER_BLOCK)]
    ids = _decode_blocks(checkpoints, words, table, precision)[: id_count - block_start]
    if _block_checksums(ids) != checkpoints["checksum"].tolist():
        raise CorruptStreamError("a block does not match its checksum")
    return ids[start - block_start : stop - block_start]


def _normalize_frequencies(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale counts to integer frequencies that sum to `total`, never rounding a nonzero count to 0."""
    frequencies = (counts > 0) + counts * (
        total - np.count_nonzero(counts)
    ) // counts.sum()
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


def _block_checksums(ids: np.ndarray) -> list[int]:
    return [
        crc32(ids[start : start + IDS_PER_BLOCK])
        for start in range(0, len(ids), IDS_PER_BLOCK)
    ]


def _encode_blocks(
    symbols: np.ndarray, frequencies: np.ndarray, precision: int
) -> tuple[np.ndarray, ...]:
    # Pad the last block with a symbol of probability 1, which leaves the coder state unchanged.
    padded = np.pad(
        symbols, (0, -len(symbols) % IDS_PER_BLOCK), constant_values=len(frequencies)
    )
    cumulative_freqs = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
        np.uint64
    )
    frequencies = np.append(frequencies, 1 << precision).astype(np.uint64)

    symbols_by_step = _transpose_blocks_and_steps(padded.reshape(-1, IDS_PER_BLOCK))
    states = np.full(symbols_by_step.shape[1], _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbols_by_step.shape, "<u4")
    emit_mask = np.empty(symbols_by_step.shape, bool)
    for step in reversed(range(_STEPS)):
        symbol = symbols_by_step[step].astype(np.intp)
        frequency = frequencies.take(symbol)
        emit_mask[step], words[step] = states >> (63 - precision) >= frequency, states
        states >>= emit_mask[step] * np.uint64(32)
        states += states // frequency * (
            (1 << precision) - frequency
        ) + cumulative_freqs.take(symbol)
    words = _transpose_blocks_and_steps(words)
    emit_mask = _transpose_blocks_and_steps(emit_mask)
    return (
        states.reshape(-1, _LANES),
        words.take(np.flatnonzero(emit_mask)),
        emit_mask.sum(axis=1),
    )


def _decode_blocks(
    checkpoints: np.ndarray, words: np.ndarray, table: np.ndarray, precision: int
) -> np.ndarray:
    frequencies = table["frequency"].astype(np.int64)
    cumulative_freqs = lengths_to_offsets(table["frequency"])
    slot_to_symbol = np.repeat(
        np.arange(len(table), dtype=np.min_scalar_type(len(table))), frequencies
    )
    # Append a sentinel word: the last block's padding is discarded, but decoding it still needs input.
    words = np.append(words, np.uint32(0))
    symbol_to_id = table["id"].copy()

    states = checkpoints["states"].astype(np.int64).ravel()
    read_offsets = checkpoints["first_word"].astype(np.int64)
    ids = np.empty((_STEPS, len(states)), "<u4")
    for step in range(_STEPS):
        slots = states & ((1 << precision) - 1)
        symbol = slot_to_symbol.take(slots).astype(np.intp)
        ids[step] = symbol_to_id.take(symbol)
        states = (
            frequencies.take(symbol) * (states >> precision)
            + slots
            - cumulative_freqs.take(symbol)
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        read_counts = np.bincount(renorm_lanes // _LANES, minlength=len(read_offsets))
        states[renorm_lanes] = states.take(renorm_lanes) << 32 | words.take(
            concat_ranges(read_offsets, read_counts), mode="clip"
        )
        read_offsets += read_counts
    return _transpose_blocks_and_steps(ids).ravel()


def _transpose_blocks_and_steps(rows: np.ndarray) -> np.ndarray:
    """Transpose between block-major and step-major layout, treating each group of lanes as one element."""
    return np.ascontiguousarray(rows.view(f"V{_LANES * rows.itemsize}").T).view(
        rows.dtype
    )


def _parse_stream(stream: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    if len(stream) < _HEADER.size or not stream.startswith(_MAGIC):
        raise CorruptStreamError("not a stream of token ids")
    _, precision, symbol_count, id_count = _HEADER.unpack_from(stream)
    block_count = -(-id_count // IDS_PER_BLOCK)
    table_end = _HEADER.size + symbol_count * _SYMBOL_DTYPE.itemsize
    metadata_end = table_end + block_count * _CHECKPOINT_DTYPE.itemsize
    words_start = metadata_end + _CHECKSUM.size
    if stream[metadata_end:words_start] != _CHECKSUM.pack(crc32(stream[:metadata_end])):
        raise CorruptStreamError(
            "the table or the checkpoints do not match their checksum"
        )
    return (
        precision,
        id_count,
        np.frombuffer(stream, _SYMBOL_DTYPE, symbol_count, _HEADER.size),
        np.frombuffer(stream, _CHECKPOINT_DTYPE, block_count, table_end),
        np.frombuffer(stream, "<u4", (len(stream) - words_start) // 4, words_start),
    )
