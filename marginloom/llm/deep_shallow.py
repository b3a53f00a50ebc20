"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across groups with NumPy.

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort to a shallow depth. Remaining
ties share a long prefix, on which quicksort would be slow, so they are resolved with blind tries.
"""

from __future__ import annotations

import numpy as np

from marginloom.llm.arrays import (
    sliding_64bit_words,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

_BUCKET_BYTES = 2
_SHALLOW_BYTES = 18


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by group id and their first `depth` bytes.

    Returns the suffix array and a mask marking the start of each run of equal sort keys. Each suffix must
    have at least `depth` bytes, and `depth` must be at least 10.
    """
    words = sliding_64bit_words(data, ">u8").astype(np.uint64)
    buckets = (
        group_ids.astype(np.uint64) << 8 * _BUCKET_BYTES
        | words[starts] >> 64 - 8 * _BUCKET_BYTES
    )
    order = np.argsort(buckets)
    suffixes = starts[order]
    is_run_start = np.zeros(len(starts), bool)
    is_run_start[find_runs(buckets[order])[0]] = True

    shallow_depth = min(_SHALLOW_BYTES, depth - (depth - _BUCKET_BYTES) % 8)
    _multikey_quicksort(words, suffixes, is_run_start, shallow_depth)

    group_starts, sizes = _find_tied_groups(is_run_start)
    positions = concat_ranges(group_starts, sizes)
    # The last word may overlap the previous one. It only breaks ties, so the shared bytes are already equal.
    deep_offsets = np.minimum(np.arange(shallow_depth, depth, 8), depth - 8)
    ranks = _BlindTries(words, suffixes[positions], sizes, deep_offsets).ranks()
    order = np.argsort(ranks, kind="stable")
    suffixes[positions] = suffixes[positions[order]]
    is_run_start[positions[find_runs(ranks[order])[0]]] = True
    return suffixes, is_run_start


def _find_tied_groups(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and sizes of the groups of suffixes that are still tied."""
    group_starts = np.flatnonzero(is_run_start)
    sizes = np.diff(group_starts, append=len(is_run_start))
    return group_starts[sizes > 1], sizes[sizes > 1]


def _multikey_quicksort(
    words: np.ndarray, suffixes: np.ndarray, is_run_start: np.ndarray, max_depth: int
) -> None:
    """Sort tied groups in place by three-way partitioning around 8-byte pivots.

    Only the partition equal to the pivot advances to the next 8 bytes.
    """
    rng = np.random.default_rng(0)
    group_starts, sizes = _find_tied_groups(is_run_start)
    depths = np.full(len(group_starts), _BUCKET_BYTES)
    while len(group_starts):
        positions = concat_ranges(group_starts, sizes)
        group_ids = parent_indices(sizes)
        tied_suffixes = suffixes[positions]
        keys = words[tied_suffixes + depths[group_ids]]
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(1 << 30) % sizes][
            group_ids
        ]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        suffixes[positions] = tied_suffixes[np.argsort(partition_ids, kind="stable")]

        sizes = np.bincount(partition_ids)
        non_empty = np.flatnonzero(sizes)
        sizes = sizes[non_empty]
        group_starts = positions[lengths_to_offsets(sizes)[:-1]]
        depths = depths[non_empty // 3] + 8 * (non_empty % 3 == 1)
        is_run_start[group_starts] = True
        unfinished = (sizes > 1) & (depths < max_depth)
        group_starts = group_starts[unfinished]
        sizes = sizes[unfinished]
        depths = depths[unfinished]


class _BlindTries:
    """One compressed binary trie per group, with branch nodes that store only the bit position to test.

    A lookup follows those bits to a single leaf, then compares the suffix with that leaf in full.
    Suffix `i` is leaf node `i`, and the branch created by inserting it is node `count + i`. Edges are also
    numbered: first the incoming edge of each root, then the two outgoing edges of each branch.
    """

    def __init__(
        self,
        words: np.ndarray,
        suffixes: np.ndarray,
        sizes: np.ndarray,
        word_offsets: np.ndarray,
    ):
        self._words = words
        self._suffixes = suffixes
        self._word_offsets = word_offsets
        self._count = len(suffixes)
        self._roots = len(sizes)
        self._group = parent_indices(sizes)
        self._end = 64 * len(word_offsets)
        self._target = np.concatenate(
            [lengths_to_offsets(sizes)[:-1], np.zeros(2 * self._count, np.int64)]
        )
        # Leaves use the bit position past the end as a sentinel that terminates traversal.
        self._tested_bit = np.full(2 * self._count, self._end)

    def ranks(self) -> np.ndarray:
        """Insert all suffixes and return their dense ranks. Equal suffixes in a group share a rank."""
        suffix_to_leaf = np.arange(self._count)
        pending = np.arange(self._count)
        while len(pending):
            leaves = self._target[self._walk(pending, np.full(len(pending), self._end))]
            mismatch_bits = self._first_difference(pending, leaves)
            is_equal = mismatch_bits == self._end
            suffix_to_leaf[pending[is_equal]] = leaves[is_equal]
            pending = pending[~is_equal]
            mismatch_bits = mismatch_bits[~is_equal]
            # Insertions on different edges cannot conflict, so insert one suffix per edge and retry the rest.
            edges, selected = np.unique(
                self._walk(pending, mismatch_bits), return_index=True
            )
            self._branch(edges, pending[selected], mismatch_bits[selected])
            pending = np.delete(pending, selected)
        leaves = self._leaves_in_order()
        ranks = np.empty(self._count, np.int64)
        ranks[leaves] = np.arange(len(leaves))
        return ranks[suffix_to_leaf]

    def _bit(self, suffix_ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        words = self._words[
            self._suffixes[suffix_ids] + self._word_offsets[bit_positions >> 6]
        ]
        return words.view(np.int64) >> (63 - (bit_positions & 63)) & 1

    def _edge_from(self, branches: np.ndarray, sides: np.ndarray) -> np.ndarray:
        return self._roots + 2 * (branches - self._count) + sides

    def _walk(self, suffix_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the first edge on each suffix's path whose target tests its stop bit or a later bit."""
        edges = self._group[suffix_ids]
        active = np.arange(len(suffix_ids))
        while len(active):
            nodes = self._target[edges[active]]
            should_descend = self._tested_bit[nodes] < stop_bits[active]
            active = active[should_descend]
            nodes = nodes[should_descend]
            edges[active] = self._edge_from(
                nodes, self._bit(suffix_ids[active], self._tested_bit[nodes])
            )
        return edges

    def _first_difference(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        left_starts = self._suffixes[left_ids]
        right_starts = self._suffixes[right_ids]
        mismatch_bits = np.full(len(left_ids), self._end)
        for index, offset in reversed(list(enumerate(self._word_offsets))):
            difference = (
                self._words[offset:][left_starts] ^ self._words[offset:][right_starts]
            )
            mismatches = np.flatnonzero(difference)
            smeared_bits = difference[mismatches]
            for shift in (1, 2, 4, 8, 16, 32):
                smeared_bits |= smeared_bits >> shift
            mismatch_bits[mismatches] = 64 * (index + 1) - np.bitwise_count(
                smeared_bits
            ).astype(np.int64)
        return mismatch_bits

    def _branch(
        self, edges: np.ndarray, suffix_ids: np.ndarray, bit_positions: np.ndarray
    ) -> None:
        branches = self._count + suffix_ids
        sides = self._bit(suffix_ids, bit_positions)
        self._tested_bit[branches] = bit_positions
        self._target[self._edge_from(branches, sides)] = suffix_ids
        self._target[self._edge_from(branches, 1 - sides)] = self._target[edges]
        self._target[edges] = branches

    def _leaves_in_order(self) -> np.ndarray:
        nodes = self._target[: self._roots]
        while (is_branch := nodes >= self._count).any():
            nodes = np.repeat(nodes, 1 + is_branch)
            to_expand = np.flatnonzero(nodes >= self._count)
            nodes[to_expand] = self._target[
                self._edge_from(nodes[to_expand], np.arange(len(to_expand)) & 1)
            ]
        return nodes
