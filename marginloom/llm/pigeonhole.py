"""Partition-based candidate filter for Jaccard similarity joins (Deng, Li, Wen and Feng, 2015).

Each band of set sizes partitions the shingle hash space into its own number of segments. Two similar sets
differ in at most H shingles. Probing a whole-segment signature finds the sets that match exactly in that
segment, and also probing its 1-deletion neighbourhood finds those that differ by one shingle. By the
pigeonhole principle, any H + 1 such probes find every similar set, so probes are allocated to the shortest
posting lists.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from marginloom.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    segment_sums,
)
from marginloom.llm.shingles import ShingleSets

WHOLE, DELETION = 1, 2

_BAND_LOWER_BOUNDS = 3 ** np.arange(21)


class Postings(NamedTuple):
    """Inverted index postings, grouped by set.

    `holds` is the signature type a posting is indexed as, and `wants` is a bitmask of the types it probes for.
    """

    counts: np.ndarray
    signatures: np.ndarray
    holds: np.ndarray
    wants: np.ndarray


class PartitionSignatures:
    """Signatures of shingle sets: one per segment in `wholes`, and one per shingle in `deletions`.

    A pair is matched in the size band of its smaller set. Each set therefore has an *entry* in its own band,
    where it is indexed and probes, and a probe-only entry in each lower band that passes the length filter.
    """

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        numerator, denominator = threshold.as_integer_ratio()
        own_bands = _get_size_band(sets.sizes)
        lowest_bands = _get_size_band(-(-sets.sizes * numerator // denominator))
        entry_counts = (own_bands - lowest_bands + 1) * (sets.sizes > 0)
        self._set_count = len(sets.sizes)
        self._set = parent_indices(entry_counts)
        bands = concat_ranges(lowest_bands, entry_counts)
        sizes = sets.sizes[self._set]
        max_sizes = _BAND_LOWER_BOUNDS[bands + 1] - 1
        self._is_indexed = bands == own_bands[self._set]
        self._segments = max_sizes * (denominator - numerator) // numerator + 1
        # Maximum symmetric difference between an entry and a match of equal or smaller size, or of any size.
        self._to_smaller = (
            (sizes + np.minimum(sizes, max_sizes))
            * (denominator - numerator)
            // (denominator + numerator)
        )
        self._to_any = np.where(
            self._is_indexed,
            sizes * (denominator - numerator) // numerator,
            self._to_smaller,
        )

        shingles = sets.members[
            concat_ranges(lengths_to_offsets(sets.sizes)[self._set], sizes)
        ]
        slot_offsets = lengths_to_offsets(self._segments)
        # A slot is one segment of one entry. Segments are hash ranges, so a slot's shingles are contiguous.
        segment_ids = (shingles >> 33).view(np.int64) * np.repeat(
            self._segments, sizes
        ) >> 31
        self._slot = np.repeat(slot_offsets[:-1], sizes) + segment_ids
        self._slot_sizes = np.bincount(self._slot, minlength=slot_offsets[-1])
        self.wholes = mix64(concat_ranges(bands << 40, self._segments)) + segment_sums(
            shingles, self._slot_sizes
        )
        self.deletions = self.wholes[self._slot] - shingles

    def postings(
        self, whole_counts: np.ndarray, deletion_counts: np.ndarray
    ) -> Postings:
        """Allocate probes and build postings from each signature's whole-segment and deletion frequencies.

        Counts may be overestimates, and may be 0 for a signature with no matches. Those signatures are
        pruned, as are entries with more empty posting lists than their maximum symmetric difference.
        """
        exact_costs = np.maximum(whole_counts[0] - 1, 0)
        deletion_costs = whole_counts[1] + segment_sums(
            deletion_counts[0], self._slot_sizes
        )
        zero_cost_probes = segment_sums(
            (exact_costs == 0) * (1 + (deletion_costs == 0)), self._segments
        )
        entry_ids = parent_indices(self._segments)
        is_candidate = (zero_cost_probes <= self._to_any)[entry_ids]
        probes = np.zeros(len(entry_ids), np.int8)
        probes[is_candidate] = self._allocate(
            entry_ids[is_candidate],
            exact_costs[is_candidate],
            deletion_costs[is_candidate],
        )

        is_indexed = is_candidate & self._is_indexed[entry_ids]
        whole_slots = np.flatnonzero(
            (is_indexed | (probes > 0)) & (whole_counts[0] > 0)
        )
        deletion_indices = np.flatnonzero(
            (is_indexed | (probes == 2))[self._slot] & (deletion_counts[0] > 0)
        )
        deletion_slots = self._slot[deletion_indices]
        signatures = np.concatenate(
            [self.wholes[whole_slots], self.deletions[deletion_indices]]
        ).view(np.int64)
        index_flags = np.concatenate(
            [WHOLE * is_indexed[whole_slots], DELETION * is_indexed[deletion_slots]]
        ).astype(np.int8)
        whole_probe_flags = np.array([0, WHOLE, WHOLE | DELETION])[probes[whole_slots]]
        probe_flags = np.concatenate(
            [whole_probe_flags, WHOLE * (probes[deletion_slots] == 2)]
        ).astype(np.int8)
        set_ids = self._set[entry_ids[np.concatenate([whole_slots, deletion_slots])]]
        order = np.argsort(set_ids, kind="stable")
        return Postings(
            np.bincount(set_ids, minlength=self._set_count),
            signatures[order],
            index_flags[order],
            probe_flags[order],
        )

    def _allocate(
        self, entry_ids: np.ndarray, exact_costs: np.ndarray, deletion_costs: np.ndarray
    ) -> np.ndarray:
        """Return the probe count (0, 1 or 2) per slot, greedily selecting each entry's lowest-cost probes.

        A slot's deletion probe is only selected after its exact probe.
        """
        costs = np.stack(
            [exact_costs, np.maximum(exact_costs, deletion_costs)], axis=1
        ).ravel()
        probe_entry_ids = np.repeat(entry_ids, 2)
        order = np.lexsort((costs, probe_entry_ids))
        selected = order[
            concat_ranges(0, np.bincount(probe_entry_ids))
            <= self._to_smaller[probe_entry_ids]
        ]
        return np.bincount(selected // 2, minlength=len(entry_ids))


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return _BAND_LOWER_BOUNDS.searchsorted(sizes, side="right") - 1
