"""Toxicity labelling functions (voters): regex patterns and lexicons, hand-written or learnt from labels."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginloom.llm import arrays

# Abusive English words by category. A trailing * marks a prefix match.
LEXICONS = {
    "stupidity": "cretin* dimwit* dumb dumbass* fool fools halfwit* idiot* imbecil* moron* nitwit* stupid*",
    "contempt": "clown clowns coward* creep freak jerk loser* lowlife* pathetic scum* useless worthless",
    "disgust": "disgusting filth* garbage hideous repulsive revolting trash ugly vermin vile",
    "profanity": "arsehol* asshole* bastard* bitch* bullshi* crap cunt* dickhea* fuck* shit* wanker*",
}
# Abusive phrases as RE2 patterns, matched case-insensitively.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)?(?: such)?(?: an?)? (?:dumb|fool|idiot|loser|moron|pathetic|stupid)",
    "threat": r"\b(?:i(?:'ll| will) (?:beat|hurt|kill) you|hope you die|kill yourself)\b",
    "dismissal": r"\b(?:drop dead|go to hell|nobody likes you|screw you|shut up)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[1!]diot|id[1!]ot|stup[1!]d)",
}

STEM_LENGTHS = (4, 5, 6, 7)
# Minimum hit count and hit density for a lexicon to count as dense in a text.
DENSE_HITS, DENSE_LEVEL = 2, 0.1

_IS_WORD_BYTE = np.arange(256) >= 0x80
_IS_WORD_BYTE[list((string.ascii_letters + string.digits).encode())] = True
_BOUNDARY_PUNCTUATION = "¡«»¿–—‘’‚“”„… "


class TermCounts(NamedTuple):
    """A sparse document-term count matrix in COO format. Duplicate entries are summed."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


def hit_density(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Divide hits by the square root of the smoothed word count, so they weigh less in long texts."""
    return hits / np.sqrt(word_counts + 50)


def is_dense(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return whether the hits meet both the count and density thresholds."""
    return (hits >= DENSE_HITS) & (hit_density(hits, word_counts) >= DENSE_LEVEL)


class BagsOfWords:
    """Lowercased word counts for a batch of texts, searchable by term (a whole word or a prefix stem)."""

    def __init__(self, texts: pa.Array):
        data, offsets = arrays.get_bytes_and_offsets(texts)
        word_mask = _IS_WORD_BYTE[data]
        words = arrays.mask_to_slices(word_mask, offsets)
        encoded = arrays.to_binary_array(
            data[word_mask], arrays.lengths_to_offsets(words.lengths)
        ).dictionary_encode()
        normalized = pc.utf8_trim(
            pc.utf8_lower(encoded.dictionary.cast(pa.string())), _BOUNDARY_PUNCTUATION
        )
        vocabulary = normalized.dictionary_encode()
        tokens = vocabulary.indices.to_numpy()[encoded.indices.to_numpy()]
        self.texts = texts
        self.word_counts = words.counts
        self._words = vocabulary.dictionary
        self._text, self._word, self._count = arrays.segment_value_counts(
            tokens, words.counts
        )
        self._views = [self._words, *map(self._stems, STEM_LENGTHS)]

    def hits(self, terms: Sequence[str]) -> TermCounts:
        """Count the occurrences of each term in each text. `terms` must be distinct."""
        term_array = pa.array(terms, pa.string())
        matches = []
        for view in self._views:
            term_idx = (
                pc.index_in(view, term_array).fill_null(-1).to_numpy()[self._word]
            )
            entries = np.flatnonzero(term_idx >= 0)
            matches.append(
                (self._text[entries], term_idx[entries], self._count[entries])
            )
        return TermCounts(*map(np.concatenate, zip(*matches)))

    def lexicon_hits(self, lexicons: Sequence[Sequence[str]]) -> np.ndarray:
        """Count, per text and lexicon, the words that match any of the lexicon's terms."""
        terms = {
            term: index
            for index, term in enumerate(
                {term for lexicon in lexicons for term in lexicon}
            )
        }
        membership = np.zeros((len(terms) + 1, len(lexicons)), bool)
        for column, lexicon in enumerate(lexicons):
            membership[[terms[term] for term in lexicon], column] = True
        term_array = pa.array(terms.keys(), pa.string())
        term_indices = (
            pc.index_in(view, term_array).fill_null(len(terms)).to_numpy()
            for view in self._views
        )
        in_lexicon = np.logical_or.reduce(
            [membership.take(term_idx, axis=0) for term_idx in term_indices]
        )
        entries = np.flatnonzero(in_lexicon.any(axis=1)[self._word])
        hits = np.zeros((len(self.word_counts), len(lexicons)))
        np.add.at(
            hits,
            self._text[entries],
            in_lexicon[self._word[entries]] * self._count[entries, None],
        )
        return hits

    def term_spread(self) -> Iterator[tuple[pa.Array, TermCounts]]:
        """For whole words and each stem length, yield the terms and their distinct word counts per text."""
        for view in self._views:
            encoded = view.dictionary_encode()
            term_idx = encoded.indices.fill_null(-1).to_numpy()[self._word]
            keys = np.sort((self._text << 32 | term_idx)[term_idx >= 0])
            run_starts, counts = arrays.find_runs(keys)
            yield encoded.dictionary, TermCounts(
                keys[run_starts] >> 32, keys[run_starts] & 0xFFFFFFFF, counts
            )

    def _stems(self, length: int) -> pa.Array:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self._words, 0, length), "*", ""
        )
        return pc.if_else(
            pc.greater_equal(pc.utf8_length(self._words), length), stems, None
        )


@dataclass(frozen=True)
class VoterEnsemble:
    """An ensemble of labelling functions that each vote "toxic" or abstain.

    Patterns and the hand-written `lexicons` fire on any match. One more voter fires when the combined
    hand-written lexicons pass `is_dense`, and each `learnt` lexicon fires when it passes on its own. Terms
    are lowercase words, or stems of four to seven characters followed by *.
    """

    lexicons: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            name: terms.split() for name, terms in LEXICONS.items()
        }
    )
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    learnt: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        """The voter names, in column order."""
        return [*self.lexicons, "dense_abuse", *self.learnt, *self.patterns]

    def poll(self, bags: BagsOfWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the vote and hit count matrices, with one row per text and one column per voter."""
        manual_lexicons = list(self.lexicons.values())
        combined_lexicon = [term for terms in manual_lexicons for term in terms]
        hits = bags.lexicon_hits(
            [*manual_lexicons, combined_lexicon, *self.learnt.values()]
        )
        matches = [
            pc.match_substring_regex(bags.texts, pattern, ignore_case=True).to_numpy(
                zero_copy_only=False
            )
            for pattern in self.patterns.values()
        ]
        density_votes = is_dense(
            hits[:, len(manual_lexicons) :], bags.word_counts[:, None]
        )
        votes = np.column_stack(
            [hits[:, : len(manual_lexicons)] > 0, density_votes, *matches]
        )
        return votes, np.column_stack([hits, *matches])


def learn_lexicons(
    terms: Sequence[str], hits: TermCounts, word_counts: np.ndarray, labels: np.ndarray
) -> dict[str, list[str]]:
    """Greedily build one lexicon of words and one per stem length from candidate terms ranked best first.

    A term is selected if it adds evidence to at least two toxic texts that still lack it, and those outnumber
    its new false positives by more than three to one. This excludes rare words that appear in a toxic text
    by chance.
    """
    keys, inverse = np.unique(
        hits.term.astype(np.int64) << 32 | hits.text, return_inverse=True
    )
    counts = np.bincount(inverse, hits.count)
    bounds = (keys >> 32).searchsorted(np.arange(len(terms) + 1))
    lexicons: dict[str, list[str]] = {}
    hits_by_lexicon: dict[str, np.ndarray] = {}
    for term, start, end in zip(terms, bounds, bounds[1:]):
        name = f"stems_of_{len(term) - 1}" if term.endswith("*") else "words"
        totals = hits_by_lexicon.setdefault(name, np.zeros(len(labels)))
        text_idx = keys[start:end] & 0xFFFFFFFF
        lengths = word_counts[text_idx]
        toxic = labels[text_idx]
        new_totals = totals[text_idx] + counts[start:end]
        # A text is covered only at twice the vote threshold, leaving a margin for texts that use other words.
        coverage_gain = toxic[~is_dense(totals[text_idx] / 2, lengths)].sum()
        false_positives = (1 - toxic)[
            is_dense(new_totals, lengths) & ~is_dense(totals[text_idx], lengths)
        ].sum()
        if coverage_gain >= 2 and coverage_gain > 3 * false_positives:
            totals[text_idx] = new_totals
            lexicons.setdefault(name, []).append(term)
    return dict(sorted(lexicons.items()))
