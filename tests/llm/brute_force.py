"""Brute-force reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import base64
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def nulls_last(value):
    return value is None, value


def compute_text_stats(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if frequencies[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def load_tiktoken_encoding(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def compute_mix_targets(sizes, weights, budget, max_repeats):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its repeat cap."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        targets = {
            src: remaining * weights[src] / (total_weight or 1)
            for src in sizes
            if src not in capped
        }
        over_cap = [
            source
            for source, target in targets.items()
            if target > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: max_repeats * sizes[source] for source in over_cap}


def extract_shingles(text, shingle_size=5):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def find_similar_pairs(texts, shingle_size=5, threshold_pct=80):
    """Return the Jaccard similarity of each pair of texts that meets the threshold, keyed by index pair."""
    shingle_sets = [extract_shingles(text, shingle_size) for text in texts]
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right), 1
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (
                union_size := len(left) + len(right) - overlap
            ):
                similarities[i, j] = overlap / union_size
    return similarities


def near_duplicate_groups(rows, shingle_size=5, threshold_pct=80):
    """Return (ID, shingle count, minimum ID in its connected component) for each (ID, text) row."""
    groups = [{i} for i in range(len(rows))]
    for left, right in find_similar_pairs(
        [text for _, text in rows], shingle_size, threshold_pct
    ):
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    return [
        (
            doc_id,
            len(extract_shingles(text, shingle_size)),
            min((rows[i][0] for i in group), key=nulls_last),
        )
        for (doc_id, text), group in zip(rows, groups)
    ]


def repeated_spans(rows, min_length=50):
    """For each (ID, text) row, return the byte spans of substrings that also occur under a lower ID."""
    by_id, seen, spans = defaultdict(list), set(), {}
    for i, (doc_id, text) in enumerate(rows):
        by_id[doc_id].append((i, (text or "").encode()))
    for doc_id in sorted(by_id, key=nulls_last):
        for i, data in by_id[doc_id]:
            mask = bytearray(len(data))
            for start in range(len(data) - min_length + 1):
                if data[start : start + min_length] in seen:
                    mask[start : start + min_length] = b"x" * min_length
            spans[i] = [match.span() for match in re.finditer(b"x+", mask)]
        seen.update(
            data[start : start + min_length]
            for _, data in by_id[doc_id]
            for start in range(len(data))
        )
    return [spans[i] for i in range(len(rows))]


def remove_spans(text, spans):
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def group_conversations(rows):
    """Group (ID, turn, role, text) rows into an ordered list of (role, text) pairs per conversation."""
    normalized = [
        (nulls_last(conv_id), nulls_last(turn), role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    return {
        key[1]: [row[2:] for row in turns]
        for key, turns in groupby(sorted(normalized), lambda row: row[0])
    }
