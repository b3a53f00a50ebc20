"""Test the Jaccard join and its near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from marginloom.llm import plans
from marginloom.llm.arrays import parent_indices
from marginloom.llm.components import connected_components
from marginloom.llm.jaccard_join import JaccardJoin
from marginloom.llm.pigeonhole import PartitionSignatures
from marginloom.llm.shingles import hashed_shingles
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df

GROUP_COLUMNS = ["doc_id", "n_shingles", "component_id"]


def generate_near_duplicates(count):
    """Generate texts of varying length, each with variants above and below any similarity threshold."""
    rng, texts = random.Random(count), []
    for seed in range(count):
        base = generate_text(seed, rng.choice([3, 8, 13, 30, 33, 80, 90, 240, 260]))
        texts += [
            mutate_text(base, rng.random(), rng.randrange(2 + len(base) // 250))
            for _ in range(3)
        ]
        texts += [
            base,
            base + generate_text(-seed, len(base) // rng.randint(15, 45)),
            base.upper(),
        ]
    return texts


@pytest.mark.parametrize("percent", [50, 80, 95, 100])
def test_candidate_filter_keeps_all_similar_pairs_and_prunes_unrelated_texts(percent):
    def lookup_counts(signatures):
        return np.array(
            [
                [counts[value] for value in signatures.tolist()]
                for counts in (whole_counts, deletion_counts)
            ]
        )

    related = generate_near_duplicates(60)
    texts = related + [
        generate_text("shared", 20) + generate_text(f"alone {i}", 100)
        for i in range(100)
    ]
    partitions = PartitionSignatures(
        hashed_shingles(pa.chunked_array([texts]), 5), Fraction(percent, 100)
    )
    whole_counts = Counter(partitions.wholes.tolist())
    deletion_counts = Counter(partitions.deletions.tolist())
    counts, *fields = partitions.postings(
        lookup_counts(partitions.wholes), lookup_counts(partitions.deletions)
    )

    inverted_index = defaultdict(list)
    for text_id, signature, index_mask, probe_mask in zip(
        parent_indices(counts), *fields, strict=True
    ):
        inverted_index[signature].append((text_id, index_mask, probe_mask))
    candidate_pairs = {
        (probe_id, indexed_id)
        for postings in inverted_index.values()
        for probe_id, _, probe_mask in postings
        for indexed_id, index_mask, _ in postings
        if probe_mask & index_mask and probe_id != indexed_id
    }
    assert {
        tuple(sorted(pair)) for pair in candidate_pairs
    } >= brute_force.find_similar_pairs(texts, 5, percent).keys()
    assert max(candidate_pairs)[0] < len(related)
    # At a 50% threshold, a match may differ by as many shingles as the text contains, so all texts stay indexed.
    assert counts[len(related) :].any() == (percent == 50)


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(5000, leaf) for leaf in range(1000, 3000)],
        (7000, 7000),
        (5000, 1000),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in [*range(1001, 3000), 5000]
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a long, b long", *edges)), expected
    )


def test_groups_match_brute_force_for_edge_cases_and_threshold_boundary(spark):
    def make_numbered_text(start, stop):
        return " ".join(f"w{number}" for number in range(start, stop))

    borderline = [
        make_numbered_text(0, 104),
        make_numbered_text(0, 84),
        make_numbered_text(200, 305),
        make_numbered_text(200, 284),
    ]
    chain = [
        make_numbered_text(1000 + 10 * step, 1104 + 10 * step) for step in range(12)
    ]
    rows = make_edge_case_rows() + list(
        enumerate(borderline + chain + generate_near_duplicates(25), 100)
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "digest",
        "node",
        "root",
        "shard",
        "component_id",
    )
    groups_df = JaccardJoin(shard_bytes=10_000).groups(docs)
    expected = [(*row, "mine") for row in brute_force.near_duplicate_groups(rows)]
    assert_same_rows(groups_df.select(*GROUP_COLUMNS, "digest"), expected)


def test_blockwise_verification_of_large_duplicate_groups_loses_no_edges(spark):
    base = generate_text("popular", 120)
    variants = [mutate_text(base, i, i % 5) for i in range(400)]
    two_hop_variants = [
        mutate_text(text, -i, 2) for i, text in enumerate(variants[::4])
    ]
    rows = list(enumerate([*two_hop_variants, *variants, *[base] * 300]))
    groups_df = JaccardJoin(block_bytes=30_000).groups(make_documents_df(spark, rows))
    assert_same_rows(
        groups_df.select(GROUP_COLUMNS), brute_force.near_duplicate_groups(rows)
    )


def test_pairs_include_all_matches_between_distinct_texts(spark):
    texts = generate_near_duplicates(12) + [
        mutate_text(generate_text(1, 60), i, 4) for i in range(40)
    ]
    first_id_by_text = {text: i for i, text in reversed(list(enumerate(texts)))}
    join = JaccardJoin(shingle_words=3, threshold=0.6, block_bytes=4000)
    pairs_df, membership_df = join.pairs(make_documents_df(spark, enumerate(texts)))
    similar_pairs = brute_force.find_similar_pairs(texts, 3, 60)
    assert_same_rows(
        pairs_df,
        [
            (*pair, similarity)
            for pair, similarity in similar_pairs.items()
            if set(pair) <= set(first_id_by_text.values())
        ],
    )
    assert_same_rows(
        membership_df.select("doc_id", "representative_id"),
        enumerate(map(first_id_by_text.get, texts)),
    )


def test_deduplicate_keeps_min_id_per_group_and_all_texts_without_words(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, text + " more"),
        (None, text),
        (4, None),
        (5, None),
        (6, generate_text(2, 100)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "original"
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "component_id"),
        [(doc_id, "mine") for doc_id in (2, 4, 5, 6)],
    )


def test_deduplicate_keeps_one_row_per_group_when_min_id_is_duplicated_or_null(spark):
    first, second, third, fourth = (generate_text(seed, 100) for seed in range(4))
    duplicate_id_rows = [
        (1, first),
        (1, first),
        (1, first + " more"),
        (1, second),
        (2, ""),
        (2, ""),
    ]
    null_id_rows = [(None, third + " more"), (None, third), (None, fourth)]
    deduplicated_df = JaccardJoin().deduplicate(
        with_conflicting_columns(
            make_documents_df(spark, duplicate_id_rows + null_id_rows), "root", "count"
        )
    )
    expected = [(1, first), (1, second), (2, ""), (None, third), (None, fourth)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "root"),
        [(*row, "mine") for row in expected],
    )


def test_empty_table(spark):
    assert JaccardJoin().groups(make_documents_df(spark, [])).isEmpty()


def test_groups_match_brute_force_on_sample_data(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        plans.find_near_duplicate_groups(spark, sample),
        brute_force.near_duplicate_groups(rows),
    )
