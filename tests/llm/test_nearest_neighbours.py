"""Test the one-bit quantized index against brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marginloom.llm import plans
from marginloom.llm.nearest_neighbours import (
    Quantizer,
    build_index,
    estimate_cosines,
    search,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.tables import create_df

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(queries, rows, k):
    for query_id, query in queries:
        nearest = sorted(
            (math.dist(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest[:k], 1)
        )


def compute_recall(results_df, expected):
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    hits = [
        row
        for row in results_df.collect()
        if (row.query_id, row.vec_id) in expected_scores
    ]
    assert all(
        row.score == pytest.approx(expected_scores[row.query_id, row.vec_id], rel=1e-12)
        for row in hits
    )
    return len(hits) / len(expected_scores)


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    quantizer = Quantizer(np.zeros(100), 256, 0)
    directions, _ = quantizer.directions(
        np.random.default_rng(1).standard_normal((5000, 100))
    )
    codes = np.packbits(directions > 0, axis=1).view(np.uint64).T
    cosines, std_errors = estimate_cosines(
        codes, np.abs(directions).sum(axis=1) / 16, directions[0]
    )
    z_scores = (cosines - directions @ directions[0]) / std_errors
    assert (
        std_errors.max() < 0.06
        and abs(z_scores.mean()) < 0.05
        and (np.abs(z_scores) < 3).mean() > 0.99
    )


def test_recall_on_clusters_far_from_origin_across_many_blocks(spark):
    rng = np.random.default_rng(2)
    centres = 50 + 3 * rng.standard_normal((10, 24))
    rows = list(
        enumerate(
            (
                centres[rng.integers(10, size=3000)] + rng.standard_normal((3000, 24))
            ).tolist()
        )
    )
    vectors = create_df(spark, SCHEMA, *rows)
    results_df = search(
        build_index(vectors, min_bits=64),
        vectors.where("vec_id % 20 = 0"),
        block_values=2400,
    )
    assert (
        compute_recall(results_df, brute_force_neighbours(rows[::20], rows, 10)) >= 0.99
    )


def test_recall_on_sample_data(spark, large_sample):
    rows = (
        spark.read.parquet(f"{large_sample}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    queries = [row for row in rows if row.vec_id % 100 == 0]
    assert (
        compute_recall(
            plans.find_nearest_embeddings(spark, large_sample),
            brute_force_neighbours(queries, rows, 10),
        )
        >= 0.99
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rows = [(vec_id, [1.0, float(vec_id % 3)]) for vec_id in range(900)]
    vectors = create_df(spark, SCHEMA, *rows)
    assert_same_rows(
        search(build_index(vectors), vectors.where("vec_id < 3"), k=4),
        brute_force_neighbours(rows[:3], rows, 4),
    )


def test_search_ignores_invalid_vectors_and_deduplicates_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [0.0, 2.0]), (-3, [3.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = with_conflicting_columns(
        create_df(spark, SCHEMA, *rows), "code", "score", "rank", "query_id", "variant"
    )
    assert_same_rows(
        search(build_index(vectors), vectors),
        brute_force_neighbours(valid_rows, valid_rows, 10),
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_returns_no_rows_without_other_vectors(spark, rows):
    vectors = create_df(spark, SCHEMA, *rows)
    assert search(build_index(vectors), vectors).isEmpty()
