"""Tests for the generic join, aggregation and ordering operators, with data forced across many partitions."""

from __future__ import annotations

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last

from marginloom.operators.ordering import (
    with_global_row_number,
    with_running_aggregates,
    get_top_n,
)
from marginloom.operators.relational import (
    aggregate_by_dimensions,
    deduplicate_with_counts,
    join_lookup,
    repeat_rows,
    combine_single_rows,
)
from tests.comparing import assert_same_rows
from tests.tables import create_df
from tests.traffic import traffic


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


def test_global_row_numbers_are_consecutive_across_partitions_with_many_ties(spark):
    rng = Random(1)
    rows = [(key, rng.choice([None, 0.5, rng.random()])) for key in range(500)]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    result_df = with_global_row_number(
        create_df(spark, "key int, score double", *rows),
        [desc_nulls_last("score"), "key"],
    )
    assert_same_rows(
        result_df, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )


def test_running_aggregates_reset_for_each_group_including_null(spark):
    rng = Random(2)
    rows = [
        (rng.choice(["a", "a", "b", None]), step, rng.randint(-9, 9))
        for step in range(300)
    ]
    expected = []
    for group in ("a", "b", None):
        steps, amounts = zip(*[row[1:] for row in rows if row[0] == group], strict=True)
        running_values = zip(
            steps, accumulate(amounts), accumulate(amounts, max), strict=True
        )
        expected += [(group, *row) for row in running_values]
    df = create_df(spark, "group string, step int, total long", *rows).withColumn(
        "peak", col("total")
    )
    assert_same_rows(
        with_running_aggregates(
            df, ["step"], {"total": F.sum, "peak": F.max}, by=["group"]
        ),
        expected,
    )


def test_get_top_n_returns_highest_scoring_rows_with_ranks(spark):
    df = create_df(
        spark,
        "key string, score double",
        ("a", None),
        ("d", -1.0),
        ("c", 2.0),
        ("b", 2.0),
    )
    assert_same_rows(
        get_top_n(df, "score", "key", 3), [("b", 2.0, 1), ("c", 2.0, 2), ("d", -1.0, 3)]
    )


def test_repeat_rows_and_deduplicate_with_counts_round_trip(spark):
    counts = [
        ("once", None, 1),
        ("a full chunk", "x", 10_000),
        ("several chunks", "y", 25_001),
    ]
    df = create_df(
        spark, "key string, value string, copies long", *counts, ("never", "z", 0)
    )
    assert_same_rows(deduplicate_with_counts(repeat_rows(df, "copies"), "key"), counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_lookup_matches_plain_join_rows_and_columns(spark, how):
    df = create_df(
        spark,
        "amount int, day int, shop string",
        (1, 1, "a"),
        (2, 1, None),
        (3, 2, "a"),
    )
    lookup_df = create_df(
        spark, "day int, rate int, shop string", (1, 10, "a"), (1, 20, None)
    )
    actual_df = join_lookup(df, lookup_df, ["shop", "day"], how)
    expected_df = df.join(lookup_df, ["shop", "day"], how)
    assert actual_df.columns == expected_df.columns
    assert_same_rows(actual_df, expected_df)


def test_join_lookup_shuffles_no_more_than_plain_join(spark):
    df = spark.range(0, 100_000, 1, 2)
    lookup_df = spark.range(0, 100_000, 2, 2).hint("merge")
    with traffic(spark) as baseline_metrics:
        assert df.join(lookup_df, "id").count() == 50_000
    with traffic(spark) as lookup_metrics:
        assert join_lookup(df, lookup_df, ["id"]).count() == 50_000
    assert lookup_metrics["bytes_shuffled"] < 1.1 * baseline_metrics["bytes_shuffled"]


def test_aggregate_by_dimensions_assigns_null_values_to_correct_dimension(spark):
    df = create_df(
        spark, "day date, shop string", ("2024-01-05", None), ("2024-01-05", "north")
    )
    assert_same_rows(
        aggregate_by_dimensions(
            df, {"day": "day", "shop": "shop"}, [count("*").alias("rows")]
        ),
        [("day", "2024-01-05", 2), ("shop", None, 1), ("shop", "north", 1)],
    )


def test_combine_single_rows_preserves_nulls(spark):
    combined_df = combine_single_rows(
        create_df(spark, "a int, b int", (1, None)),
        create_df(spark, "c string", ("x",)),
    )
    assert_same_rows(combined_df, [(1, None, "x")])
