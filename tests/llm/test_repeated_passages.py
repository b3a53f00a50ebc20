"""Test suffix sorting against `sorted`, and passage removal against a brute-force set of seen substrings."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from marginloom.llm import plans
from marginloom.llm.deep_shallow import sort_suffixes
from marginloom.llm.repeated_passages import (
    find_repeated_spans,
    remove_repeated_passages,
)
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def assert_spans(spans_df, rows, width=50):
    actual = [
        (row.doc_id, row.text, list(map(tuple, row.repeated_spans)))
        for row in spans_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (*row, spans)
            for row, spans in zip(rows, brute_force.repeated_spans(rows, width))
        ],
    )


@pytest.mark.parametrize("depth", [10, 16, 18, 21, 50, 130])
@pytest.mark.parametrize("weights", [(1, 1, 1), (40, 1, 1), (1, 1, 300), (1, 0, 0)])
def test_suffixes_are_sorted_and_equal_suffixes_are_grouped(depth, weights):
    data = bytes(random.Random(depth).choices([0, 0x7F, 0xFF], weights, k=3000))
    starts = np.arange(len(data) - depth + 1)
    suffixes, is_group_start = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 3, depth
    )
    sort_keys = [(start % 3, data[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(starts) and sort_keys == sorted(sort_keys)
    assert list(is_group_start) == [
        key != previous for key, previous in zip(sort_keys, [None, *sort_keys])
    ]


def test_spans_match_brute_force_for_edge_cases_and_passages_near_min_length(spark):
    ascii_text = "".join(random.Random(1).choices("abcdefgh", k=400))
    excerpts = [
        f"<{ascii_text[:49]}>",
        f"[{ascii_text[100:150]}]",
        ascii_text[200:250] + ascii_text[300:351],
    ]
    cross_boundary_texts = [
        ascii_text[::-1][:30],
        ascii_text[::-1][30:60],
        ascii_text[::-1][:60],
    ]
    self_repeating_text = generate_text("twice", 30) * 2
    long_near_duplicate = mutate_text(generate_text("long", 30_000), 1, 50)
    rows = make_edge_case_rows() + list(
        enumerate(
            [
                ascii_text,
                *excerpts,
                *cross_boundary_texts,
                self_repeating_text,
                long_near_duplicate,
            ],
            100,
        )
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "digest",
        "rank",
        "shard",
        "spans",
        "repeated_spans",
    )
    spans_df = find_repeated_spans(docs, shard_bytes=20_000)
    assert sorted(spans_df.columns) == sorted(docs.columns)
    assert_spans(spans_df, rows)


@pytest.mark.parametrize("width", [16, 50, 200])
def test_frequent_passages_are_salted_without_changing_the_result(spark, width):
    rng = random.Random(width)
    frequent_passages = [
        generate_text("notice", 60),
        "-" * 700,
        "ab " * 300,
        "a phrase of some thirty bytes ",
    ]
    texts = [
        f"{generate_text(i, 9)}{rng.choice(frequent_passages)}{generate_text(-i, 9)}{rng.choice(frequent_passages)}"
        for i in range(300)
    ]
    rows = [(rng.randrange(150), text) for text in texts + texts[:1] * 200]
    assert_spans(
        find_repeated_spans(make_documents_df(spark, rows), width, pieces_per_salt=8),
        rows,
        width,
    )


def test_removal_respects_utf8_boundaries_and_drops_fully_duplicated_documents(spark):
    passage = "x" * 60
    # The two accented letters share their first UTF-8 byte.
    rows = [
        (1, f"{passage}é"),
        (2, f"new {passage}è end"),
        (3, f"{passage}é"),
        (4, None),
        (5, ""),
    ]
    trimmed_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert_same_rows(
        trimmed_df.select("doc_id", "text"),
        [rows[0], (2, "new  end"), (4, None), (5, "")],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_text(spark, rows):
    assert_spans(find_repeated_spans(make_documents_df(spark, rows)), rows)


def test_removal_summary_matches_brute_force_on_sample_data(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for (doc_id, text), spans in zip(
        rows, brute_force.repeated_spans(rows), strict=True
    ):
        size = len(text.encode())
        remaining_bytes = brute_force.remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert_same_rows(plans.summarize_passage_removal(spark, sample), expected)
