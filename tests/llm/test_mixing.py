"""Test mix targets against a brute-force reference, rates against their optimal form, and copies against targets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marginloom.llm import mixing
from marginloom.llm.mixing import plan_mix, apply_mix
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.tables import create_df

SCHEMA = "doc_id long, text string, source string"
SOURCE_ROWS = {"Z": 150, "a": 3000, "b": 200, "é": 400, "": 100, None: 300}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = [source for source, count in SOURCE_ROWS.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (None, "no id", "a"),
        *[(7, "same row", "b")] * 3,
        (-1, None, "b"),
        (-2, " ", "silent"),
    ]
    return create_df(spark, SCHEMA, *rows, *edge_case_rows, (-3, "long " * 20_000, "a"))


@pytest.fixture(scope="module")
def planned(docs):
    conflicting_df = with_conflicting_columns(
        docs, "size", "rate", "key", "tilt", "source_key", "source_plan", "copies"
    )
    return plan_mix(conflicting_df, (5, 2, 1), budget=1.1)


def split_by_source(plan_df):
    rows = plan_df.select("source", "size", "target", "rate", "copies").toPandas()
    return {source: rows[rows.source.isin([source])] for source in set(rows.source)}


def test_targets_are_redistributed_within_caps_and_approximately_met(planned):
    rows_by_source = split_by_source(planned)
    sizes = {source: rows["size"].sum() for source, rows in rows_by_source.items()}
    weights = {
        source: (5, 2, 1)[i % 3]
        for i, source in enumerate(sorted(sizes, key=brute_force.nulls_last))
    }
    for source, target in brute_force.compute_mix_targets(
        sizes, weights, 1.1, 2
    ).items():
        rows = rows_by_source[source]
        assert rows.target.to_numpy() == pytest.approx(target)
        assert (rows["size"] * rows.rate).sum() == pytest.approx(target, rel=1e-4)
        assert (rows["size"] * rows.copies).sum() == pytest.approx(target, rel=2e-3)
        assert rows.copies.between(np.floor(rows.rate), np.ceil(rows.rate)).all()


def test_rates_follow_one_capped_exponential_tilt_per_source(planned):
    tilts = []
    for rows in split_by_source(planned).values():
        assert (rows.rate[rows["size"] == 0] == 0).all() and (rows.rate <= 2).all()
        uncapped = rows[rows.rate.between(1e-100, 2, inclusive="neither")]
        if len(uncapped):
            tilts.append(np.log(uncapped.rate.iloc[0]) / uncapped["size"].iloc[0])
            assert (
                np.log(uncapped.rate) / uncapped["size"]
            ).to_numpy() == pytest.approx(tilts[-1])
    assert min(tilts) < 0


def test_preserves_input_columns_and_replicates_rows_by_copy_count(docs, planned):
    assert_same_rows(
        planned.select("doc_id", "key", "source_plan"),
        [(row[0], "mine", "mine") for row in docs.collect()],
    )
    expected = [
        (row.doc_id, copy) for row in planned.collect() for copy in range(row.copies)
    ]
    assert_same_rows(apply_mix(planned).select("doc_id", "copy"), expected)


def test_plan_is_deterministic_after_repartitioning_and_without_broadcast(
    docs, planned, monkeypatch, configure
):
    monkeypatch.setattr(mixing, "_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rerun_df = plan_mix(docs.repartition(7), (5, 2, 1), budget=1.1)
    assert_same_rows(
        rerun_df.select("doc_id", "copies"), planned.select("doc_id", "copies")
    )


def test_named_weights_exclude_unlisted_sources(docs):
    rows_by_source = split_by_source(
        plan_mix(
            docs.where("source IS NULL OR source > 'a'"), {"é": 4, None: 3}, 1.4, 3
        )
    )
    sampled_sizes = {
        source: (rows["size"] * rows.copies).sum()
        for source, rows in rows_by_source.items()
    }
    budget = 1.4 * sum(rows["size"].sum() for rows in rows_by_source.values())
    assert sampled_sizes == pytest.approx(
        {"é": budget * 4 / 7, None: budget * 3 / 7, "b": 0, "silent": 0}, rel=2e-3
    )
    assert set(rows_by_source["é"].query("size > 0").copies) == {1, 2, 3}


def test_budget_above_all_caps_samples_every_row_twice(spark):
    docs = create_df(spark, SCHEMA, (1, "a b", "x"), (2, "c", "y"))
    assert_same_rows(
        plan_mix(docs, [1], budget=9).select("target", "copies"), [(4.0, 2), (2.0, 2)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    plan_df = plan_mix(create_df(spark, SCHEMA, *rows), [1])
    assert (plan_df.count(), apply_mix(plan_df).count()) == (len(rows), 0)
