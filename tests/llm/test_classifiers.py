"""Tests for the quality and toxicity classifiers against known ground truth and held-out labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from marginloom.llm import plans
from marginloom.llm.additive_model import fit_additive_model
from marginloom.llm.label_model import fit_label_model
from marginloom.llm.quality_classifier import (
    FEATURES,
    extract_features,
    score_quality,
    train_quality_model,
)
from marginloom.llm.samples import sample_labelled_documents
from marginloom.llm.toxicity import score_toxicity, train_toxicity_model
from marginloom.llm.toxicity_voters import VoterEnsemble, BagsOfWords
from marginloom.sources.parquet import read_table, write_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLASSIFIERS = [
    (train_quality_model, score_quality),
    (train_toxicity_model, score_toxicity),
]
PLANS = [(plans.quality_scores, "quality"), (plans.toxicity_scores, "toxic")]


def test_additive_model_requires_pairwise_terms_to_learn_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (6000, 4))
    labels = (
        (features[:, 0] * features[:, 2] > 0) & (np.abs(features[:, 1]) < 0.8)
    ).astype(float)

    def compute_accuracy(pair_count):
        model = fit_additive_model(
            features[:4000], labels[:4000], pair_count=pair_count
        )
        return ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean()

    assert compute_accuracy(0) < 0.7 and compute_accuracy(1) > 0.95


def test_features_are_independent_of_other_texts_in_batch():
    features = extract_features(pa.array(["", "Go go!\nGo go!\nÉ 1#", "tail"]))
    assert not features[0].any()
    expected = {
        "capital_share": 3 / 18,
        "symbol_share": 1 / 18,
        "distinct_word_share": 4 / 6,
        "repeated_line_share": 1 / 3,
    }
    assert {
        name: features[1][FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_label_model_estimates_voter_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(2)
    y_true = rng.random(100_000) < 0.2
    rates = np.where(
        y_true[:, None],
        [0.7, 0.6, 0.8, 0.5, 0.6, 0.5],
        [0.01, 0.02, 0.01, 0.01, 0.03, 0.15],
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 5] & (rng.random(len(y_true)) < 0.9)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracies == pytest.approx(
        [y_true[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert model.correlations[5, 6] > 0.8 and abs(model.correlations[0, 1]) < 0.05
    assert (
        ((model.posterior(votes) > 0.5) == y_true).mean()
        > 0.98
        > ((votes.sum(axis=1) > 1) == y_true).mean()
    )


def test_voters_match_words_stems_and_patterns():
    # Synthetic toxic examples for this test.
    expected_voters = {
        "a classic assessment of Scunthorpe": [],
        "how “IDIOTIC”": ["stupidity"],
        "You are such a loser,trash": [
            "contempt",
            "disgust",
            "dense_abuse",
            "name_calling",
        ],
        f"{generate_text(1, 3000)} take the trash and garbage out": ["disgust"],
    }
    votes, _ = VoterEnsemble().poll(BagsOfWords(pa.array(list(expected_voters))))
    assert [list(np.compress(row, VoterEnsemble().names)) for row in votes] == list(
        expected_voters.values()
    )


def test_toxicity_model_learns_without_labels(spark):
    # Synthetic toxic examples for this test.
    insults = [
        "stupid worthless trash",
        "you idiot, pathetic scum",
        "disgusting moron",
        "vile loser, shut up",
    ]
    texts = [
        f"{generate_text(i, 60)} {insults[i % 4] if i % 5 == 0 else ''}"
        for i in range(400)
    ]
    model = train_toxicity_model(make_documents_df(spark, enumerate(texts)))
    unseen_texts = pa.array(
        [f"{generate_text(-1, 50)} stupid vile clown", generate_text(-2, 50), ""]
    )
    assert list(model.probabilities(unseen_texts) > 0.7) == [True, False, False]


@pytest.mark.parametrize(("plan", "column"), PLANS)
def test_predicts_held_out_labels(spark, large_sample, plan, column):
    # Corrupted text may have lost the toxic content it was labelled for, so it can't count as a false negative.
    labels = read_table(spark, large_sample, "labels").where(
        f"quality = 1 OR {column} = 0"
    )
    held_out = plan(spark, large_sample).where("held_out").join(labels, "doc_id")
    positive_rates = dict(held_out.groupBy(column).avg("predicted").collect())
    assert positive_rates[1] >= 0.95 and positive_rates[0] <= 0.02


@pytest.mark.parametrize(("plan", "column"), PLANS)
def test_scores_ignore_held_out_labels_language_source_and_partitions(
    spark, sample, tmp_path, plan, column
):
    scores = plan(spark, sample).collect()
    is_held_out = col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped = when(is_held_out, 1 - col(column)).otherwise(col(column))
    write_table(
        read_table(spark, sample, "labels").withColumn(column, flipped),
        str(tmp_path),
        "labels",
    )
    docs = read_table(spark, sample, "documents").drop("lang", "source")
    write_table(docs.repartition(3), str(tmp_path), "documents")
    assert_same_rows(plan(spark, str(tmp_path)), scores)


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_all_edge_case_rows_are_scored_on_text_only(spark, train, score):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows()),
        "score",
        "label",
        "votes",
        "row",
        "count",
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        (0, 0, 0),
        (3, None, None),
        (None, 1, 1),
        (50, 1, 0),
        (50, 0, 1),
        (60, 1, 1),
        (999, 1, 1),
    )
    scored = score(docs, train(docs, labels)).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_model_trained_on_empty_tables_returns_neutral_score(spark, train, score):
    model = train(make_documents_df(spark, []), create_df(spark, LABELS_SCHEMA))
    assert score(make_documents_df(spark, []), model).isEmpty()
    assert (
        score(make_documents_df(spark, [(1, "some text")]), model).first().score == 0.5
    )


def test_training_sample_respects_max_rows_with_duplicate_ids(spark):
    docs = make_documents_df(spark, [(i % 50, f"text {i}") for i in range(1000)])
    labels = create_df(spark, LABELS_SCHEMA, *[(i % 100, 1, 0) for i in range(300)])
    assert sample_labelled_documents(docs, labels, "quality", max_rows=20).count() == 20
