"""Test quality rule metrics against brute-force counts, and the policies and ablations built on them."""

from __future__ import annotations

import random

import pytest

from marginloom.llm import plans
from marginloom.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    compute_rule_ablations,
    apply_policy,
    compute_rule_metrics,
    rule_mask,
)
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import create_df

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_rows = [
        (100 + i, "".join(rng.choices(["a ", "b ", "c\n", "a\t"], k=i)))
        for i in range(60)
    ]
    rows = make_edge_case_rows() + repetitive_rows
    metrics_df = compute_rule_metrics(
        with_conflicting_columns(
            make_documents_df(spark, rows), "n_words", "words", "failure_bits"
        )
    )
    expected = [
        (doc_id, *brute_force.compute_text_stats(text)) for doc_id, text in rows
    ]
    assert_same_rows(metrics_df.select("doc_id", *METRIC_COLUMNS), expected)


def test_hash_collisions_are_not_counted_as_repeated_phrases(spark):
    # With this many distinct phrases, about ten pairs collide on their 32-bit hash.
    metrics_df = compute_rule_metrics(
        make_documents_df(
            spark, [(1, " ".join(f"w{number}" for number in range(300_000)))]
        )
    )
    assert metrics_df.where("n_repeat_words = 0").first().n_words == 300_000


def test_each_rule_violation_sets_its_own_failure_bit(spark):
    clean_text = generate_text(1, 200)
    failures_by_text = {
        clean_text: [],
        None: ["too_few_words"],
        generate_text(1, 49): ["too_few_words"],
        clean_text.replace("\n", " ") * 2: ["repeated_phrases"],
        clean_text.replace(" ", "## "): ["many_symbols"],
        clean_text.upper(): ["mostly_capitals"],
        " ".join(map(str, range(1000, 1200))): ["few_letters"],
        clean_text + "\nok" * 20: ["repeated_lines"],
    }
    results_df = apply_policy(
        compute_rule_metrics(make_documents_df(spark, enumerate(failures_by_text)))
    )
    expected = [
        (doc_id, rule_mask(failed_rules), failed_rules in ([], ["repeated_lines"]))
        for doc_id, failed_rules in enumerate(failures_by_text.values())
    ]
    assert_same_rows(results_df.select("doc_id", "failure_bits", "kept"), expected)


def test_ablations_match_leave_one_rule_out_evaluation(spark):
    def passes_policy(policy, failed_rules):
        return (
            not failed_rules & set(policy.fatal)
            and len(failed_rules & set(policy.minor)) <= policy.tolerated
        )

    rng = random.Random(2)
    failures = [{name for name in RULES if rng.random() < 0.2} for _ in range(500)]
    policies = [
        BASE_POLICY,
        CURRENT_POLICY,
        Policy(3, fatal=(), minor=tuple(RULES), tolerated=2),
    ]
    expected = [
        (
            policy.version,
            name,
            sum(name in failed_rules for failed_rules in failures),
            sum(passes_policy(policy, failed_rules) for failed_rules in failures),
            sum(
                passes_policy(policy, failed_rules - {name})
                and not passes_policy(policy, failed_rules)
                for failed_rules in failures
            ),
        )
        for policy in policies
        for name in RULES
    ]
    metrics_df = create_df(
        spark,
        "failure_bits long",
        *[(rule_mask(failed_rules),) for failed_rules in failures],
    )
    assert_same_rows(compute_rule_ablations(metrics_df, policies), expected)


def test_empty_table_produces_no_metrics_or_ablations(spark):
    assert compute_rule_ablations(
        compute_rule_metrics(make_documents_df(spark, []))
    ).isEmpty()


def test_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_blue"):
        rule_mask(["too_blue"])


def test_policy_closely_matches_quality_labels_on_sample_data(spark, sample):
    labelled_df = plans.evaluate_quality_rules(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        labelled_df.where("NOT base_failed")
        .selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    assert dict(pass_rates_df.collect()) == pytest.approx({0: 0, 1: 1}, abs=0.02)
