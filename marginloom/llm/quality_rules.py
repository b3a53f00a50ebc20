"""Heuristic quality rules, with failures stored as a bitmask. Uses only built-in Spark functions.

The text is scanned once to compute metrics and set one bit per failed rule. A separate policy decides which
documents to keep, so applying a new policy or running a rule ablation only scans the metrics table, not the
corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from marginloom.llm.frames import WORD_PATTERN, text_or_empty

# Failure condition per rule. A rule's index is its bit in persisted bitmasks, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Filtering policy that rejects documents failing any `fatal` rule or more than `tolerated` `minor` rules."""

    version: int
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        minor_failures = bit_count(failure_bits.bitwiseAND(rule_mask(self.minor)))
        return (failure_bits.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "mostly_capitals", "few_letters"),
    minor=("repeated_lines", "short_words", "long_words"),
    tolerated=1,
)


def compute_rule_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, text metrics and `failure_bits` for each row of `docs`, without a shuffle.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in words),
    `n_symbols`, `n_letters`, `n_capitals`, `n_lines` (non-blank lines), `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in a trigram that occurs more than once).

    Null or empty text has all metrics equal to 0 and fails only `too_few_words`. Null and duplicate ids are
    preserved, and other columns are dropped.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = struct(
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
    )
    # Catalyst does not inline generator expressions, so downstream filters cannot recompute the metrics.
    metrics = inline(
        transform(
            array(parsed), lambda parsed_text: _compute_text_metrics(text, parsed_text)
        )
    )
    bits = [
        when(expr(condition), rule_mask([name])).otherwise(0)
        for name, condition in RULES.items()
    ]
    return docs.select("doc_id", metrics).withColumn(
        "failure_bits",
        reduce(lambda left, right: left.bitwiseOR(right), bits).cast("long"),
    )


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `kept` (whether the document passes the policy) and `policy_version` columns."""
    policy_columns = {
        "kept": policy.keeps(col("failure_bits")),
        "policy_version": lit(policy.version),
    }
    return metrics.withColumns(policy_columns)


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Compute the impact of each rule under each policy from document counts per failure bitmask.

    For each `policy_version` and `rule`, count the documents that fail the rule (`failed`), pass the policy
    (`kept`), and would pass only if the rule were removed (`rescued`).
    """
    bits = col("failure_bits")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            (bits.bitwiseAND(rule_mask([name])) != 0).alias("failed"),
            policy.keeps(bits).alias("kept"),
            (
                policy.keeps(bits.bitwiseAND(~rule_mask([name]))) & ~policy.keeps(bits)
            ).alias("rescued"),
        )
        for policy in policies
        for name in RULES
    ]
    aggregations = [
        F.sum(col(outcome).cast("long") * col("count")).alias(outcome)
        for outcome in ("failed", "kept", "rescued")
    ]
    bitmask_counts = metrics.groupBy(bits).count()
    return (
        bitmask_counts.select("count", inline(array(ablations)))
        .groupBy("policy_version", "rule")
        .agg(*aggregations)
    )


def _compute_text_metrics(text: Column, parsed_text: Column) -> Column:
    words = parsed_text["words"]
    lines = parsed_text["lines"]
    word_chars = length(concat_ws("", words))
    metrics = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        # Count non-letters and subtract, since that produces far fewer regex matches.
        "n_letters": word_chars
        - regexp_count(text, lit(r"[^\p{L}\p{M}\x20\x09-\x0D]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_phrases(words),
    }
    return struct(*[value.cast("long").alias(name) for name, value in metrics.items()])


def _words_in_repeated_phrases(words: Column) -> Column:
    """Count words in repeated trigrams, sorting by hash so that only a few candidates are compared as text."""

    def pack_hash_and_position(word: Column, index: Column) -> Column:
        return (
            shiftleft(F.hash(word, words[index + 1], words[index + 2]).cast("long"), 32)
            + index
        )

    def get_trigram_and_position(key: Column) -> Column:
        index = key.bitwiseAND(0x7FFFFFFF).cast("int")
        trigram = concat_ws(" ", words[index], words[index + 1], words[index + 2])
        return struct(trigram.alias("phrase"), index.alias("at"))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_duplicates_by_prefix(
        transform(first_words, pack_hash_and_position), lambda key: shiftright(key, 32)
    )
    duplicates = _filter_duplicates_by_prefix(
        transform(candidates, get_trigram_and_position),
        lambda trigram: trigram["phrase"],
    )
    word_positions = transform(
        duplicates, lambda trigram: sequence(trigram["at"], trigram["at"] + 2)
    )
    return size(array_distinct(flatten(word_positions)))


def _filter_duplicates_by_prefix(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the array elements that share their prefix with another element."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, index: Column) -> Column:
            return get_prefix(value).isin(
                [get_prefix(get(sorted_values, index + offset)) for offset in (-1, 1)]
            )

        return F.filter(sorted_values, has_adjacent_duplicate)

    # Bind the sorted array to a lambda argument so it is sorted once rather than once per element.
    return transform(array(sort_array(values)), filter_adjacent_duplicates)[0]
