"""Pipelines that run the corpus operators with default settings on a directory of tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text). For operators with large
outputs, the pipeline returns sizes and digests that can be used to compare runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from marginloom.llm import (
    byte_pairs,
    mixing,
    nearest_neighbours,
    quality_rules,
    repeated_passages,
)
from marginloom.llm.frames import materialize
from marginloom.llm.jaccard_join import JaccardJoin
from marginloom.llm.quality_classifier import score_quality, train_quality_model
from marginloom.llm.shards import utf8_bytes
from marginloom.llm.token_store import read_token_store, write_token_store
from marginloom.llm.toxicity import score_toxicity, train_toxicity_model
from marginloom.sources.parquet import read_table
from marginloom.sources.scratch import new_scratch_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SCORE_THRESHOLD = 0.7
STANDARD_MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_repeats": 2}


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_quality_holdout() -> Column:
    """Return a predicate for the 25% of ids held out to evaluate the quality model."""
    return _in_fold(2, of=4)


def evaluate_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's metrics and its results under the base and current policies."""
    metrics = materialize(
        quality_rules.compute_rule_metrics(read_table(spark, tables, "documents")),
        "rule-ledger",
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failure_bits"))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_rules.apply_policy(metrics).select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def byte_pair_round_trip(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks_path = resolve_vocabulary_path(RANKS_FILE, tokenizer_dir)
    return byte_pairs.encode_and_decode(
        read_table(spark, tables, "documents"), ranks_path
    ).select(
        "doc_id",
        (length("round_trip.packed_ids") / 4).cast("long").alias("n_tokens"),
        sha2("round_trip.packed_ids", 256).alias("ids_sha256"),
        sha2("round_trip.decoded", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(
    spark: SparkSession,
    tables: str,
    output_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, read it back, and return each document's offset, token count and token checksum."""
    output_path = output_path or new_scratch_path(spark, "token-store")
    docs = read_table(spark, tables, "documents")
    write_token_store(
        docs, output_path, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    stored_tokens = read_token_store(spark, output_path, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def compute_source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's sampled word count under the standard mix, with its source's size and target."""
    mix_plan = mixing.plan_mix(read_table(spark, tables, "documents"), **STANDARD_MIX)
    sampled_words = col("size") * col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "rate",
        "copies",
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train a quality model with 25% of the labels held out, then score every document."""
    docs = read_table(spark, tables, "documents")
    is_holdout = is_quality_holdout()
    model = train_quality_model(
        docs, read_table(spark, tables, "labels").where(~is_holdout)
    )
    return _select_predictions(score_quality(docs, model), is_holdout)


def find_nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, tables, "embeddings")
    index = nearest_neighbours.build_index(vectors)
    return nearest_neighbours.search(
        index, vectors.where(col("vec_id") % 100 == 0), k=10
    )


def find_near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.8."""
    grouped = JaccardJoin().groups(read_table(spark, tables, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train a toxicity model with a third of the labels held out, then score every document."""
    docs = read_table(spark, tables, "documents")
    is_holdout = _in_fold(1, of=3)
    model = train_toxicity_model(
        docs, read_table(spark, tables, "labels").where(~is_holdout)
    )
    return _select_predictions(score_toxicity(docs, model), is_holdout)


def summarize_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining bytes.

    A span is removed if it duplicates at least 50 bytes of an earlier document.
    """
    docs_with_spans = repeated_passages.find_repeated_spans(
        read_table(spark, tables, "documents")
    )
    removed_bytes = aggregate(
        "repeated_spans", lit(0), lambda acc, span: acc + (span["end"] - span["start"])
    )
    return docs_with_spans.select(
        "doc_id",
        length(utf8_bytes()).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2(repeated_passages.deduplicated_bytes(), 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, is_holdout: Column) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
