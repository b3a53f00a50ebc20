"""Corpus pipeline from raw documents to token ids: filter, deduplicate documents and passages, mix and tokenize.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except
the last return the `documents` schema. Run it with `python corpus_pipeline.py TABLES OUTPUT`.
"""

from __future__ import annotations

import argparse
import logging
import os
import posixpath
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from marginloom.llm import plans
from marginloom.llm.byte_pairs import encode_documents
from marginloom.llm.frames import materialize
from marginloom.llm.jaccard_join import JaccardJoin
from marginloom.llm.mixing import plan_mix, apply_mix
from marginloom.llm.quality_classifier import score_quality, train_quality_model
from marginloom.llm.repeated_passages import remove_repeated_passages
from marginloom.session import build_session
from marginloom.sources import files
from marginloom.sources.parquet import read_table, table_path, fingerprint_tables
from marginloom.sources.scratch import new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

_log = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Keep all documents if there are no training labels."""
    labels = read_table(spark, sf_dir, "labels").where(~plans.is_quality_holdout())
    model = train_quality_model(docs, labels)
    if not model.tables:
        _log.warning("no document has a quality label, so none is rejected")
        return docs.select(DOCUMENT_COLUMNS)
    return (
        score_quality(docs, model)
        .where(col("score") >= plans.SCORE_THRESHOLD)
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Documents with no words are always kept."""
    return JaccardJoin().deduplicate(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty as a result."""
    deduped_df = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    has_repeats = size("repeated_spans") > 0
    n_chars = when(has_repeats, length("text").cast("long")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix. Each document appears at most twice.

    Documents with no words are dropped, and sources that exceed their target size are downsampled.
    """
    return apply_mix(plan_mix(docs, **plans.STANDARD_MIX)).select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each input row into an array of token ids. Null or empty text produces no tokens."""
    encoded_df = encode_documents(docs, plans.resolve_vocabulary_path(plans.RANKS_FILE))
    n_tokens = size("token_ids").cast("long")
    return encoded_df.select(
        "doc_id", "lang", "source", n_tokens.alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage in the shared scratch directory."""
    *_, tokens_path = write_pipeline_stages(
        spark, sf_dir, new_scratch_path(spark, "corpus-pipeline")
    ).values()
    return spark.read.parquet(tokens_path)


def write_pipeline_stages(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, str]:
    """Write the stages missing from `output`, and return the table path of every stage.

    `progress.txt` in `output` records a fingerprint of the input files and settings, then the completed
    tables. An interrupted run resumes after those, or restarts if the fingerprint has changed. Each
    stage attempt writes a new table, so a table is never overwritten while it is being read.
    """
    settings = f"{list(dict(STAGES))} {plans.SCORE_THRESHOLD} {plans.STANDARD_MIX}"
    vocabulary_path = plans.resolve_vocabulary_path(plans.RANKS_FILE)
    fingerprint = fingerprint_tables(
        spark, sf_dir, ["documents", "labels"], f"{settings} {vocabulary_path}"
    )
    progress_path = posixpath.join(output, "progress.txt")
    saved_fingerprint, *saved_tables = (
        files.read_text(spark, progress_path) or ""
    ).split("\n")

    def is_reusable(table: str) -> bool:
        return saved_fingerprint == fingerprint and files.exists(
            spark, table_path(output, table)
        )

    completed = list(takewhile(is_reusable, saved_tables))
    docs = (
        read_table(spark, output, completed[-1])
        if completed
        else read_table(spark, sf_dir, "documents")
    )
    for name, stage in STAGES[len(completed) :]:
        completed.append(f"{name}-{uuid4().hex}")
        docs = materialize(stage(spark, docs, sf_dir), completed[-1], output)
        files.write_file(spark, progress_path, ["\n".join([fingerprint, *completed])])
    return {
        name: table_path(output, table)
        for (name, _), table in zip(STAGES, completed, strict=True)
    }


def main(arguments: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the tables of the stages")
    args = parser.parse_args(arguments)
    # spark-submit starts the JVM itself and passes the gateway port through the environment.
    cores = None if "PYSPARK_GATEWAY_PORT" in os.environ else os.cpu_count()
    spark = SparkSession.getActiveSession() or build_session(cores)
    for name, path in write_pipeline_stages(spark, args.tables, args.output).items():
        print(f"{name:20}{spark.read.parquet(path).count():>16,} rows  {path}")


if __name__ == "__main__":
    main()
