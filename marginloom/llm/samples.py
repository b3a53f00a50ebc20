"""Deterministic, size-limited document sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from marginloom.llm.frames import text_or_empty


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for at most `max_rows` documents labelled 0 or 1 in `label_col`.

    Null labels and labels with no matching document are ignored. Multiple labels for an id are averaged.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).where("label IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    return _sample_and_join_texts(
        mean_labels.join(_ids(docs), "doc_id"), docs, max_rows
    )


def sample_unlabelled_documents(docs: DataFrame, max_rows: int) -> DataFrame:
    """Return `doc_id` and `text` for at most `max_rows` documents."""
    return _sample_and_join_texts(_ids(docs), docs, max_rows)


def _ids(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id").dropna().distinct()


def _sample_and_join_texts(ids: DataFrame, docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample the ids with the smallest hashes and join each to its lexicographically smallest text."""
    sampled_ids = broadcast(ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows))
    sampled_docs = docs.select("doc_id", "text").join(sampled_ids, "doc_id")
    return sampled_docs.groupBy(ids.columns).agg(F.min(text_or_empty()).alias("text"))
