"""Document quality scoring with an additive model over text features.

The features describe structure rather than vocabulary, so one model works for all space-delimited
languages. The model is interpretable: `model.tables[(i,)]` holds the contribution of each bin of `FEATURES[i]`.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginloom.llm import arrays
from marginloom.llm.additive_model import AdditiveModel, fit_additive_model
from marginloom.llm.frames import make_arrow_udf, text_or_empty
from marginloom.llm.samples import sample_labelled_documents

_CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "exclamation",
    "symbol",
)
FEATURES = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_training_rows: int = 50_000,
) -> AdditiveModel:
    """Fit the model on at most `max_training_rows` documents labelled 0 or 1 in `labels[column]`.

    Features are collected to the driver instead of the text. Null labels are ignored, multiple labels for an
    id are averaged, and documents are deduplicated by id. With no labelled documents, every score is 0.5.
    """

    def extract_feature_vectors(texts: pa.Array) -> pa.ListArray:
        return arrays.to_list_array(
            extract_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        )

    sample = sample_labelled_documents(docs, labels, column, max_training_rows)
    featurized = sample.withColumn(
        "text", make_arrow_udf(extract_feature_vectors, "array<double>")(col("text"))
    )
    training_data = featurized.toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(training_data["text"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, training_data["label"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, the probability of label 1, computed from each row's full text only, without a shuffle.

    Null text is scored as an empty string, whose features are all 0.
    """
    score_udf = make_arrow_udf(
        lambda texts: pa.array(model.probabilities(extract_features(texts))), "double"
    )
    return docs.withColumn("score", score_udf(text_or_empty()))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in `FEATURES` order."""
    data, offsets = arrays.get_bytes_and_offsets(texts)
    words = arrays.mask_to_slices(arrays.non_whitespace_mask(data), offsets)
    lines = arrays.mask_to_slices(data != ord("\n"), offsets)
    hashes = arrays.hash_slices(data, words)
    word_counts = np.maximum(words.counts, 1)
    line_counts = np.maximum(lines.counts, 1)

    text_indices, _, frequencies = arrays.segment_value_counts(hashes, words.counts)
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, text_indices, frequencies - 1)

    trigram_counts = np.maximum(words.counts - 2, 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(words.counts)[:-1], trigram_counts
    )
    trigram_hashes = (
        hashes[starts] * arrays.GOLDEN_RATIO + hashes[starts + 1]
    ) * arrays.GOLDEN_RATIO + hashes[starts + 2]

    return np.column_stack(
        [
            _character_class_fractions(data, pc.utf8_length(texts).to_numpy()),
            np.log1p(words.counts),
            np.log1p(arrays.segment_sums(words.lengths, words.counts) / word_counts),
            np.log1p(words.counts / line_counts),
            arrays.segment_sums(
                (words.lengths == 2) | (words.lengths == 3), words.counts
            )
            / word_counts,
            np.bincount(text_indices, minlength=len(texts)) / word_counts,
            max_word_repeats / word_counts,
            _duplicate_fraction(trigram_hashes, trigram_counts),
            _duplicate_fraction(arrays.hash_slices(data, lines), lines.counts),
        ]
    )


def _duplicate_fraction(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    distinct_counts = np.bincount(
        arrays.segment_value_counts(values, counts)[0], minlength=len(counts)
    )
    return (counts - distinct_counts) / np.maximum(counts, 1)


def _character_class_fractions(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    class_ids = _build_character_class_table().take(code_points, mode="clip")
    offsets = arrays.lengths_to_offsets(lengths).tolist()
    counts = [
        np.bincount(class_ids[start:end], minlength=len(_CHARACTER_CLASSES))
        for start, end in zip(offsets, offsets[1:])
    ]
    return (
        np.reshape(counts, (-1, len(_CHARACTER_CLASSES)))
        / np.maximum(lengths, 1)[:, None]
    )


@cache
def _build_character_class_table() -> np.ndarray:
    """Map code points up to U+20000 to character classes. Lookups clip higher code points to that ideograph."""

    def classify_character(character: str) -> str:
        category = unicodedata.category(character)
        if character.isspace():
            return "space"
        if character in "!?":
            return "exclamation"
        if character in ".,;:'\"、。，" or category in ("Pd", "Ps", "Pe", "Pi", "Pf"):
            return "punctuation"
        if category == "Lu":
            return "capital"
        return {"L": "letter", "M": "letter", "N": "digit"}.get(category[0], "symbol")

    return np.array(
        [
            _CHARACTER_CLASSES.index(classify_character(chr(code_point)))
            for code_point in range(0x20001)
        ],
        np.uint8,
    )
