"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. Any available labels, in any language, are used to learn additional lexicons for the ensemble of voters
   (labelling functions).
2. The ensemble is applied to the whole corpus, and a label model estimates the voters' accuracies and
   correlations from the vote pattern counts.
3. A logistic regression is fitted to the label model's posteriors. Its features are the voter outputs and
   the terms associated with them, so it also learns words that no voter covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, log

from marginloom.llm import arrays
from marginloom.llm.additive_model import sigmoid
from marginloom.llm.frames import make_arrow_udf, configure_workers, text_or_empty
from marginloom.llm.label_model import LabelModel, fit_label_model
from marginloom.llm.samples import (
    sample_labelled_documents,
    sample_unlabelled_documents,
)
from marginloom.llm.toxicity_voters import (
    DENSE_LEVEL,
    TermCounts,
    VoterEnsemble,
    BagsOfWords,
    hit_density,
    learn_lexicons,
)
from marginloom.sources.scratch import staged

_MAX_HITS_PER_TEXT = 5
_MIN_RATE_RATIO = 8
_GRADIENT_STEPS = 600
_VOTER_SHRINKAGE, _TERM_SHRINKAGE = 0.05, 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. `weights` holds the term weights followed by the voter weights."""

    voters: VoterEnsemble
    label_model: LabelModel
    terms: Sequence[str]
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_idx, feature_idx, values = _extract_features(
            BagsOfWords(texts), self.voters, self.terms
        )
        return sigmoid(
            self.intercept
            + np.bincount(text_idx, self.weights[feature_idx] * values, len(texts))
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    column: str = "toxic",
    voters: VoterEnsemble | None = None,
    max_training_rows: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train a model from the votes on all documents and optional `labels` with 0 or 1 in `column`.

    The lexicons and the classifier are each fitted on at most `max_training_rows` documents, and counts for
    only `max_terms` terms are collected to the driver. Null labels are ignored, multiple labels for an id are
    averaged, and duplicate documents are fitted once. An empty input gives a model that scores 0.5.
    """
    configure_workers(docs.sparkSession)
    voters, labelled_patterns = voters or VoterEnsemble(), []
    if labels is not None:
        with staged(
            sample_labelled_documents(docs, labels, column, max_training_rows)
        ) as labelled:
            voters = replace(voters, learnt=_learn_lexicons(labelled, max_terms))
            labelled_patterns.append(_count_vote_patterns(labelled, voters))
    unlabelled = docs.select(
        text_or_empty().alias("text"), lit(None).cast("double").alias("label")
    )
    patterns = pa.concat_tables(
        [_count_vote_patterns(unlabelled, voters), *labelled_patterns]
    ).sort_by("votes")
    votes = (
        arrays.get_bytes_and_offsets(patterns["votes"])[0]
        .reshape(-1, len(voters.names))
        .astype(bool)
    )
    label_model = fit_label_model(
        votes, patterns["count"].to_numpy(), patterns["label"].to_numpy()
    )

    def predict_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(voters.poll(BagsOfWords(texts))[0]))

    sample = sample_unlabelled_documents(docs, max_training_rows)
    with staged(
        sample.withColumn(
            "label", make_arrow_udf(predict_posterior, "double")(col("text"))
        )
    ) as soft_labelled:
        terms = _select_discriminative_terms(soft_labelled, max_terms)
        features, _, targets = _collect_sparse(
            soft_labelled, lambda bags: _extract_features(bags, voters, terms)
        )
    l2_penalty = np.repeat(
        [_TERM_SHRINKAGE, _VOTER_SHRINKAGE], [len(terms), 2 * len(voters.names)]
    )
    return ToxicityModel(
        voters, label_model, terms, *_fit_logistic(features, targets, l2_penalty)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the toxicity probability, computed per row from its full text without a shuffle.

    A null or empty text gets the minimum score, as does any text with no matching features.
    """
    score_udf = make_arrow_udf(
        lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    return docs.withColumn("score", score_udf(text_or_empty()))


def _learn_lexicons(labelled: DataFrame, max_terms: int) -> dict[str, list[str]]:
    terms = _select_discriminative_terms(labelled, max_terms)
    hits, word_counts, labels = _collect_sparse(labelled, lambda bags: bags.hits(terms))
    return learn_lexicons(terms, hits, word_counts, labels)


def _count_vote_patterns(docs: DataFrame, voters: VoterEnsemble) -> pa.Table:
    """Count documents by `votes` pattern (one byte per voter) and `label`.

    The default ensemble has at most 14 voters, so any corpus has at most 16,384 patterns.
    """

    def encode_votes(texts: pa.Array) -> pa.Array:
        return arrays.to_binary_array(
            voters.poll(BagsOfWords(texts))[0], np.arange(len(texts) + 1)
        )

    votes = make_arrow_udf(encode_votes, "binary")(col("text"))
    return (
        docs.select(votes.alias("votes"), "label")
        .groupBy("votes", "label")
        .count()
        .toArrow()
    )


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the terms strongly overrepresented in toxic texts, by descending likelihood ratio."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["label"].to_numpy() > 0.5
            for terms, (text_idx, term_idx, counts) in BagsOfWords(
                batch["text"]
            ).term_spread():
                hits, toxic = np.minimum(counts, _MAX_HITS_PER_TEXT), is_toxic[text_idx]
                totals = [
                    np.bincount(term_idx, weights, len(terms))
                    for weights in (toxic, hits * toxic, hits * ~toxic)
                ]
                columns = [terms, *(values.astype(np.int64) for values in totals)]
                yield pa.record_batch(columns, ["term", "texts", "toxic", "clean"])

    prior = sample.agg((count_if(col("label") > 0.5) + 0.5) / (count("*") + 1)).first()[
        0
    ]
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = sum(
        hits * log(greatest(hits, lit(1)) / (toxic + clean) / expected)
        for hits, expected in ((toxic, prior), (clean, 1 - prior))
    )
    top_terms = (
        sample.mapInArrow(
            count_terms, "term string, texts long, toxic long, clean long"
        )
        .groupBy("term")
        .agg(*[F.sum(name).alias(name) for name in ("texts", "toxic", "clean")])
        .where(
            (col("texts") >= 2)
            & (toxic / prior >= _MIN_RATE_RATIO * (clean + 2) / (1 - prior))
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return [row["term"] for row in top_terms.collect()]


def _extract_features(
    bags: BagsOfWords, voters: VoterEnsemble, terms: Sequence[str]
) -> TermCounts:
    """Build sparse features: scaled term and voter hit densities, capped at twice `DENSE_LEVEL`, and votes."""

    def scaled_density(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        return np.minimum(hit_density(hits, word_counts) / (2 * DENSE_LEVEL), 1)

    text_idx, term_idx, counts = bags.hits(terms)
    votes, hits = voters.poll(bags)
    voter_features = np.hstack([scaled_density(hits, bags.word_counts[:, None]), votes])
    rows, columns = np.nonzero(voter_features)
    return TermCounts(
        np.concatenate([text_idx, rows]),
        np.concatenate([term_idx, len(terms) + columns]),
        np.concatenate(
            [
                scaled_density(counts, bags.word_counts[text_idx]),
                voter_features[rows, columns],
            ]
        ),
    )


def _collect_sparse(
    sample: DataFrame, featurize: Callable[[BagsOfWords], TermCounts]
) -> tuple[TermCounts, np.ndarray, np.ndarray]:
    """Apply `featurize` to a sample and collect the sparse matrix, word counts and labels to the driver."""

    def to_sparse_rows(texts: pa.Array) -> pa.StructArray:
        bags = BagsOfWords(texts)
        text_idx, term_idx, values = featurize(bags)
        order = np.lexsort((values, term_idx, text_idx))
        lengths = np.bincount(text_idx, minlength=len(texts))
        terms = arrays.to_list_array(term_idx[order].astype(np.int32), lengths)
        counts = arrays.to_list_array(values[order].astype(np.float32), lengths)
        return pa.StructArray.from_arrays(
            [bags.word_counts, terms, counts], ["words", "terms", "counts"]
        )

    sparse_row_udf = make_arrow_udf(
        to_sparse_rows, "struct<words: long, terms: array<int>, counts: array<float>>"
    )
    featurized = sample.withColumn("row", sparse_row_udf(col("text")))
    rows = featurized.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")
    text_idx = arrays.parent_indices(pc.list_value_length(rows["terms"]).to_numpy())
    hits = TermCounts(
        text_idx,
        *(pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "counts")),
    )
    return hits, rows["words"].to_numpy(), rows["label"].to_numpy()


def _fit_logistic(
    features: TermCounts, targets: np.ndarray, l2_penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept with RMSprop. Weights are non-negative, so abuse never lowers a score."""
    text_idx, feature_idx, values = features
    parameters = np.zeros(len(l2_penalty) + 1)
    squared_grad_sum = np.full(len(l2_penalty) + 1, 1e-9)
    weights = parameters[:-1]
    for _ in range(_GRADIENT_STEPS):
        log_odds = parameters[-1] + np.bincount(
            text_idx, weights[feature_idx] * values, len(targets)
        )
        errors = sigmoid(log_odds) - targets
        weight_grad = (
            np.bincount(feature_idx, errors[text_idx] * values, len(weights))
            + l2_penalty * weights
        )
        gradient = np.append(weight_grad, errors.sum())
        squared_grad_sum = 0.98 * squared_grad_sum + gradient**2
        parameters -= 0.5 * gradient / np.sqrt(squared_grad_sum + 1)
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
