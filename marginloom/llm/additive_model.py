"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. Cyclic boosting
adds a very shallow tree to each table in turn, which spreads the effect across correlated features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

_NUM_BINS = 24
_LEARNING_RATE = 0.1
_L2_REGULARIZATION = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin edges per feature, and a log-odds lookup table per feature and selected pair."""

    borders: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = _bin_features(features, self.borders)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, num_rounds: int = 60, pair_count: int = 6
) -> AdditiveModel:
    """Fit the main effects by boosting, then the pairwise interactions that best explain the residuals.

    Labels must be in [0, 1]. With no training rows, the model always predicts 0.5.
    """
    if not len(labels):
        return AdditiveModel([], 0.0, {})
    bin_edges = [_compute_bin_edges(values) for values in features.T]
    intercept = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    booster = _Booster(
        _bin_features(features, bin_edges),
        [len(edges) + 1 for edges in bin_edges],
        labels,
        intercept,
    )
    main_effects = booster.boost(
        [(feature,) for feature in range(len(bin_edges))], num_rounds
    )
    ranked_pairs = sorted(
        combinations(range(len(bin_edges)), 2), key=booster.promise, reverse=True
    )
    return AdditiveModel(
        bin_edges,
        intercept,
        main_effects | booster.boost(ranked_pairs[:pair_count], num_rounds),
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile edges for dense regions with equal-width edges for the sparse regions between them."""
    quantile_levels = np.linspace(0, 1, _NUM_BINS + 1)[1:-1]
    lower, upper = np.quantile(values, [0.002, 0.998])
    return np.unique(
        np.concatenate(
            [
                np.quantile(values, quantile_levels),
                lower + quantile_levels * (upper - lower),
            ]
        )
    )


def _bin_features(
    features: np.ndarray, bin_edges: list[np.ndarray]
) -> list[np.ndarray]:
    return [edges.searchsorted(values) for edges, values in zip(bin_edges, features.T)]


class _Booster:
    """Newton boosting for logistic loss, using gradient and Hessian histograms."""

    def __init__(
        self,
        bins: list[np.ndarray],
        bin_counts: list[int],
        labels: np.ndarray,
        intercept: float,
    ):
        self._bins = bins
        self._bin_counts = bin_counts
        self._labels = labels
        self._log_odds = np.full(len(labels), intercept)

    def boost(self, terms: list[Term], num_rounds: int) -> dict[Term, np.ndarray]:
        """Fit a lookup table for each term, continuing from the predictions of previously fitted terms."""
        cell_indices = {term: self._cells(term) for term in terms}
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        for _ in range(num_rounds):
            for term in terms:
                histogram = self._histogram(term, cell_indices[term])
                tree = (
                    _fit_single_feature_tree(histogram)
                    if len(term) == 1
                    else _fit_interaction_tree(histogram)[0]
                )
                tables[term] += _LEARNING_RATE * tree
                self._log_odds += _LEARNING_RATE * tree.ravel()[cell_indices[term]]
        return tables

    def promise(self, pair: Term) -> float:
        """Return the gain from fitting one interaction tree on the feature pair."""
        return _fit_interaction_tree(self._histogram(pair, self._cells(pair)))[1]

    def _shape(self, term: Term) -> list[int]:
        return [self._bin_counts[feature] for feature in term]

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self._bins[feature] for feature in term], self._shape(term)
        )

    def _histogram(self, term: Term, cell_indices: np.ndarray) -> np.ndarray:
        shape = self._shape(term)
        probs = sigmoid(self._log_odds)
        moments = (self._labels - probs, probs * (1 - probs))
        return np.stack(
            [
                np.bincount(cell_indices, moment, np.prod(shape)).reshape(shape)
                for moment in moments
            ]
        )


def _gain(moments: np.ndarray) -> np.ndarray:
    return moments[0] ** 2 / (moments[1] + _L2_REGULARIZATION)


def _leaf_values(histogram: np.ndarray, leaf_indices: np.ndarray) -> np.ndarray:
    residual_sums, hessian_sums = (
        np.bincount(leaf_indices.ravel(), moment.ravel()) for moment in histogram
    )
    return (residual_sums / (hessian_sums + _L2_REGULARIZATION))[leaf_indices]


def _argmax_gain(gains: np.ndarray) -> np.ndarray:
    """Return the best split's index. For ties across empty bins, pick the middle to maximize the margin."""
    tied_indices = np.argwhere(gains == gains.max())
    return tied_indices[
        np.abs(tied_indices - tied_indices.mean(axis=0)).sum(axis=1).argmin()
    ]


def _fit_single_feature_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a tree with two splits on one feature and return the leaf value for each bin."""
    prefix_sums = np.pad(histogram.cumsum(axis=1), ((0, 0), (1, 0)))
    total = prefix_sums[:, -1:]
    splits = np.arange(prefix_sums.shape[1])
    (first_split,) = _argmax_gain(_gain(prefix_sums) + _gain(total - prefix_sums))
    lower = prefix_sums[:, np.minimum(splits, first_split)]
    upper = prefix_sums[:, np.maximum(splits, first_split)]
    (second_split,) = _argmax_gain(
        _gain(lower) + _gain(upper - lower) + _gain(total - upper)
    )
    return _leaf_values(
        histogram,
        (splits[:-1] >= first_split).astype(int) + (splits[:-1] >= second_split),
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split on each of two features. Return its per-cell leaf values and gain."""
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    row_cumsum = prefix_sums[:, :, -1:]
    col_cumsum = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    gains = sum(
        map(
            _gain,
            (
                prefix_sums,
                row_cumsum - prefix_sums,
                col_cumsum - prefix_sums,
                total - row_cumsum - col_cumsum + prefix_sums,
            ),
        )
    )
    row_split, col_split = _argmax_gain(gains)
    leaf_indices = 2 * (np.arange(gains.shape[0]) > row_split)[:, None] + (
        np.arange(gains.shape[1]) > col_split
    )
    return _leaf_values(histogram, leaf_indices), float(gains.max())
