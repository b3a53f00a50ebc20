"""Generative model of the votes of labelling functions (voters), given a latent binary label.

Voters that use the same evidence are correlated, and assuming independence would double-count them. Within
each class, a voter is therefore conditioned on one parent in the tree of strongest dependencies (Chow and
Liu, 1968). Expectation-maximisation jointly estimates the tree, the vote probabilities and the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from marginloom.llm.additive_model import sigmoid

_ITERATIONS = 50
_SMOOTHING = 0.05
# Pseudo-count that shrinks each voter towards independence from its parent when observations are scarce.
_INDEPENDENT_CASES = 20


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured label model.

    `joint[y, i, j, a, b]` counts the examples with label y where voter i votes a and voter j votes b.
    """

    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        votes = votes.astype(int)
        voter_ids = np.arange(len(self.parents))
        pair_counts = self.joint[:, voter_ids, self.parents]
        marginals = pair_counts.sum(axis=3, keepdims=True)
        conditionals = pair_counts + _INDEPENDENT_CASES * marginals / marginals.sum(
            axis=2, keepdims=True
        )
        conditionals /= conditionals.sum(axis=2, keepdims=True)
        # The root has no parent. Its unnormalised counts supply the class prior.
        conditionals[:, 0] = marginals[:, 0]
        log_likelihoods = np.log(conditionals)[
            :, voter_ids, votes, votes[:, self.parents]
        ].sum(axis=2)
        return sigmoid(log_likelihoods[1] - log_likelihoods[0])

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability of label 1 given a positive vote."""
        positive_counts = self.joint[:, :, 0, 1].sum(axis=2)
        return positive_counts[1] / positive_counts.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between voters, conditional on the label."""
        class_counts = self.joint.sum(axis=(3, 4))
        positives_i = self.joint[..., 1, :].sum(axis=3)
        positives_j = self.joint[..., 1].sum(axis=3)
        covariances = (
            self.joint[..., 1, 1] - positives_i * positives_j / class_counts
        ).sum(axis=0)
        variances = (positives_i - positives_i**2 / class_counts).sum(axis=0)
        return covariances / np.sqrt(variances * variances.T)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct vote patterns, their counts and their labels (NaN if unlabelled).

    Known labels anchor the classes but are optional: initialisation treats a positive vote as evidence
    for label 1.
    """
    one_hot = (
        np.stack([~votes, votes], axis=2)
        .reshape(len(votes), 2 * votes.shape[1])
        .astype(float)
    )
    num_voters = votes.shape[1]
    is_labelled = ~np.isnan(labels)
    posteriors = np.where(is_labelled, labels, 1 - 0.2 ** votes.sum(axis=1))
    for _ in range(_ITERATIONS):
        weights = (counts * (1 - posteriors), counts * posteriors)
        cooccurrences = (
            np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
            + _SMOOTHING
        )
        joint = cooccurrences.reshape(2, num_voters, 2, num_voters, 2).swapaxes(2, 3)
        model = LabelModel(joint, _maximum_spanning_tree(joint))
        previous_posteriors = posteriors
        posteriors = np.where(is_labelled, labels, model.posterior(votes))
        if np.allclose(posteriors, previous_posteriors, rtol=0, atol=1e-3):
            break
    return model


def _maximum_spanning_tree(joint: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree rooted at voter 0.

    Edges are weighted by mutual information conditional on the label.
    """
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=3, keepdims=True)
    expected_counts = marginal_i * marginal_j / joint.sum(axis=(3, 4), keepdims=True)
    mutual_info = (joint * np.log(joint / expected_counts)).sum(axis=(0, 3, 4))
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edge_weights = np.where(in_tree[:, None] & ~in_tree, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
