"""A generative label model that combines noisy labeling function votes into probabilistic labels.

As in data programming (Ratner et al., 2016), the true label is latent and each labeling function
(LF) has its own firing probability for each class. To avoid double-counting correlated LFs, each
may also depend on one parent LF. These dependencies form the forest that maximises conditional
mutual information given the label (Chow and Liu, 1968). Expectation maximisation (EM) learns the
probabilities and the dependency structure jointly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.5
_ITERATIONS = 150


@dataclass(frozen=True)
class LabelModel:
    """Parameters of a fitted label model.

    ``chances[i, y, v]`` is the probability that LF ``i`` fires given label ``y`` and parent vote
    ``v``. An independent LF has parent -1. ``accuracies`` holds each LF's accuracy when it fires,
    and ``correlations`` holds the pairwise LF correlations conditional on the label.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes, where 1 means an LF fired."""
        parent_votes = np.where(self.parents < 0, 0, votes[:, self.parents])
        log_odds = np.log(self.prior / (1 - self.prior))
        for label, sign in ((1, 1), (0, -1)):
            p_fire = self.chances[np.arange(votes.shape[1]), label, parent_votes]
            log_odds = log_odds + sign * np.log(
                np.where(votes, p_fire, 1 - p_fire)
            ).sum(axis=1)
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest over positive ``gains``."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents


def _m_step(
    votes: np.ndarray,
    counts: np.ndarray,
    probs: np.ndarray,
    lf_labels: np.ndarray,
    penalty: float,
) -> LabelModel:
    """Estimate the model from ``probs``, each vote pattern's probability of label 1.

    A dependency is added only if it improves the log likelihood by more than ``penalty``.
    """
    lf_ids = np.arange(votes.shape[1])
    one_hot = np.stack([1 - votes, votes], axis=2)
    weights = counts * np.stack([1 - probs, probs])
    # joint[y, i, a, j, b] is the weighted count of label-y rows where LF i votes a and j votes b.
    joint = (
        np.einsum("yn,nia,njb->yiajb", weights, one_hot, one_hot, optimize=True) + 1e-9
    )
    marginal_i = joint.sum(axis=4, keepdims=True)
    marginal_j = joint.sum(axis=2, keepdims=True)
    expected = marginal_i * marginal_j / joint.sum(axis=(2, 4), keepdims=True)

    mutual_information = (joint * np.log(joint / expected)).sum(axis=(0, 2, 4))
    parents = _maximum_spanning_forest(mutual_information - penalty)
    by_parent = joint[:, lf_ids, :, parents, :]
    by_parent[parents < 0] = by_parent[parents < 0].sum(axis=3, keepdims=True)
    coverage = (counts @ votes + _PSEUDO_COUNT) / (counts.sum() + 2 * _PSEUDO_COUNT)
    p_fire = (by_parent[:, :, 1] + coverage[:, None, None]) / (
        by_parent.sum(axis=2) + 1
    )

    fire_counts = weights @ votes + _PSEUDO_COUNT
    covariances = (joint - expected)[:, :, 1, :, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-6))
    return LabelModel(
        prior=(weights[1].sum() + _PSEUDO_COUNT) / (counts.sum() + 2 * _PSEUDO_COUNT),
        parents=parents,
        chances=p_fire,
        accuracies=fire_counts[lf_labels, lf_ids] / fire_counts.sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, gold: np.ndarray, lf_labels: np.ndarray
) -> LabelModel:
    """Fit a label model to the distinct rows of ``votes``, weighted by ``counts``.

    ``lf_labels`` holds the label each LF votes for. ``gold`` holds each row's true label, or NaN
    if unknown. No gold labels are required, but any provided stay fixed during training. Label
    probabilities are initialised by majority vote.
    """
    probs = np.where(votes @ (2 * lf_labels - 1) > 0, 0.9, 0.1)
    # All LFs look correlated while the label estimates are poor. Start with a high penalty so only
    # strong dependencies are added, then anneal it to the Bayesian information criterion penalty.
    bic_penalty = np.log(counts.sum() + 2)
    for penalty in np.geomspace(
        bic_penalty + counts.sum() / 10, bic_penalty, _ITERATIONS
    ):
        model = _m_step(
            votes, counts, np.where(np.isnan(gold), probs, gold), lf_labels, penalty
        )
        probs = model.posterior(votes)
    return model
