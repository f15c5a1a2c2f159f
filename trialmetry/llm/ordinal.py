"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

All grades share one linear score ``w . x``. The probability of exceeding grade ``k`` is
``sigmoid(score - thresholds[k])``, where the thresholds are increasing.
"""

from typing import NamedTuple

import numpy as np

_MIN_THRESHOLD_GAP = 0.01


class SparseRows(NamedTuple):
    """A sparse examples-by-features matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Multiply the matrix by ``weights``, returning one score per example."""
        return np.bincount(self.row, self.value * weights[self.column], n_rows).astype(
            float
        )


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of a grade above each threshold."""
    return 0.5 + 0.5 * np.tanh((scores - thresholds) / 2)


def gradients(
    features: SparseRows,
    grades: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the weights and thresholds."""
    scores = features.times(weights, len(grades))
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[grades]
    upper = cutpoints[grades + 1]
    p_at_least = exceedance_probabilities(scores, lower)
    p_above = exceedance_probabilities(scores, upper)
    gap_term = 1 / np.expm1(upper - lower)
    cutpoint_grad = np.bincount(grades, 1 - p_at_least + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    score_grad = p_at_least + p_above - 1
    return (
        np.bincount(
            features.column, features.value * score_grad[features.row], len(weights)
        ),
        cutpoint_grad[1:-1],
    )


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    n_features: int,
    l1: float,
    steps: int = 600,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative, L1-regularized weights and increasing thresholds using projected Adam.

    Grades must be consecutive integers starting at 0.
    """
    cum_probs = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    params = np.concatenate([np.zeros(n_features), np.log(cum_probs / (1 - cum_probs))])
    weights = params[:n_features]
    thresholds = params[n_features:]
    spacing = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        weight_grad, threshold_grad = gradients(features, grades, weights, thresholds)
        grad = np.concatenate([weight_grad + l1, threshold_grad])
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        params -= (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return weights, thresholds
