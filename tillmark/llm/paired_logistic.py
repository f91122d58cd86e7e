"""Sparse logistic regression with a penalty on score differences between paired inputs."""

from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def by_column(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column's entries."""
        order = np.argsort(self.columns, kind="stable")
        split_points = np.searchsorted(self.columns[order], np.arange(1, self.shape[1]))
        return [
            (self.rows[entries], self.values[entries])
            for entries in np.split(order, split_points)
        ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def compute_base_logit(num_positives: int, num_examples: int) -> float:
    """Return the smoothed base-rate logit, the optimal intercept when all weights are zero."""
    rate = (num_positives + 0.1) / (num_examples + 1)
    return float(np.log(rate / (1 - rate)))


def fit_paired_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    pair_diffs: SparseMatrix,
    l1_penalty: float,
    l2_penalty: float,
    pair_penalty: float,
    tolerance: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept by coordinate descent.

    Minimises the total log-loss, plus ``l1_penalty`` times the sum of the weights, plus half of
    ``l2_penalty`` times the sum of their squares, plus half of ``pair_penalty`` times the sum of
    the squared scores of ``pair_diffs``. Stops when no step exceeds ``tolerance``.
    """
    weights = np.zeros(features.shape[1])
    intercept = compute_base_logit(labels.sum(), len(labels))
    logits = np.full(len(labels), intercept)
    score_diffs = np.zeros(pair_diffs.shape[0])
    columns = list(zip(features.by_column(), pair_diffs.by_column(), strict=True))

    max_step = np.inf
    while max_step > tolerance:
        # A pseudo-example with a toxicity label of 0.1 keeps the intercept finite when all labels
        # are equal.
        probs = sigmoid(logits)
        base_prob = sigmoid(intercept)
        gradient = (probs - labels).sum() + base_prob - 0.1
        step = _damped_newton_step(
            gradient, probs @ (1 - probs) + base_prob * (1 - base_prob), 1
        )
        intercept = intercept + step
        logits = logits + step
        max_step = abs(step)

        gradients = features.transposed_times(sigmoid(logits) - labels) + l1_penalty
        gradients += pair_penalty * pair_diffs.transposed_times(score_diffs)
        for j in np.flatnonzero((weights > 0) | (gradients < 0)):
            (rows, values), (pairs, diffs) = columns[j]
            probs = sigmoid(logits[rows])
            gradient = (
                values @ (probs - labels[rows])
                + pair_penalty * diffs @ score_diffs[pairs]
            )
            curvature = values**2 @ (probs * (1 - probs)) + pair_penalty * diffs @ diffs
            gradient += l1_penalty + l2_penalty * weights[j]
            step = max(
                _damped_newton_step(
                    gradient, curvature + l2_penalty, values.max(initial=1)
                ),
                -weights[j],
            )
            weights[j] += step
            logits[rows] += step * values
            score_diffs[pairs] += step * diffs
            max_step = max(max_step, abs(step))
    return weights, float(intercept)


def _damped_newton_step(gradient: float, curvature: float, max_value: float) -> float:
    """Return a Newton step, damped to reduce the logistic loss even as its curvature increases."""
    return (
        -np.sign(gradient) * np.log1p(max_value * abs(gradient) / curvature) / max_value
    )
