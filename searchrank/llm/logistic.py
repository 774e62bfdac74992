"""Logistic regression and calibration for a sample of sparse examples that fits in one task.

The solver needs dozens of passes. On so few rows, scheduling overhead would dominate if each pass
were a Spark job.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from searchrank.llm.text import RaggedArray

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_ITERATIONS = 50
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_TOLERANCE = 1e-6


class SparseExamples(NamedTuple):
    """Feature indices, the corresponding values, and a label in [0, 1] for each example."""

    features: RaggedArray
    values: np.ndarray
    labels: np.ndarray

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute each example's margin. The last weight is the intercept."""
        return (
            self.features.sums(weights[self.features.values] * self.values)
            + weights[-1]
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimise_lbfgs(objective: Objective, x: np.ndarray) -> np.ndarray:
    """Minimise a smooth convex function from ``x`` using L-BFGS with backtracking line search.

    ``objective`` must return the loss and its gradient.
    """
    loss, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x

        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        x = x + step
        if loss - trial[0] <= _CONVERGENCE_TOLERANCE * loss:
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return x


def fit_logistic(
    examples: SparseExamples, num_features: int, l2_penalty: float
) -> np.ndarray:
    """Fit ``num_features`` weights and an intercept by minimising L2-regularised mean log loss."""
    features, values, labels = examples

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = examples.margins(weights)
        coefs = weights[:-1]
        loss = (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + l2_penalty * coefs @ coefs / 2
        )
        residuals = (sigmoid(margins) - labels) / len(labels)
        gradient = np.bincount(
            features.values,
            np.repeat(residuals, features.lengths) * values,
            num_features,
        )
        return loss, np.r_[gradient + l2_penalty * coefs, residuals.sum()]

    return _minimise_lbfgs(objective, np.zeros(num_features + 1))


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out ``margins`` to log odds (Platt, 1999).

    Targets are smoothed by class size, so separable margins still give a finite slope. Returns the
    identity mapping if a class is missing or the slope is not positive, as with too few examples.
    """
    num_positive = np.count_nonzero(labels)
    num_negative = np.count_nonzero(labels == 0)
    if not num_positive or not num_negative:
        return 1.0, 0.0
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    single_feature = RaggedArray(
        np.zeros(len(margins), np.int32), np.arange(len(margins) + 1)
    )
    slope, intercept = fit_logistic(
        SparseExamples(single_feature, margins, targets), 1, 0.0
    ).tolist()
    return (slope, intercept) if slope > 0 else (1.0, 0.0)
