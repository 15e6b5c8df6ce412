"""L2-regularised logistic regression for small in-memory matrices."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic_regression(
    features: np.ndarray, penalty: float, offsets: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return the weights ``w`` that minimise ``sum(log(1 + exp(-offsets - features @ w))) + penalty * |w|^2 / 2``.

    The caller must negate the rows of negative examples. Uses Newton's method with a backtracking line search
    that halves each step until the loss does not increase.
    """

    def compute_loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -offsets - features @ w).sum() + penalty * w @ w / 2

    weights = np.zeros(features.shape[1])
    while True:
        residuals = sigmoid(-offsets - features @ weights)
        neg_gradient = residuals @ features - penalty * weights
        step = np.linalg.solve(
            (features.T * (residuals * (1 - residuals))) @ features
            + penalty * np.eye(len(weights)),
            neg_gradient,
        )
        previous_loss = compute_loss(weights)
        while compute_loss(weights + step) > previous_loss:
            step /= 2
        weights += step
        if not previous_loss - compute_loss(weights) > 1e-9 * (1 + previous_loss):
            return weights
