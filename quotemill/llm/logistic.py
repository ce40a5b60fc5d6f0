"""Logistic regression for a small number of features, fitted with Newton's method."""

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the coefficients that minimise the weighted log loss plus ``ridge / 2`` times their squared L2 norm."""

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * coefficients @ coefficients
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - targets)) + ridge * coefficients
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(coefficients)
        while (
            loss(coefficients - step) > current_loss and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return coefficients


def calibrate(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept that map ``scores`` to the log-odds of label 1 (Platt scaling).

    Targets are Laplace-smoothed so that the slope stays finite under perfect separation.
    """
    positive_count = labels.sum()
    targets = np.where(
        labels == 1,
        (positive_count + 1) / (positive_count + 2),
        1 / (len(labels) - positive_count + 2),
    )
    slope, intercept = fit_logistic(
        np.column_stack([scores, np.ones(len(scores))]), targets, weights, ridge=1e-3
    )
    return float(slope), float(intercept)
