"""Logistic regression small enough to fit where the job starts."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights that minimise the mean logistic loss plus a ridge penalty.

    Accelerated gradient descent with the step that the loss's curvature
    allows.  The last column of `x` is taken as the constant and not penalised.
    """
    y = y.astype(x.dtype)
    ridge = np.full(x.shape[1], penalty, x.dtype)
    ridge[-1] = 0
    # Largest eigenvalue of x'x by power iteration; the loss bends at most a quarter as much.
    v = np.full(x.shape[1], x.shape[1] ** -0.5, x.dtype)
    for _ in range(20):
        v = x.T @ (x @ v)
        top = np.linalg.norm(v)
        v /= top
    step = x.dtype.type(1 / (1.1 * top / (4 * len(x)) + penalty))
    weights = ahead = np.zeros_like(ridge)
    for k in range(steps):
        slope = x.T @ (sigmoid(x @ ahead) - y) / x.dtype.type(len(x)) + ridge * ahead
        new = ahead - step * slope
        ahead, weights = new + x.dtype.type(k / (k + 3)) * (new - weights), new
    return weights
