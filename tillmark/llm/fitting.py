"""Optimization routines for fitting small models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


def minimize(objective: Objective, x0: np.ndarray, max_iter: int = 200) -> np.ndarray:
    """Return the point that minimizes a smooth convex function, using L-BFGS.

    ``objective`` must return the function's value and gradient.
    """
    x, history = x0, deque(maxlen=8)
    value, gradient = objective(x)
    for _ in range(max_iter):
        step = -_newton_step(gradient, history)
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        grad_diff = trial[1] - gradient
        if value - trial[0] <= 1e-7 * abs(value) or step @ grad_diff <= 0:
            break
        history.append((step, grad_diff))
        x, (value, gradient) = x + step, trial
    return x


def fit_logistic(
    features: np.ndarray,
    pos_counts: np.ndarray,
    neg_counts: np.ndarray,
    prior: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression and return one weight per feature, followed by the intercept.

    Each row counts ``pos_counts`` times as class 1 and ``neg_counts`` times as class 0; fractional
    counts act as soft labels. ``penalty`` is the strength of the L2 regularization towards
    ``prior``, which is returned unchanged if there are no rows.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (features @ weights[:-1].astype(features.dtype)).astype(
            float
        ) + weights[-1]
        loss = pos_counts @ np.logaddexp(0, -log_odds) + neg_counts @ np.logaddexp(
            0, log_odds
        )
        residuals = (pos_counts + neg_counts) * sigmoid(log_odds) - pos_counts
        gradient = np.append(
            residuals.astype(features.dtype) @ features, residuals.sum()
        )
        offset = weights - prior
        return loss + penalty * (offset @ offset) / 2, gradient + penalty * offset

    return minimize(objective, prior)


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
