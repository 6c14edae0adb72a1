"""Model fitting routines for small aggregates whose size is independent of the corpus size."""

from collections.abc import Callable

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * x))


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int = 200,
    history_size: int = 10,
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns its value and gradient, with L-BFGS."""
    x, (value, gradient) = x0, objective(x0)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1.0)
        for delta_x, delta_grad in history:
            direction = (
                direction
                + (alphas.pop() - delta_grad @ direction / (delta_x @ delta_grad))
                * delta_x
            )

        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        if not value - new_value > 1e-8 * max(abs(value), 1.0):
            break
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        if delta_x @ delta_grad > 0:
            history = [*history[1 - history_size :], (delta_x, delta_grad)]
        x = x + delta_x
        value = new_value
        gradient = new_gradient
    return x


def fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L2-penalised weights to soft labels in [0, 1], using ``counts`` as sample weights."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margin = features @ weights
        loss = counts @ (np.logaddexp(0, margin) - labels * margin)
        gradient = features.T @ (counts * (sigmoid(margin) - labels))
        return loss + penalty / 2 * weights @ weights, gradient + penalty * weights

    return minimise_lbfgs(objective, np.zeros(features.shape[1]))


def fit_isotonic_knots(
    scores: np.ndarray, means: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression (pool adjacent violators); return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for i in np.argsort(scores):
        pool = counts[i] * np.array([1.0, scores[i], means[i]])
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    count, score_sum, label_sum = np.array(pools).T
    return score_sum / count, label_sum / count
