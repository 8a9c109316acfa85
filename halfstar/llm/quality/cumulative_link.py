"""Fit a proportional-odds model (McCullagh, 1980) to sparse features.

All grades share one weight vector, and increasing thresholds divide the score into grades:

    P(grade > k) = sigmoid(features . weights - thresholds[k])
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from halfstar.llm.quality.features import Features

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 8
TOLERANCE = 1e-5


def fit_cumulative_link(
    features: Features, grades: np.ndarray, n_features: int, n_grades: int, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with the penalty `l2 / 2 * ||weights||^2`.

    One all-zero pseudo-observation is added per grade. This keeps the thresholds finite if a grade
    never occurs, and makes all grades equally likely when the input is empty.
    """
    n_rows = len(grades)
    augmented_grades = np.concatenate([grades, np.arange(n_grades)])

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, raw_thresholds = np.split(parameters, [n_features])
        scores = np.concatenate([features.dot(weights), np.zeros(n_grades)])
        loss, score_grad, threshold_grad = _negative_log_likelihood(
            scores, augmented_grades, _to_ordered_thresholds(raw_thresholds)
        )
        weight_grad = (
            features.transposed_dot(score_grad[:n_rows], n_features) + l2 * weights
        )
        raw_threshold_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, _sigmoid(raw_thresholds[1:])
        )
        return loss + l2 * weights @ weights / 2, np.concatenate(
            [weight_grad, raw_threshold_grad]
        )

    solution = _minimise(loss_and_gradient, np.zeros(n_features + n_grades - 1))
    return solution[:n_features], _to_ordered_thresholds(solution[n_features:])


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained values to ordered thresholds: the first value, then softplus increments."""
    return np.cumsum(np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _negative_log_likelihood(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total loss and its gradients with respect to the scores and thresholds.

    sigmoid(a) - sigmoid(b) is computed as sigmoid(a) sigmoid(-b) (1 - exp(b - a)), which is
    numerically stable in the tails.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    logit_above = scores - edges[grades + 1]
    logit_below = edges[grades] - scores
    width = np.clip(np.diff(edges), 1e-12, 500)[grades]
    losses = (
        np.logaddexp(0, logit_above)
        + np.logaddexp(0, logit_below)
        - np.log(-np.expm1(-width))
    )
    upper_grad = -_sigmoid(logit_above) - 1 / np.expm1(width)
    lower_grad = _sigmoid(logit_below) + 1 / np.expm1(width)
    edge_grad = np.bincount(grades + 1, upper_grad, len(edges))
    edge_grad += np.bincount(grades, lower_grad, len(edges))
    return losses.sum(), -(upper_grad + lower_grad), edge_grad[1:-1]


def _minimise(objective: Callable, point: np.ndarray) -> np.ndarray:
    """Run L-BFGS with backtracking line search on an objective that returns (loss, gradient)."""
    loss, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=LBFGS_HISTORY_SIZE
    )
    for _ in range(MAX_ITERATIONS):
        step = _quasi_newton_step(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        grad_delta = trial[1] - gradient
        if (curvature := step @ grad_delta) > 0:
            history.append((step, grad_delta, curvature))
        improvement, point, (loss, gradient) = loss - trial[0], point + step, trial
        if improvement <= TOLERANCE * loss:
            break
    return point


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    direction *= curvature / (grad_delta @ grad_delta)
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - grad_delta @ direction / curvature) * step
    return direction
