"""Fit a cumulative-link (proportional odds) model: P(grade >= k) = logistic(score - threshold k)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-6


def compute_tail_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(grade >= k) for each score, starting with 1 for the lowest grade and ending with 0 past the highest."""
    tail_probs = 0.5 + 0.5 * np.tanh((scores[:, None] - thresholds) / 2)
    return np.pad(tail_probs, ((0, 0), (1, 1)), constant_values=(1, 0))


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    penalty: float,
    noise: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ascending thresholds that maximize the L2-regularized likelihood.

    The first three arrays are a sparse feature matrix in COO format, and ``grades`` holds each row's zero-based
    grade. ``noise`` is the fraction of ratings assumed to be random, which keeps label errors from distorting the
    thresholds. To stay ordered, the thresholds are parameterized as the first threshold plus the logs of the gaps.
    """
    num_thresholds = grades.max()
    sample_idx = np.arange(len(grades))

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(params[:1], np.exp(params[1:num_thresholds])))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        tail_probs = compute_tail_probabilities(
            np.bincount(rows, values * weights[columns], len(grades)),
            compute_thresholds(params),
        )
        p_at_least = tail_probs[sample_idx, grades]
        p_above = tail_probs[sample_idx, grades + 1]
        likelihood = (1 - noise) * (p_at_least - p_above) + noise / (num_thresholds + 1)
        lower, upper = (
            (1 - noise) * p * (1 - p) / likelihood for p in (p_at_least, p_above)
        )
        threshold_grad = (
            np.bincount(grades, lower)[1:] - np.bincount(grades, upper)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(params[1:num_thresholds])
        )
        weight_grad = (
            np.bincount(columns, values * (upper - lower)[rows], len(weights))
            + penalty * weights
        )
        return penalty / 2 * weights @ weights - np.log(likelihood).sum(), np.append(
            gap_grad, weight_grad
        )

    best_params = _minimize(
        loss_and_gradient, np.zeros(num_thresholds + columns.max(initial=-1) + 1)
    )
    return best_params[num_thresholds:], compute_thresholds(best_params)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=20)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        for param_delta, grad_delta in history:
            step += (
                alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        step /= max(np.abs(step).max(), 1)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= _TOLERANCE * loss:
            break
    return params
