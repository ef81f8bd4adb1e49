"""Ordinal regression with a cumulative logit model (McCullagh, 1980): P(grade > k) = sigmoid(x . w - threshold_k).

All grades share the weights w and differ only in their thresholds, which are in ascending order.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
# Keeps thresholds finite when the grades are perfectly separable.
_THRESHOLD_PENALTY = 1e-4


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of a grade above each threshold (columns) for each score (rows)."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L2 term of ``penalty`` / 2 times the squared weights.

    ``labels`` encodes each row's grade as consecutive integers from 0, and ``sample_weights`` weights each row's loss.
    """
    cumulative_probs = (
        np.cumsum(np.bincount(labels, sample_weights))[:-1] / sample_weights.sum()
    )
    if not len(cumulative_probs):
        return np.zeros(features.width), np.empty(0)

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and thresholds. Encoding the latter as a first value and log gaps keeps them ordered."""
        weights, threshold_params = np.split(parameters, [features.width])
        return weights, np.cumsum(
            np.append(threshold_params[0], np.exp(threshold_params[1:]))
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(parameters)
        scores = np.bincount(
            features.rows, features.values * weights[features.columns], len(labels)
        )
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = bounds[labels] - scores
        upper = bounds[labels + 1] - scores
        # Negative log of sigmoid(upper) - sigmoid(lower), factored for numerical stability in the tails.
        losses = (
            np.logaddexp(0, -upper)
            + np.logaddexp(0, lower)
            - np.log(-np.expm1(lower - upper))
        )
        gap_term = 1 / np.expm1(upper - lower)
        grad_lower = sample_weights * (_sigmoid(lower) + gap_term)
        grad_upper = -sample_weights * (_sigmoid(-upper) + gap_term)

        grad_scores = -(grad_lower + grad_upper)
        grad_weights = np.bincount(
            features.columns,
            features.values * grad_scores[features.rows],
            features.width,
        )
        grad_bounds = np.bincount(labels, grad_lower, len(bounds)) + np.bincount(
            labels + 1, grad_upper, len(bounds)
        )
        grad_thresholds = grad_bounds[1:-1] + _THRESHOLD_PENALTY * thresholds
        grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        loss = (
            sample_weights @ losses
            + (
                penalty * weights @ weights
                + _THRESHOLD_PENALTY * thresholds @ thresholds
            )
            / 2
        )
        return loss, np.append(grad_weights + penalty * weights, grad_threshold_params)

    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        initial_params = np.concatenate(
            [np.zeros(features.width), logits[:1], np.log(np.diff(logits))]
        )
        return unpack(_minimise_lbfgs(loss_and_gradient, initial_params))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    tolerance: float = 1e-7,
    max_iterations: int = 500,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search (Nocedal, 1980)."""
    loss, gradient = objective(parameters)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(parameters + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        parameters, (loss, gradient) = parameters + step, trial
        if improvement <= tolerance * loss:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return parameters


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
