"""Gradient-based optimisers for objectives where each evaluation runs a Spark job."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_REMEMBERED_STEPS = 10
_REMEMBERED_LOSSES = 20
_MAX_TRIALS = 10
# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_DECREASE, _CURVATURE = 1e-4, 0.9


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def gradient_descent(
    objective: Objective,
    weights: np.ndarray,
    max_iter: int,
    tolerance: float,
    step_size: float,
) -> np.ndarray:
    """Run gradient descent until the weights converge or ``max_iter`` is reached."""
    for iteration in range(max_iter):
        update = step_size * objective(weights)[1]
        weights = weights - update
        if iteration and np.linalg.norm(update) < tolerance * max(
            np.linalg.norm(weights), 1
        ):
            break
    return weights


def lbfgs(
    objective: Objective, weights: np.ndarray, max_iter: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS. Reset the history when a line search fails, and stop after two consecutive failures."""
    loss, gradient = objective(weights)
    history = deque(maxlen=_REMEMBERED_STEPS)
    recent_losses = deque([np.inf], maxlen=_REMEMBERED_LOSSES)
    initial_loss, n_iter, failures = loss, 0, 0
    while n_iter < max_iter and failures < 2:
        gradient_converged = np.linalg.norm(gradient) <= max(
            tolerance * abs(loss), 1e-8
        )
        if gradient_converged or max(recent_losses) - loss <= tolerance * abs(
            initial_loss
        ):
            break
        direction = _search_direction(gradient, history)
        start = _LineSearchPoint(0.0, loss, gradient @ direction, gradient)
        result = _line_search(
            objective,
            weights,
            direction,
            start,
            1.0 if n_iter else 1 / np.linalg.norm(direction),
        )
        if result is None:
            history.clear()
            failures += 1
            continue
        update = result.step * direction
        history.append((update, result.gradient - gradient))
        recent_losses.append(result.loss)
        weights = weights + update
        loss = result.loss
        gradient = result.gradient
        n_iter = n_iter + 1
        failures = 0
    return weights


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over past updates and gradient differences."""
    direction, alphas = -gradient, []
    for update, grad_diff in reversed(history):
        alphas.append(update @ direction / (update @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        update, grad_diff = history[-1]
        direction *= update @ grad_diff / (grad_diff @ grad_diff)
    for (update, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (update @ grad_diff)) * update
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step: float,
) -> _LineSearchPoint | None:
    """Run a strong Wolfe line search: bracket a minimum, then narrow the bracket. Return None on failure."""
    low, high, n_trials = start, None, 0
    while n_trials < _MAX_TRIALS and start.slope <= 0 and np.isfinite(step):
        loss, gradient = objective(weights + step * direction)
        trial = _LineSearchPoint(step, loss, gradient @ direction, gradient)
        is_bracketed = high is not None
        if loss > start.loss + _DECREASE * step * start.slope or loss >= low.loss:
            high = trial
        elif abs(trial.slope) <= _CURVATURE * abs(start.slope):
            return trial
        else:
            overshot = trial.slope * (high.step - low.step if is_bracketed else 1) >= 0
            low, high = trial, low if overshot else high
        n_trials = n_trials + 1 if is_bracketed or high is None else 0
        step = (
            step * 1.5
            if high is None
            else _cubic_minimum(*sorted([low, high], key=lambda point: point.step))
        )
    return None


def _cubic_minimum(left: _LineSearchPoint, right: _LineSearchPoint) -> float:
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1 * d1 - left.slope * right.slope)
    step = right.step - width * (right.slope + d2 - d1) / (
        right.slope - left.slope + 2 * d2
    )
    return np.clip(step, left.step + 0.1 * width, left.step + 0.9 * width)
