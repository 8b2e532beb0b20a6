"""A small optimizer for models that are fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, x0: np.ndarray, max_iter: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize a smooth function with L-BFGS (Liu and Nocedal, 1989).

    ``objective`` returns the value and gradient. It may be infinite outside its domain, as long as ``x0`` is inside.
    """
    x, (value, gradient) = x0, objective(x0)
    history = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(x + step))[0] <= value + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = value - trial[0]
        grad_diff = trial[1] - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        x, (value, gradient) = x + step, trial
        if improvement <= tolerance * max(abs(value), 1):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
