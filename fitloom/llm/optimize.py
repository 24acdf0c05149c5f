"""L-BFGS optimizer for the smooth convex losses of the linear text classifiers."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

HISTORY_SIZE = 10
SUFFICIENT_DECREASE = 1e-4


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    passes: int,
    tolerance: float,
) -> np.ndarray:
    """Run L-BFGS from zero until the relative gradient norm reaches ``tolerance``, or for ``passes`` evaluations."""
    params = np.zeros(num_params)
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    initial_norm = np.linalg.norm(gradient)
    step_size = 1.0
    for _ in range(passes - 1):
        if np.linalg.norm(gradient) <= tolerance * initial_norm:
            break
        step = -step_size * (
            _newton_direction(gradient, history) if history else gradient / initial_norm
        )
        new_loss, new_gradient = loss_and_gradient(params + step)
        if new_loss > loss + SUFFICIENT_DECREASE * (gradient @ step):
            step_size /= 2
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return params


def _newton_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent (step, gradient delta) pairs."""
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
