"""Damped proximal Newton solver for a single problem, advanced by the caller after each pass over the data."""

import math

import numpy as np

from fitloom.models.linear.losses import GAP, SMOOTHED, TRUE

# A fit converges when a Newton step's predicted decrease is below this fraction of the objective ...
STEP_TOLERANCE = 1e-11
# ... and the duality gap from smoothing a non-differentiable loss is at most this fraction.
SMOOTHING_TOLERANCE = 1e-3

FIRST_WIDTH, WIDTH_FACTOR = 0.5, 0.3
SUFFICIENT_DECREASE = 1e-3

# Increasing the Hessian's diagonal by this fraction keeps it invertible when features are collinear.
RIDGE = 1e-13


class NewtonProblem:
    """Minimises ``penalty(weights) + cost * loss(weights)``.

    Evaluate the loss at ``trial`` with smoothing ``width`` and pass it to ``advance``; repeat until ``is_done``.
    """

    def __init__(self, size: int, penalty: str, cost: float):
        self.is_l1, self.cost = penalty == "l1", cost
        self.weights = self.trial = np.zeros(size)
        self.width = FIRST_WIDTH
        self.is_done = False
        self.objective = math.inf
        self._to_beat, self._promised = math.inf, 0.0

    def _penalty(self, weights: np.ndarray) -> float:
        return np.abs(weights).sum() if self.is_l1 else weights @ weights / 2

    def advance(
        self, values: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        values = self.cost * values
        gradient = self.cost * gradient
        hessian = self.cost * hessian
        penalty = self._penalty(self.trial)
        objective_change = penalty + values[SMOOTHED] - self._to_beat
        if objective_change > -SUFFICIENT_DECREASE * self._promised:
            self._step_back(objective_change, gradient)
            return
        self.weights, self.objective = self.trial, float(penalty + values[TRUE])
        self._to_beat = penalty + values[SMOOTHED]
        self.trial = self._newton_target(gradient, hessian)
        self._promised = (
            penalty - self._penalty(self.trial) - gradient @ (self.trial - self.weights)
        )

        gap = values[GAP]
        if gap <= SMOOTHING_TOLERANCE * self.objective:
            self.is_done = self._promised <= max(
                STEP_TOLERANCE * self.objective, gap / 100
            )
        elif self._promised <= gap / 2:
            self.width, self._to_beat = self.width * WIDTH_FACTOR, math.inf

    def _step_back(self, objective_change: float, gradient: np.ndarray) -> None:
        """Backtrack a rejected step to where its endpoint tangents intersect, which locates any kink it overshot."""
        penalty_gradient = np.sign(self.trial) if self.is_l1 else self.trial
        slope = (gradient + penalty_gradient) @ (self.trial - self.weights)
        step_size = (
            np.clip((slope - objective_change) / (slope + self._promised), 1e-6, 0.5)
            if slope > 0
            else 0.5
        )
        self.trial = self.weights + step_size * (self.trial - self.weights)
        self._promised *= step_size
        self.is_done = self._promised < math.ulp(self._to_beat)

    def _newton_target(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        hessian = hessian + np.diag(RIDGE * (1 + hessian.diagonal()))
        if self.is_l1:
            return _lasso_step(hessian, gradient, self.weights)
        return self.weights - np.linalg.solve(
            hessian + np.eye(len(gradient)), gradient + self.weights
        )


def _lasso_step(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic model around ``start`` plus the L1 norm, by feature-sign search (Lee et al., 2006)."""
    weights, signs = start.copy(), np.sign(start)
    for _ in range(20 * len(start)):
        active = np.flatnonzero(signs)
        subgradient = gradient + hessian @ (weights - start) + signs
        step = -np.linalg.solve(hessian[np.ix_(active, active)], subgradient[active])
        zero_crossings = np.flatnonzero((weights[active] + step) * signs[active] < 0)
        if len(zero_crossings):
            step_sizes = -weights[active[zero_crossings]] / step[zero_crossings]
            weights[active] += step_sizes.min() * step
            leaving_index = active[zero_crossings[step_sizes.argmin()]]
            weights[leaving_index] = signs[leaving_index] = 0
            continue
        weights[active] += step
        inactive_gradient = (gradient + hessian @ (weights - start)) * (signs == 0)
        entering_index = np.abs(inactive_gradient).argmax()
        if abs(inactive_gradient[entering_index]) <= 1 + 1e-6:
            break
        signs[entering_index] = -np.sign(inactive_gradient[entering_index])
    return weights
