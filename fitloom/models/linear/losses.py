"""Summed losses with their gradients and Hessians, vectorised over many weight vectors.

The two non-differentiable losses are smoothed using a ``width`` per weight vector. Each loss returns
three sums: the smoothed loss, the exact loss, and the duality gap introduced by smoothing.
"""

from typing import NamedTuple

import numpy as np

SMOOTHED, TRUE, GAP = range(3)

# Newton iterations for the inner minimisation of the smooth maximum; convergence is quadratic.
SMOOTHING_STEPS = 4

HINGE = "hinge"
SQUARED_HINGE = "squared_hinge"
LOGISTIC = "logistic"
CRAMMER_SINGER = "crammer_singer"


class LossSums(NamedTuple):
    """Summed loss values, gradients and Hessians, indexed by weight vector along the first axis."""

    values: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray

    @classmethod
    def zeros(cls, num_vectors: int, size: int) -> "LossSums":
        return cls(
            np.zeros((num_vectors, 3)),
            np.zeros((num_vectors, size)),
            np.zeros((num_vectors, size, size)),
        )


def _squared_hinge(margin: np.ndarray, count: np.ndarray, _: np.ndarray):
    slack = np.maximum(1 - margin, 0)
    value = (slack * slack) @ count
    return (value, value, 0 * value), -2 * slack, 2.0 * (slack > 0)


def _logistic(margin: np.ndarray, count: np.ndarray, _: np.ndarray):
    value = (np.log1p(np.exp(-np.abs(margin))) - np.minimum(margin, 0)) @ count
    error_prob = 0.5 - 0.5 * np.tanh(margin / 2)
    return (value, value, 0 * value), -error_prob, error_prob * (1 - error_prob)


def _hinge(margin: np.ndarray, count: np.ndarray, width: np.ndarray):
    violation = 1 - margin
    smooth_abs = np.sqrt(violation * violation + (width * width)[:, None])
    slope = 0.5 + 0.5 * violation / smooth_abs
    value = np.maximum(violation, 0) @ count
    values = (
        (violation + smooth_abs) @ count / 2,
        value,
        value - (slope * violation) @ count,
    )
    return values, -slope, 2 * slope * (1 - slope) / smooth_abs


ONE_VERSUS_REST = {HINGE: _hinge, SQUARED_HINGE: _squared_hinge, LOGISTIC: _logistic}


def one_versus_rest(
    loss: str,
    weights: np.ndarray,
    width: np.ndarray,
    is_positive: np.ndarray,
    x: np.ndarray,
    count: np.ndarray,
) -> LossSums:
    """Sum the loss over rows ``x`` of one class. ``is_positive`` marks the weight vectors that target that class."""
    sign = np.where(is_positive, 1.0, -1.0)[:, None]
    values, slope, curvature = ONE_VERSUS_REST[loss](
        (sign * weights) @ x.T, count, width
    )
    hessian = (curvature @ _outer_products(x, count)).reshape(
        len(weights), x.shape[1], x.shape[1]
    )
    return LossSums(
        np.column_stack(values), sign * (slope @ (x * count[:, None])), hessian
    )


def crammer_singer(
    weights: np.ndarray, width: np.ndarray, label: int, x: np.ndarray, count: np.ndarray
) -> LossSums:
    """Sum the loss over rows ``x`` of class ``label``. Each weight vector concatenates the weights of all classes."""
    num_vectors, num_coefs = len(weights), x.shape[1]
    weights_by_class = weights.reshape(num_vectors, -1, num_coefs).transpose(1, 0, 2)
    num_classes = len(weights_by_class)
    violation = (weights_by_class - weights_by_class[label]) @ x.T + (
        np.arange(num_classes) != label
    )[:, None, None]
    smoothed, max_gradient, hessian_factors = _smooth_maximum(violation, width[:, None])
    value = violation.max(axis=0) @ count
    values = (
        smoothed @ count,
        value,
        value - (max_gradient * violation).sum(axis=0) @ count,
    )

    gradient = max_gradient @ (x * count[:, None])
    gradient[label] -= count @ x
    products = _outer_products(x, count)
    hessian = np.zeros((num_vectors, num_classes, num_coefs, num_classes, num_coefs))
    for a in range(num_classes):
        for b in range(a):
            coupling = ((hessian_factors[a] * hessian_factors[b]) @ products).reshape(
                num_vectors, num_coefs, num_coefs
            )
            hessian[:, a, :, b] = hessian[:, b, :, a] = -coupling
            hessian[:, a, :, a] += coupling
            hessian[:, b, :, b] += coupling
    return LossSums(
        np.column_stack(values),
        gradient.transpose(1, 0, 2).reshape(weights.shape),
        hessian.reshape(num_vectors, num_classes * num_coefs, num_classes * num_coefs),
    )


def _smooth_maximum(
    scores: np.ndarray, width: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute a smooth maximum along the first axis: the minimum over t of t + sum(width**2 / (t - score)).

    Also returns its gradient, and factors whose pairwise products are the negated off-diagonal Hessian entries.
    Unlike softmax, it retains curvature far from a kink, which keeps Newton steps from overshooting.
    """
    max_score = scores.max(axis=0)
    scaled_gaps = (max_score - scores) / width
    offset = np.ones_like(max_score)
    for _ in range(SMOOTHING_STEPS):
        inverse = 1 / (offset + scaled_gaps)
        inverse_squared = inverse * inverse
        sum_squares = inverse_squared.sum(axis=0)
        inverse_cubed = inverse_squared * inverse
        sum_cubes = inverse_cubed.sum(axis=0)
        smoothed = max_score + width * (offset + inverse.sum(axis=0))
        offset += sum_squares * (np.sqrt(sum_squares) - 1) / sum_cubes
    return (
        smoothed,
        inverse_squared / sum_squares,
        inverse_cubed * np.sqrt(2 / (width * sum_cubes)),
    )


def _outer_products(x: np.ndarray, count: np.ndarray) -> np.ndarray:
    return ((x * count[:, None])[:, :, None] * x[:, None, :]).reshape(len(x), -1)
