"""Loss functions. Margins and targets have one row per output and one column per group of rows with equal features.

``count`` holds each group's size and ``targets`` its label sums; ``sum_squares`` is the sum of all
squared labels. ``start`` takes the label mean and standard deviation and returns the base score
(the initial margin) and a power-of-two scale for the initial residuals.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column


@dataclass(frozen=True)
class SquaredError:
    """Regression on a numeric label; the reported error is the RMSE."""

    outputs = 1

    def targets(self, label: Column) -> list[Column]:
        return [label]

    def start(self, mean: float, stddev: float) -> tuple[float, float]:
        scale = 2.0 ** math.ceil(math.log2(stddev or 1.0))
        return mean - math.remainder(mean, scale * 2**-20), scale

    def mean(self, margins: np.ndarray) -> np.ndarray:
        return margins

    def curvature(self, mean: np.ndarray) -> np.ndarray:
        return np.ones(1)

    def loss(
        self,
        margins: np.ndarray,
        count: np.ndarray,
        targets: np.ndarray,
        sum_squares: float,
    ) -> float:
        return sum_squares + (margins * (count * margins - 2 * targets)).sum()

    def error(self, mean_loss: float) -> float:
        return max(mean_loss, 0.0) ** 0.5


class _Classification:
    """Base class for classification objectives. Starts from uniform class probabilities and reports log loss."""

    def start(self, mean: float, stddev: float) -> tuple[float, float]:
        return 0.0, 1.0

    def error(self, mean_loss: float) -> float:
        return mean_loss


@dataclass(frozen=True)
class Logistic(_Classification):
    """Binary classification on a boolean label."""

    outputs = 1

    def targets(self, label: Column) -> list[Column]:
        return [label]

    def mean(self, margins: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def curvature(self, mean: np.ndarray) -> np.ndarray:
        return mean * (1 - mean)

    def loss(
        self,
        margins: np.ndarray,
        count: np.ndarray,
        targets: np.ndarray,
        sum_squares: float,
    ) -> float:
        return (count * np.logaddexp(0, margins) - targets * margins).sum()


@dataclass(frozen=True)
class Softmax(_Classification):
    """Multiclass classification on a 1-based class index, with one tree per class and round."""

    outputs: int

    def targets(self, label: Column) -> list[Column]:
        return [
            (label == class_index).cast("double")
            for class_index in range(1, self.outputs + 1)
        ]

    def mean(self, margins: np.ndarray) -> np.ndarray:
        exp_margins = np.exp(margins - margins.max(axis=0))
        return exp_margins / exp_margins.sum(axis=0)

    def curvature(self, mean: np.ndarray) -> np.ndarray:
        """Return twice the Hessian's diagonal, which bounds the Hessian when all classes are updated at once."""
        return 2 * mean * (1 - mean)

    def loss(
        self,
        margins: np.ndarray,
        count: np.ndarray,
        targets: np.ndarray,
        sum_squares: float,
    ) -> float:
        return count @ np.logaddexp.reduce(margins) - (targets * margins).sum()


Objective = SquaredError | Logistic | Softmax
OBJECTIVES = {
    objective.__name__: objective for objective in (SquaredError, Logistic, Softmax)
}
