"""Second-order gradient-boosted trees (Chen and Guestrin, 2016), grown from distributed histograms.

This implementation exists because Spark ML's boosted trees do not support leaf regularisation, missing values
or multiclass labels. They also collect statistics for every feature, which rules out one indicator per city.
"""

from fitloom.models.boosting.matrix import Features, TrainingMatrix
from fitloom.models.boosting.model import BoostedModel
from fitloom.models.boosting.objectives import Logistic, Softmax, SquaredError
from fitloom.models.boosting.training import (
    CrossValidation,
    Fit,
    boost,
    fit_boosted,
    fit_resumably,
)
from fitloom.models.boosting.trees import BoostingParams

__all__ = [
    "BoostedModel",
    "BoostingParams",
    "CrossValidation",
    "Features",
    "Fit",
    "Logistic",
    "Softmax",
    "SquaredError",
    "TrainingMatrix",
    "boost",
    "fit_boosted",
    "fit_resumably",
]
