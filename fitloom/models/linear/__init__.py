"""Linear SVM and logistic regression classifiers, fitted over an entire hyperparameter grid at once."""

from fitloom.models.linear.grid import LinearGrid, Setting
from fitloom.models.linear.model import LinearModel

__all__ = ["LinearGrid", "LinearModel", "Setting"]
