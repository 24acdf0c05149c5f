"""Test the fused Newton solver against the ellipsoid method, which needs only subgradients and no smoothing."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from fitloom.models.linear import LinearGrid, Setting
from tests.support import fetch

CLASSES = ["a", "b", "c"]
LOSS_PENALTY_PAIRS = [
    ("hinge", "l2"),
    ("squared_hinge", "l2"),
    ("squared_hinge", "l1"),
    ("logistic", "l2"),
    ("logistic", "l1"),
    ("crammer_singer", "l2"),
]
SETTINGS = [
    Setting(loss, penalty, cost)
    for loss, penalty in LOSS_PENALTY_PAIRS
    for cost in (0.01, 1.0, 2000.0)
]

# ``on`` and ``off`` are collinear with the intercept, like the one-hot columns in a stacked ensemble.
FEATURES = ["x", "y", "on", "off"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Build data with many duplicate rows, in which class c is linearly separable from the others."""
    rng = np.random.default_rng(0)
    label = rng.integers(0, 3, 150)
    points = (
        np.array([[0, 0], [1, 0.5], [-4, 6]])[label] + rng.normal(0, 0.7, (150, 2))
    ).round()
    is_on = rng.random(150) < 0.3 + 0.2 * label
    columns = {
        "x": points[:, 0],
        "y": points[:, 1],
        "on": is_on * 1.0,
        "off": ~is_on * 1.0,
    }
    return pd.DataFrame(
        {**columns, "label": np.array(CLASSES)[label], "fold": np.arange(150) % 2 + 1}
    )


@pytest.fixture(scope="module")
def grid(spark, rows) -> LinearGrid:
    return LinearGrid.fit(
        spark.createDataFrame(rows), FEATURES, "label", SETTINGS, folds=2
    )


def _make_objective(setting: Setting, rows: pd.DataFrame):
    """Return a function that maps flattened weights to the objective value and a subgradient."""
    x = np.column_stack([rows[FEATURES], np.ones(len(rows))])
    one_hot = rows.label.to_numpy()[:, None] == CLASSES
    sign = 2.0 * one_hot - 1

    def evaluate(w: np.ndarray) -> tuple[float, np.ndarray]:
        scores = x @ w.reshape(len(CLASSES), -1).T
        slack = np.maximum(1 - sign * scores, 0)
        if setting.loss == "crammer_singer":
            violations = scores - scores[one_hot][:, None] + ~one_hot
            loss = violations.max(axis=1)
            loss_grad = np.eye(len(CLASSES))[violations.argmax(axis=1)] - one_hot
        elif setting.loss == "logistic":
            loss = np.logaddexp(0, -sign * scores)
            loss_grad = -sign * np.exp(-np.logaddexp(0, sign * scores))
        elif setting.loss == "hinge":
            loss, loss_grad = slack, -sign * (slack > 0)
        else:
            loss, loss_grad = slack**2, -2 * sign * slack
        penalty, penalty_grad = (
            (np.abs(w).sum(), np.sign(w)) if setting.penalty == "l1" else (w @ w / 2, w)
        )
        return (
            penalty + setting.cost * loss.sum(),
            penalty_grad + setting.cost * (loss_grad.T @ x).ravel(),
        )

    return evaluate


def _find_minimum(evaluate, n_dims: int) -> float:
    centre = np.zeros(n_dims)
    axes = 50.0 * np.eye(n_dims)
    best_value = np.inf
    for _ in range(9000):
        value, subgradient = evaluate(centre)
        best_value = min(best_value, value)
        direction = axes.T @ subgradient
        if np.linalg.norm(direction) < 1e-6 * best_value:
            break
        direction /= np.linalg.norm(direction)
        centre = centre - axes @ direction / (n_dims + 1)
        contraction = 1 - np.sqrt((n_dims - 1) / (n_dims + 1))
        axes = (
            n_dims
            / np.sqrt(n_dims**2 - 1)
            * (axes - contraction * np.outer(axes @ direction, direction))
        )
    return best_value


@pytest.mark.parametrize("setting", SETTINGS, ids=str)
def test_weights_minimise_objective_on_training_folds(grid, rows, setting):
    evaluate = _make_objective(setting, rows[rows.fold != 1])
    weights = grid.weights[setting, 1].ravel()
    tolerance = 0.002 if setting.loss in ("hinge", "crammer_singer") else 1e-5
    assert sum(grid.objectives[setting, 1]) == pytest.approx(evaluate(weights)[0])
    assert evaluate(weights)[0] == pytest.approx(
        _find_minimum(evaluate, len(weights)), rel=tolerance
    )


def test_scores_match_mean_out_of_fold_accuracy(spark, grid, rows):
    setting = Setting("logistic", "l2", 1.0)
    scored = fetch(
        spark.createDataFrame(rows).withColumn(
            "prediction", grid.predict(setting, col("fold"))
        )
    )
    fold_accuracy = (scored.prediction == scored.label).groupby(scored.fold).mean()
    assert float(grid.scores[setting]) == pytest.approx(fold_accuracy.mean())


def test_strong_l1_penalty_zeroes_weights_and_ties_resolve_to_first_class(spark, rows):
    setting = Setting("logistic", "l1", 1e-4)
    df = spark.createDataFrame(rows)
    grid = LinearGrid.fit(df, FEATURES, "label", [setting])
    assert not grid.weights[setting, 0].any()
    assert df.select(grid.predict(setting)).distinct().collect() == [("a",)]


def test_unsupported_setting_raises():
    with pytest.raises(ValueError, match="Unsupported"):
        Setting("perceptron", "l2", 1.0)
