"""Linear SVM and logistic regression models that classify dart throws by competitor."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.models.linear import LinearGrid, LinearModel, Setting
from fitloom.operators.folds import FOLD_COUNT, NO_FOLD
from fitloom.operators.metrics import best_score_index
from fitloom.plans.darts.throws import (
    FEATURES,
    load_round_robin_folds,
    load_training_throws,
)
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import Source
from fitloom.workspace import create_small_dataframe

# Map each LIBLINEAR solver type to its (loss, penalty). Solver types that optimise the same
# objective are fitted only once.
SVM_TYPES = {
    1: ("squared_hinge", "l2"),
    2: ("squared_hinge", "l2"),
    3: ("hinge", "l2"),
    4: ("crammer_singer", "l2"),
    5: ("squared_hinge", "l1"),
}
LOGISTIC_TYPES = {0: ("logistic", "l2"), 6: ("logistic", "l1"), 7: ("logistic", "l2")}

# Cost (C) values for the grid search.
SVM_COSTS = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0, 2000.0)
LOGISTIC_COSTS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)

WEIGHT_SCHEMA = "w_x double, w_y double, w_dist double, w_bias double, objective double"


@dataclass(frozen=True)
class TunedLinear:
    """Results of a cross-validated grid search over solver types and costs.

    ``searched`` holds the (solver type, setting) pairs in search order.
    """

    searched: list[tuple[int, Setting]]
    models: LinearGrid

    @classmethod
    def fit(
        cls,
        training: DataFrame,
        features: Sequence[str],
        solver_types: Mapping[int, tuple[str, str]],
        costs: Sequence[float],
    ) -> "TunedLinear":
        param_grid = [
            (solver_type, Setting(*loss_penalty, cost))
            for solver_type, loss_penalty in solver_types.items()
            for cost in costs
        ]
        settings = [setting for _, setting in param_grid]
        return cls(
            param_grid,
            LinearGrid.fit(training, features, "competitor", settings, FOLD_COUNT),
        )

    @property
    def _best(self) -> int:
        return best_score_index(
            [self.models.scores[setting] for _, setting in self.searched]
        )

    @property
    def model(self) -> LinearModel:
        return self.models.model(self.searched[self._best][1])

    def grid(self, spark: SparkSession, type_column: str) -> DataFrame:
        rows = [
            (
                index + 1,
                solver_type,
                setting.cost,
                float(self.models.scores[setting]),
                index == self._best,
            )
            for index, (solver_type, setting) in enumerate(self.searched)
        ]
        return create_small_dataframe(
            spark,
            rows,
            f"setting int, {type_column} int, cost double, score double, is_best boolean",
        )

    def predict(self) -> Column:
        """Return the prediction column for the best setting.

        Training rows get out-of-fold predictions; test rows use the model fitted on the full training set.
        """
        return self.models.predict(self.searched[self._best][1], col("fold"))


def svm_grid(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cross-validate 35 SVM hyperparameter settings and flag the best one.

    Writes ``grid`` and the best setting's ``out_of_fold_predictions``.
    """
    training = load_round_robin_folds(spark, source)
    svm = TunedLinear.fit(training, FEATURES, SVM_TYPES, SVM_COSTS)
    predictions = training.select(
        "throw_id", "fold", "competitor", svm.predict().alias("prediction")
    )
    return Outputs(spark, output).write_all(
        grid=svm.grid(spark, "svm_type"), out_of_fold_predictions=predictions
    )[0]


def svm_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the four multiclass SVM variants at cost 1 and return their weights."""
    settings = {
        loss if loss == "crammer_singer" else f"{penalty}_{loss}": Setting(
            loss, penalty, 1.0
        )
        for loss, penalty in SVM_TYPES.values()
    }
    models = LinearGrid.fit(
        load_training_throws(spark, source),
        FEATURES,
        "competitor",
        list(settings.values()),
    )
    rows = [
        (name, competitor, *weights, sum(models.objectives[setting, NO_FOLD]))
        for name, setting in settings.items()
        for competitor, weights in zip(
            models.classes, models.weights[setting, NO_FOLD].tolist()
        )
    ]
    return create_small_dataframe(
        spark, rows, f"model string, competitor string, {WEIGHT_SCHEMA}"
    )


def logistic_weights(spark: SparkSession, source: Source) -> DataFrame:
    """Fit one-vs-rest logistic regression with L2 and L1 penalties at six cost values and return the weights."""
    settings = [
        Setting("logistic", penalty, cost)
        for penalty in ("l2", "l1")
        for cost in LOGISTIC_COSTS
    ]
    models = LinearGrid.fit(
        load_training_throws(spark, source), FEATURES, "competitor", settings
    )
    rows = [
        (setting_id, competitor, setting.penalty, setting.cost, *weights, objective)
        for setting_id, setting in enumerate(settings, 1)
        for competitor, weights, objective in zip(
            models.classes,
            models.weights[setting, NO_FOLD].tolist(),
            models.objectives[setting, NO_FOLD],
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"setting int, competitor string, penalty string, cost double, {WEIGHT_SCHEMA}",
    )


JOBS = (svm_weights, svm_grid, logistic_weights)
