"""Stacked ensemble with tuned KNN and SVM base models and a logistic regression meta-learner."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fitloom.models.linear import LinearModel
from fitloom.operators.metrics import accuracy
from fitloom.plans.darts.knn import KnnModel, TunedKnn
from fitloom.plans.darts.linear import (
    LOGISTIC_COSTS,
    LOGISTIC_TYPES,
    SVM_COSTS,
    SVM_TYPES,
    TunedLinear,
)
from fitloom.plans.darts.throws import (
    FEATURES,
    load_round_robin_folds,
    load_stratified_folds,
    load_test_throws,
)
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import Source
from fitloom.workspace import run_concurrently

BASE_MODELS = ("knn", "svm")
MODELS = (*BASE_MODELS, "ensemble")
PREDICTIONS = tuple(f"pred_{model}" for model in MODELS)


def _meta_features(competitors: Iterable[str]) -> dict[str, Column]:
    return {
        f"meta_{model}_{index}": col(f"pred_{model}").eqNullSafe(competitor).cast("int")
        for index, competitor in enumerate(competitors)
        for model in BASE_MODELS
    }


@dataclass(frozen=True)
class StackModel:
    """The best KNN, SVM and meta-learner models, fitted on the full training set for scoring new throws."""

    knn: KnnModel
    svm: LinearModel
    ensemble: LinearModel

    def save(self, spark: SparkSession, path: str) -> None:
        self.knn.save(f"{path}/knn")
        self.svm.save(spark, f"{path}/svm")
        self.ensemble.save(spark, f"{path}/ensemble")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StackModel":
        linear_models = (
            LinearModel.load(spark, f"{path}/{name}") for name in ("svm", "ensemble")
        )
        return cls(KnnModel.load(spark, f"{path}/knn"), *linear_models)

    def with_predictions(self, throws: DataFrame) -> DataFrame:
        """Add the ``PREDICTIONS`` columns. The input must contain the ``FEATURES`` columns."""
        base_predictions = self.knn.with_prediction(throws, "pred_knn").withColumn(
            "pred_svm", self.svm.predict()
        )
        meta_input = base_predictions.withColumns(_meta_features(self.svm.weights))
        return meta_input.withColumn("pred_ensemble", self.ensemble.predict()).select(
            *throws.columns, *PREDICTIONS
        )


class StackedEnsemble:
    """Tune both base models and the meta-learner on the same folds.

    The base predictions used to train the meta-learner are always out-of-fold.
    """

    def __init__(self, training: DataFrame, test: DataFrame | None = None):
        self.training, self.test = training, test
        self.knn, self.svm = run_concurrently(
            training.sparkSession,
            lambda: TunedKnn.fit(training, test),
            lambda: TunedLinear.fit(training, FEATURES, SVM_TYPES, SVM_COSTS),
        )
        self._meta_features = _meta_features(self.svm.models.classes)
        features = [*FEATURES, *self._meta_features]
        self.ensemble = TunedLinear.fit(
            self._with_base_predictions(training),
            features,
            LOGISTIC_TYPES,
            LOGISTIC_COSTS,
        )

    @property
    def model(self) -> StackModel:
        return StackModel(
            KnnModel(self.training, self.knn.best_k),
            self.svm.model,
            self.ensemble.model,
        )

    def _with_base_predictions(self, throws: DataFrame) -> DataFrame:
        base_predictions = self.knn.with_prediction(throws, "pred_knn").withColumn(
            "pred_svm", self.svm.predict()
        )
        return base_predictions.withColumns(self._meta_features)

    def _with_predictions(self, throws: DataFrame) -> DataFrame:
        return self._with_base_predictions(throws).withColumn(
            "pred_ensemble", self.ensemble.predict()
        )

    def test_predictions(self) -> DataFrame:
        return self._with_predictions(self.test).select(
            *self.test.columns, *PREDICTIONS
        )

    def out_of_fold_predictions(self) -> DataFrame:
        base_exprs = (f"pred_{model} as meta_{model}" for model in BASE_MODELS)
        predictions = self._with_predictions(self.training)
        return predictions.selectExpr(
            "throw_id", "fold", "competitor", *base_exprs, "pred_ensemble"
        )


def _compute_accuracies(predictions: DataFrame) -> DataFrame:
    accuracy_exprs = [
        accuracy(col(f"pred_{model}"), col("competitor")).alias(model)
        for model in MODELS
    ]
    metrics = predictions.agg(count("competitor").alias("samples"), *accuracy_exprs)
    return metrics.unpivot("samples", list(MODELS), "model", "accuracy").select(
        "model", "samples", "accuracy"
    )


def stacked_ensemble(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict the competitor for each test throw with both base models and the stacked ensemble.

    Writes ``predictions``, ``accuracies`` and ``out_of_fold_predictions``, plus ``knn_grid``, ``svm_grid``
    and ``ensemble_grid`` with the best setting flagged in each.
    """
    outputs = Outputs(spark, output)
    stack = StackedEnsemble(
        load_stratified_folds(spark, source), load_test_throws(spark, source)
    )
    predictions, *_ = outputs.write_all(
        predictions=stack.test_predictions().select(
            "throw_id", "competitor", "dist_from_center", *PREDICTIONS
        ),
        out_of_fold_predictions=stack.out_of_fold_predictions(),
        knn_grid=stack.knn.grid(spark),
        svm_grid=stack.svm.grid(spark, "svm_type"),
        ensemble_grid=stack.ensemble.grid(spark, "logistic_type"),
    )
    outputs.report(accuracies=_compute_accuracies(predictions))
    return predictions


def meta_learner_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-validate 18 logistic regression settings on the features and both base models' out-of-fold predictions."""
    return StackedEnsemble(load_round_robin_folds(spark, source)).ensemble.grid(
        spark, "logistic_type"
    )


def cv_predictions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return out-of-fold predictions from both base models and the best meta-learner for each training throw.

    Uses the same folds and grid searches as ``meta_learner_grid``. Writes ``out_of_fold_predictions``.
    """
    stack = StackedEnsemble(load_round_robin_folds(spark, source))
    return Outputs(spark, output).write(
        "out_of_fold_predictions", stack.out_of_fold_predictions()
    )


def saved_stack_scoring(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save and reload the tuned ensemble, then score the test throws with the original and reloaded models.

    Writes ``model`` and ``predictions``.
    """
    outputs = Outputs(spark, output)
    stack = StackedEnsemble(
        load_stratified_folds(spark, source), load_test_throws(spark, source)
    )
    stack.model.save(spark, outputs.path("model"))
    original_predictions = stack.test_predictions().selectExpr(
        *stack.test.columns, "pred_ensemble as pred_fitted"
    )
    loaded_model = StackModel.load(spark, outputs.path("model"))
    predictions = loaded_model.with_predictions(original_predictions).withColumn(
        "best_k", lit(loaded_model.knn.k)
    )
    columns = [
        "throw_id",
        "competitor",
        "best_k",
        "pred_knn",
        "pred_svm",
        "pred_fitted",
        "pred_ensemble",
    ]
    return outputs.write("predictions", predictions.select(columns))


JOBS = (stacked_ensemble, meta_learner_grid, cv_predictions, saved_stack_scoring)
