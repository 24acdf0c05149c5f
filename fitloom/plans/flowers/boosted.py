"""Multiclass gradient-boosted trees trained on the four flower measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.codes import ordinal_code
from fitloom.functions.vectors import argmax_label
from fitloom.models.boosting import (
    BoostedModel,
    BoostingParams,
    Features,
    Softmax,
    TrainingMatrix,
    fit_boosted,
)
from fitloom.operators.metrics import confusion_matrix
from fitloom.plans.flowers.profile import (
    MEASUREMENTS,
    SPECIES,
    class_distribution,
    load_training_flowers,
)
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import FLOWERS, IS_TEST, Source

PARAMS = BoostingParams(rounds=10, max_depth=2, learning_rate=1.0)


def _fit(spark: SparkSession, source: Source) -> BoostedModel:
    training = load_training_flowers(spark, source).withColumn(
        "species", ordinal_code(col("species"), SPECIES)
    )
    with TrainingMatrix(
        training,
        "flower_id",
        "species",
        Features(numeric=MEASUREMENTS),
        Softmax(len(SPECIES)),
    ) as matrix:
        return fit_boosted(matrix, PARAMS)


def _score_test_flowers(
    spark: SparkSession, source: Source, model: BoostedModel
) -> DataFrame:
    test = FLOWERS.read(spark, source).filter(IS_TEST).drop("split")
    probabilities = col("probabilities")
    return test.withColumn("probabilities", model.predict()).select(
        *test.columns,
        *(
            probabilities[index].alias(f"prob_{species}")
            for index, species in enumerate(SPECIES)
        ),
        argmax_label(probabilities, SPECIES).alias("prediction"),
    )


def predict_species(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Predict each test flower's species, with class probabilities.

    Writes ``class_distribution``, ``importance`` and ``predictions`` (including the measurement columns).
    """
    outputs = Outputs(spark, output)
    model = _fit(spark, source)
    outputs.report(
        class_distribution=class_distribution(spark, source),
        importance=model.importance(spark).drop("level_index"),
    )
    return outputs.write("predictions", _score_test_flowers(spark, source, model)).drop(
        *MEASUREMENTS
    )


def measurement_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feature importance of each measurement by gain, cover and frequency."""
    return _fit(spark, source).importance(spark).drop("level_index")


def species_confusion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted species on the test set."""
    predictions = _score_test_flowers(spark, source, _fit(spark, source))
    return confusion_matrix(
        predictions.filter(col("species").isin(*SPECIES)),
        "species",
        "prediction",
        "flowers",
    )


JOBS = (predict_species, measurement_importance, species_confusion)
