"""Prediction and persistence for a fitted linear classifier."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, col

from fitloom.functions.vectors import array_literal, argmax_label
from fitloom.workspace import create_small_dataframe


def predict_class(
    weights: Column, feature_cols: Sequence[str], classes: Sequence[str]
) -> Column:
    """Return the top-scoring class (the first on ties). ``weights`` holds one array per class, intercept last."""

    def score(coefs: Column) -> Column:
        return (
            sum(coefs[index] * col(name) for index, name in enumerate(feature_cols))
            + coefs[len(feature_cols)]
        )

    return argmax_label(
        array(*(score(weights[index]) for index in range(len(classes)))), classes
    )


@dataclass(frozen=True)
class LinearModel:
    """Per-class weights, sorted by class name, and the loss, penalty and cost used to fit them."""

    features: tuple[str, ...]
    weights: dict[str, list[float]]
    setting: dict

    def predict(self) -> Column:
        return predict_class(
            array_literal(self.weights.values(), "array<array<double>>"),
            self.features,
            list(self.weights),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one Parquet row per class, storing the features and setting as ``weights`` column metadata."""
        df = create_small_dataframe(
            spark, self.weights.items(), "label string, weights array<double>"
        )
        df.withMetadata(
            "weights", {"model": json.dumps([self.features, self.setting])}
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        df = spark.read.parquet(path)
        features, setting = json.loads(df.schema["weights"].metadata["model"])
        return cls(tuple(features), dict(sorted(df.collect())), setting)
