"""Data profiling for the flower training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, inline

from fitloom.functions.codes import level_or_null
from fitloom.operators.metrics import with_share
from fitloom.sources.tables import FLOWERS, IS_TRAIN, Source

SPECIES = ("setosa", "versicolor", "virginica")
MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")

# The (x, y) axes of the scatter plots.
PLOTTED_PAIRS = (
    ("sepal_length", "sepal_width"),
    ("sepal_length", "petal_length"),
    ("sepal_length", "petal_width"),
    ("sepal_width", "petal_width"),
    ("petal_length", "petal_width"),
)


def load_training_flowers(spark: SparkSession, source: Source) -> DataFrame:
    """Load all training flowers, setting ``species`` to null unless it exactly matches a value in ``SPECIES``."""
    return (
        FLOWERS.read(spark, source)
        .filter(IS_TRAIN)
        .withColumn("species", level_or_null(col("species"), SPECIES))
    )


def class_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and proportion of training rows for each species."""
    return with_share(
        load_training_flowers(spark, source)
        .groupBy("species")
        .agg(count("*").alias("samples")),
        "samples",
    )


def pair_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count training rows by species and distinct (x, y) point for each of the five scatter plots."""
    point_structs = [
        expr(
            f"struct('{x}' as x_feature, '{y}' as y_feature, species, {x} as x_value, {y} as y_value)"
        )
        for x, y in PLOTTED_PAIRS
    ]
    points = (
        load_training_flowers(spark, source)
        .select(inline(array(*point_structs)))
        .dropna(subset=["x_value", "y_value"])
    )
    return points.groupBy(*points.columns).agg(count("*").alias("samples"))


JOBS = (class_distribution, pair_counts)
