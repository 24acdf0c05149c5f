"""Data loading and cross-validation fold assignment for the dart jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.functions.vectors import euclidean_norm
from fitloom.operators.folds import NO_FOLD, with_round_robin_folds, with_shuffled_folds
from fitloom.sources.tables import DART_THROWS, IS_TEST, IS_TRAIN, Source

COORDINATES = ("x_coord", "y_coord")
FEATURES = (*COORDINATES, "dist_from_center")
SEED = 2016


def _load_throws(spark: SparkSession, source: Source, condition: str) -> DataFrame:
    throws = DART_THROWS.read(spark, source).filter(
        f"{condition} and x_coord is not null and y_coord is not null"
    )
    return throws.drop("split").withColumn(
        "dist_from_center", euclidean_norm(*map(col, COORDINATES))
    )


def load_training_throws(spark: SparkSession, source: Source) -> DataFrame:
    """Load training throws with non-null coordinates and competitor."""
    return _load_throws(spark, source, f"{IS_TRAIN} and competitor is not null")


def load_test_throws(spark: SparkSession, source: Source) -> DataFrame:
    """Load test throws with non-null coordinates."""
    return _load_throws(spark, source, IS_TEST).withColumn("fold", lit(NO_FOLD))


def load_round_robin_folds(spark: SparkSession, source: Source) -> DataFrame:
    """Load training throws and assign folds round-robin per competitor, ordered by ``throw_id``."""
    return with_round_robin_folds(
        load_training_throws(spark, source), "throw_id", ["competitor"]
    )


def load_stratified_folds(spark: SparkSession, source: Source) -> DataFrame:
    """Load training throws and assign random folds, stratified by competitor."""
    return with_shuffled_folds(
        load_training_throws(spark, source), "throw_id", SEED, ["competitor"]
    )


def stratified_folds(spark: SparkSession, source: Source) -> DataFrame:
    """Randomly assign the training throws to five folds, stratified by competitor."""
    return load_stratified_folds(spark, source).select("throw_id", "competitor", "fold")


JOBS = (stratified_folds,)
