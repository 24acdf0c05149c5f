"""Fold assignment, and target and one-hot encoding of the location columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit, when

from fitloom.operators.folds import FOLD_COUNT, with_shuffled_folds
from fitloom.operators.levels import LevelDictionary
from fitloom.operators.ordering import with_position_in_group
from fitloom.operators.target_encoding import TargetEncoder
from fitloom.plans.incomes.rows import (
    IS_TRAINING,
    LOCATION_COLUMNS,
    SEED,
    indicator_name,
    load_modelling_rows,
    load_incomes,
)
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import INCOMES, IS_TEST, IS_TRAIN, Source
from fitloom.workspace import run_concurrently

TARGET_FEATURES = tuple(
    f"{location}_{statistic}"
    for location in LOCATION_COLUMNS
    for statistic in ("count", "avg")
)


def with_target_encoding(df: DataFrame) -> DataFrame:
    """Add ``TARGET_FEATURES``, computed out-of-fold for training rows and from the full training set for test rows."""
    encoder = TargetEncoder.fit(
        df.filter(IS_TRAIN), LOCATION_COLUMNS, "income", FOLD_COUNT
    )
    return encoder.encode(df, out_of_fold=True)


def random_folds(spark: SparkSession, source: Source) -> DataFrame:
    """Randomly split the training rows into five folds of equal size."""
    training = (
        INCOMES.read(spark, source).filter(IS_TRAINING).select("person_id", "city_id")
    )
    return with_shuffled_folds(training, "person_id", SEED)


def out_of_fold_encoding(spark: SparkSession, source: Source) -> DataFrame:
    """Target-encode training rows with the out-of-fold count and mean income of each location."""
    training = load_modelling_rows(spark, source).filter(IS_TRAIN)
    return with_target_encoding(training).select(
        "person_id", "fold", "income", *TARGET_FEATURES
    )


def holdout_encoding(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Target-encode test rows with the count and mean income of each location in the training set.

    Writes ``encoded`` and the lookup tables ``country_means``, ``region_means`` and ``city_means``.
    """
    incomes = load_incomes(spark, source)
    encoder = TargetEncoder.fit(incomes.filter(IS_TRAIN), LOCATION_COLUMNS, "income")
    encoded = encoder.encode(incomes.filter(IS_TEST)).selectExpr(
        "person_id", "income as income_truth", *TARGET_FEATURES
    )
    lookup_tables = {
        f"{location}_means": encoder.lookup_table(location)
        for location in LOCATION_COLUMNS
    }
    return Outputs(spark, output).write_all(encoded=encoded, **lookup_tables)[0]


def level_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the level index, row count and mean training income of each location across both splits."""
    avg_income = avg(when(expr(IS_TRAIN), col("income"))).alias("avg_income")
    return LevelDictionary.fit(
        load_incomes(spark, source), LOCATION_COLUMNS, avg_income
    ).table.select(
        col("feature").alias("level"),
        "level_index",
        col("level").alias("level_id"),
        "samples",
        "avg_income",
    )


def one_hot_matrix(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """One-hot encode both splits as sparse matrices with shared column indices.

    Writes ``matrix`` and ``column_names``.
    """
    df = load_incomes(spark, source).drop("income")
    dictionary, indexed_df = run_concurrently(
        spark,
        lambda: LevelDictionary.fit(df, LOCATION_COLUMNS),
        lambda: with_position_in_group(df, ["split"], ["person_id"], "row_index"),
    )
    matrix = dictionary.encode(indexed_df, "column_index").select(
        "person_id",
        "split",
        "row_index",
        *(col(location).alias(f"{location}_column") for location in LOCATION_COLUMNS),
        lit(dictionary.width).cast("bigint").alias("width"),
    )
    column_name = indicator_name(col("feature"), col("level")).alias("column_name")
    column_names = dictionary.table.select("column_index", column_name)
    return Outputs(spark, output).write_all(matrix=matrix, column_names=column_names)[0]


JOBS = (
    random_folds,
    out_of_fold_encoding,
    holdout_encoding,
    level_statistics,
    one_hot_matrix,
)
