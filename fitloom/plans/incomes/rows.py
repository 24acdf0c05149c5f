"""Data loading and column helpers shared by the income jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, initcap, lit, when

from fitloom.operators.folds import NO_FOLD, modulo_fold
from fitloom.sources.tables import INCOMES, IS_TEST, IS_TRAIN, Source

# Location hierarchy, ordered from coarsest to finest.
LOCATION_COLUMNS = ("country", "region", "city")
IS_TRAINING = f"{IS_TRAIN} and income is not null"
SEED = 2016


def rename_location_columns(incomes: DataFrame) -> DataFrame:
    """Strip the ``_id`` suffix from the location columns to match the names used in reports and derived features."""
    return incomes.withColumnsRenamed(
        {f"{location}_id": location for location in LOCATION_COLUMNS}
    )


def load_incomes(spark: SparkSession, source: Source) -> DataFrame:
    return rename_location_columns(INCOMES.read(spark, source))


def load_modelling_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Load training rows with non-null income and all test rows, adding ``fold`` (``NO_FOLD`` for test rows)."""
    fold = when(expr(IS_TRAIN), modulo_fold(col("person_id"))).otherwise(NO_FOLD)
    return (
        load_incomes(spark, source)
        .filter(f"{IS_TRAINING} or {IS_TEST}")
        .withColumn("fold", fold)
    )


def indicator_name(location: Column, location_id: Column) -> Column:
    """Build a one-hot column name, such as ``City17``, or ``CityNA`` for a null id."""
    return concat(initcap(location), coalesce(location_id.cast("string"), lit("NA")))
