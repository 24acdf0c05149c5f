"""Baselines for evaluating income models, using each location's mean income as the prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from fitloom.operators.metrics import rmse, squared_error
from fitloom.operators.ordering import with_position
from fitloom.operators.target_encoding import TargetEncoder
from fitloom.plans.incomes.rows import LOCATION_COLUMNS, load_incomes
from fitloom.sources.tables import IS_TEST, IS_TRAIN, Source

BASELINE_LEVELS = ("overall", *LOCATION_COLUMNS)
ERROR_PERCENTILES = (25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 10_000


def with_location_averages(df: DataFrame) -> DataFrame:
    """Add ``<level>_avg`` columns of mean training income, falling back to the nearest parent level with a mean."""
    encoder = TargetEncoder.fit(df.filter(IS_TRAIN), LOCATION_COLUMNS, "income")
    country_stats = encoder.lookup_table("country")
    overall_avg = country_stats.agg(
        F.sum(col("country_avg") * col("country_count")) / F.sum("country_count")
    )
    df = encoder.encode(df).withColumn(
        "overall_avg", lit(overall_avg.collect()[0][0]).cast("double")
    )
    for parent, location in zip(BASELINE_LEVELS, LOCATION_COLUMNS):
        df = df.withColumn(
            f"{location}_avg", coalesce(f"{location}_avg", f"{parent}_avg")
        )
    return df


def _compute_test_errors(spark: SparkSession, source: Source) -> DataFrame:
    test = with_location_averages(load_incomes(spark, source)).filter(IS_TEST)
    return test.withColumn(
        "squared_error", squared_error(col("city_avg"), col("income"))
    )


def with_error_rank(errors: DataFrame) -> DataFrame:
    """Sort by ``squared_error`` ascending, nulls last, and add the row number as ``error_rank``."""
    return with_position(
        errors, [asc_nulls_last("squared_error"), "person_id"], "error_rank"
    )


def level_mean_rmse(spark: SparkSession, source: Source) -> DataFrame:
    """Report the train and test RMSE of the overall, country, region and city averages."""
    rmse_exprs = [
        rmse(col(f"{level}_avg"), col("income")).alias(level)
        for level in BASELINE_LEVELS
    ]
    return (
        with_location_averages(load_incomes(spark, source).filter("income is not null"))
        .groupBy("split")
        .agg(count("*").alias("samples"), *rmse_exprs)
        .unpivot(["split", "samples"], list(BASELINE_LEVELS), "predictor", "rmse")
        .select("predictor", "split", "samples", "rmse")
    )


def error_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all test rows by the squared error of the location-average baseline."""
    errors = _compute_test_errors(spark, source).select(
        "person_id",
        col("city").alias("city_id"),
        col("income").alias("income_truth"),
        col("city_avg").alias("prediction"),
        "squared_error",
    )
    return with_error_rank(errors).select(
        "person_id", "error_rank", *errors.columns[1:]
    )


def error_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of the location-average baseline's squared test errors per country."""
    quantiles = percentile_approx(
        "squared_error", [p / 100 for p in ERROR_PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        _compute_test_errors(spark, source)
        .filter("squared_error is not null")
        .groupBy(col("country").alias("country_id"))
        .agg(
            count("*").alias("samples"),
            map_from_arrays(lit(list(ERROR_PERCENTILES)), quantiles).alias("q"),
        )
        .select("country_id", "samples", explode("q").alias("percent", "squared_error"))
        .select("country_id", "percent", "samples", "squared_error")
    )


JOBS = (level_mean_rmse, error_ranking, error_quantiles)
