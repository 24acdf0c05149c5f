"""Incrementally update the target-encoding tables from a stream of income records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from fitloom.operators.levels import melt
from fitloom.plans.incomes.rows import (
    IS_TRAINING,
    LOCATION_COLUMNS,
    rename_location_columns,
)
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import INCOMES
from fitloom.streaming.feeds import upsert_to_table, read_feed


def level_means(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the training row count and mean income of each country, region and city into ``level_means``."""
    train_df = rename_location_columns(read_feed(spark, INCOMES, source)).filter(
        IS_TRAINING
    )
    means_df = (
        melt(train_df, LOCATION_COLUMNS, ["income"], "level_id")
        .groupBy(col("feature").alias("level"), "level_id")
        .agg(count("*").alias("samples"), avg("income").alias("avg_income"))
    )
    return upsert_to_table(
        means_df, Outputs(spark, output), "level_means", ["level", "level_id"]
    )


JOBS = (level_means,)
