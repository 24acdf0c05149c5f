"""Data quality checks on the location columns before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fitloom.operators.levels import melt
from fitloom.operators.metrics import with_share
from fitloom.plans.incomes.rows import (
    LOCATION_COLUMNS,
    load_modelling_rows,
    load_incomes,
)
from fitloom.sources.tables import IS_TEST, IS_TRAIN, Source


def level_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the proportion of test rows whose country, region or city is absent from the training set."""
    location_counts = (
        melt(load_modelling_rows(spark, source), LOCATION_COLUMNS, ["split"])
        .groupBy("feature", "level")
        .agg(
            count_if(expr(IS_TRAIN)).alias("train_rows"),
            count_if(expr(IS_TEST)).alias("test_rows"),
        )
    )

    def build_coverage_struct(location: str):
        train_rows, test_rows = (
            when(col("feature") == location, col(name))
            for name in ("train_rows", "test_rows")
        )
        unseen_rows = coalesce(F.sum(when(train_rows == 0, test_rows)), lit(0))
        return struct(
            lit(location).alias("level"),
            count_if(train_rows > 0).alias("train_ids"),
            count_if(test_rows > 0).alias("test_ids"),
            count_if(train_rows == 0).alias("unseen_ids"),
            unseen_rows.alias("unseen_rows"),
            try_divide(unseen_rows, F.sum(test_rows)).alias("unseen_share"),
        )

    return location_counts.agg(
        array(*map(build_coverage_struct, LOCATION_COLUMNS)).alias("places")
    ).select(inline("places"))


def hierarchy_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List cities that map to multiple regions and regions that map to multiple countries."""
    child_parent_structs = [
        struct(
            lit(child).alias("level"),
            col(child).alias("child_id"),
            col(parent).alias("parent_id"),
        )
        for parent, child in zip(LOCATION_COLUMNS, LOCATION_COLUMNS[1:])
    ]
    pair_counts = (
        load_incomes(spark, source)
        .select(inline(array(*child_parent_structs)))
        .dropna()
        .groupBy("level", "child_id", "parent_id")
        .agg(count("*").alias("samples"))
    )
    return with_share(pair_counts, "samples", ["level", "child_id"]).filter("share < 1")


JOBS = (level_coverage, hierarchy_conflicts)
