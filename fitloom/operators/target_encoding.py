"""Target encoding: represent each level by the count and mean target of its training rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from fitloom.operators.folds import NO_FOLD
from fitloom.operators.levels import feature_lookup, melt
from fitloom.operators.lookup import Lookup


@dataclass(frozen=True)
class TargetEncoder:
    """Per-level counts and target means, computed independently for each feature.

    Each level's row holds two arrays: element 0 covers all training rows, and element f excludes
    fold f. One scan and one join per feature therefore cover every fold and the test rows.
    """

    features: tuple[str, ...]
    levels: Lookup

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], target: str, folds: int = 0
    ) -> "TargetEncoder":
        """Fit on rows with a non-null target. Requires a ``fold`` column if ``folds`` is nonzero."""
        fold = col("fold") if folds else lit(1)
        labelled_df = train_df.filter(col(target).isNotNull()).withColumn("fold", fold)
        fold_stats_df = (
            melt(labelled_df, features, ["fold", target])
            .groupBy("feature", "level", "fold")
            .agg(F.count("*").alias("rows"), F.sum(target).alias("total"))
        )

        # Sum the other folds rather than subtracting one fold from the total, so that not even
        # rounding error from a row's own fold leaks into its features.
        def sum_out_of_fold(held_out: int, column: str) -> Column:
            return F.sum(when(col("fold") != held_out, col(column)))

        counts = [sum_out_of_fold(held_out, "rows") for held_out in range(folds + 1)]
        means = [
            sum_out_of_fold(held_out, "total") / count
            for held_out, count in enumerate(counts)
        ]
        levels_df = fold_stats_df.groupBy("feature", "level").agg(
            array(*counts).alias("counts"), array(*means).alias("means")
        )
        return cls(tuple(features), Lookup.of(levels_df))

    def save(self, path: str) -> None:
        """Write each feature's ``lookup_table``, which is all that is needed to encode new rows."""
        for feature in self.features:
            self.lookup_table(feature).write.parquet(f"{path}/{feature}_means")

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str]
    ) -> "TargetEncoder":
        def read_levels(feature: str) -> DataFrame:
            table = spark.read.parquet(f"{path}/{feature}_means").toDF(
                "level", "rows", "mean"
            )
            arrays = array("rows").alias("counts"), array("mean").alias("means")
            return table.select(lit(feature).alias("feature"), "level", *arrays)

        return cls(
            tuple(features),
            Lookup.of(reduce(DataFrame.unionByName, map(read_levels, features))),
        )

    def lookup_table(self, feature: str) -> DataFrame:
        """Return one feature's levels with their count and target mean over all training rows."""
        return self.levels.table.filter(col("feature") == feature).select(
            col("level").alias(feature), *_fold_statistic_columns(feature, lit(NO_FOLD))
        )

    def encode(self, df: DataFrame, out_of_fold: bool = False) -> DataFrame:
        """Add ``<feature>_count`` and ``<feature>_avg``. Both are null if no training rows contribute.

        With ``out_of_fold``, training rows from each row's own ``fold`` are excluded.
        """
        fold = col("fold") if out_of_fold else lit(NO_FOLD)
        for feature in self.features:
            joined_df = feature_lookup(self.levels, feature, "counts", "means").attach(
                df, [feature]
            )
            df = joined_df.select(*df.columns, *_fold_statistic_columns(feature, fold))
        return df


def _fold_statistic_columns(feature: str, fold: Column) -> list[Column]:
    return [
        col("counts")[fold].alias(f"{feature}_count"),
        col("means")[fold].alias(f"{feature}_avg"),
    ]
