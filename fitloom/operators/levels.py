"""Count and index the levels of categorical features, and group rare ones. Null is treated as a level."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, element_at, when

from fitloom.functions.codes import MISSING_LEVEL, ordinal_code
from fitloom.functions.vectors import array_literal
from fitloom.operators.lookup import Lookup
from fitloom.operators.ordering import with_position
from fitloom.workspace import collect_at_most

# The category assigned to rare and unseen levels.
OTHER_LEVEL = "Other_Val"

# Cardinality limit for levels that become columns, array elements or classes.
MAX_COLLECTED_LEVELS_SETTING = "spark.fitloom.listedLevels"
DEFAULT_MAX_COLLECTED_LEVELS = 10_000


def melt(
    df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str] = (),
    value_col: str = "level",
) -> DataFrame:
    """Unpivot to one row per input row and feature, so that one aggregation covers all features of the same type."""
    return df.unpivot(list(id_cols), list(features), "feature", value_col)


def sorted_levels(df: DataFrame, column: str) -> list:
    """Return the distinct non-null values of a low-cardinality column, in code point order."""
    return sorted(
        row[0] for row in collect_levels(df.select(column).dropna().distinct(), column)
    )


def collect_levels(levels: DataFrame, column: str) -> list[Row]:
    """Collect a table with one row per level of a column, raising if it exceeds the session's limit."""
    limit = int(
        levels.sparkSession.conf.get(
            MAX_COLLECTED_LEVELS_SETTING, str(DEFAULT_MAX_COLLECTED_LEVELS)
        )
    )
    return collect_at_most(
        levels,
        limit,
        f"values of {column}; {MAX_COLLECTED_LEVELS_SETTING} raises the limit",
    )


def feature_lookup(levels: Lookup, feature: str, *value_cols: Column | str) -> Lookup:
    """Filter a (feature, level, ...) lookup to one feature, keyed by a column named after that feature."""
    key = col("level").alias(feature)
    return levels.part(
        lambda table: table.filter(col("feature") == feature).select(key, *value_cols)
    )


@dataclass(frozen=True)
class LevelDictionary:
    """Indexed levels of several features, corresponding to the columns of a one-hot matrix.

    The dictionary stays a DataFrame, so it scales with the data. In addition to ``feature``, ``level`` and
    ``samples`` it has ``level_index``, which is 1-based within a feature with null first, and
    ``column_index``, which is consecutive across the features in the order given.
    """

    levels: Lookup
    sizes: dict[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], *statistics: Column
    ) -> "LevelDictionary":
        """Learn the levels in ``df`` and compute any additional aggregates per level."""
        other_cols = [column for column in df.columns if column not in features]
        by_level = melt(df, features, other_cols).groupBy("feature", "level")
        feature_index = ordinal_code(col("feature"), features)
        counts_df = by_level.agg(count("*").alias("samples"), *statistics)
        return cls._of_columns(
            with_position(counts_df, [feature_index, "level"], "column_index"), features
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str]
    ) -> "LevelDictionary":
        return cls._of_columns(spark.read.parquet(path), features)

    @classmethod
    def _of_columns(
        cls, levels_df: DataFrame, features: Sequence[str]
    ) -> "LevelDictionary":
        levels, sizes = Lookup.measured(
            levels_df, *(count_if(col("feature") == name) for name in features)
        )
        offsets = array_literal(accumulate(sizes, initial=0), "array<bigint>")
        level_index = col("column_index") - element_at(
            offsets, ordinal_code(col("feature"), features)
        )
        indexed_levels = replace(
            levels, table=levels.table.withColumn("level_index", level_index)
        )
        return cls(indexed_levels, dict(zip(features, sizes)))

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @property
    def table(self) -> DataFrame:
        return self.levels.table

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    def encode(self, df: DataFrame, index_col: str = "level_index") -> DataFrame:
        """Replace each feature with its ``level_index`` or ``column_index``. Unseen levels become null."""
        for feature in self.sizes:
            index_lookup = feature_lookup(
                self.levels, feature, col(index_col).alias("_number")
            )
            df = (
                index_lookup.attach(df, [feature])
                .withColumn(feature, col("_number"))
                .drop("_number")
            )
        return df

    def decode(self, df: DataFrame, *statistics: str) -> DataFrame:
        """Add ``level`` and the requested statistics by joining on ``feature`` and ``level_index``."""
        keys = ["feature", "level_index"]
        return self.levels.part(
            lambda table: table.select(*keys, "level", *statistics)
        ).attach(df, keys)


@dataclass(frozen=True)
class RareLevelBasket:
    """A mapping that keeps frequent levels of a string feature and groups rare and unseen ones into one category.

    If null occurs in the training data, it gets its own category regardless of frequency.
    """

    feature: str
    categories: Lookup

    @classmethod
    def fit(
        cls, train_df: DataFrame, feature: str, min_samples: int
    ) -> "RareLevelBasket":
        counts_df = train_df.groupBy(feature).agg(count("*").alias("train_samples"))
        category = (
            when(col(feature).isNull(), MISSING_LEVEL)
            .when(col("train_samples") < min_samples, OTHER_LEVEL)
            .otherwise(col(feature))
        )
        return cls(feature, Lookup.of(counts_df.withColumn("category", category)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RareLevelBasket":
        table = spark.read.parquet(path)
        return cls(table.columns[0], Lookup.of(table))

    def save(self, path: str) -> None:
        self.categories.table.write.parquet(path)

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the category as ``output_col``, plus ``train_samples``, which is 0 for unseen levels."""
        category_lookup = self.categories.part(
            lambda table: table.withColumnRenamed("category", output_col)
        )
        return category_lookup.attach(df, [self.feature]).fillna(
            {output_col: OTHER_LEVEL, "train_samples": 0}
        )
