"""K-nearest-neighbours (KNN) classification of dart throws by competitor."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, get, lit, posexplode

from fitloom.functions.codes import one_hot
from fitloom.models.neighbours import NeighbourSearch, tally
from fitloom.operators.folds import NO_FOLD
from fitloom.operators.levels import sorted_levels
from fitloom.operators.lookup import Lookup, join_lookup
from fitloom.operators.metrics import best_score_index, mean_fold_accuracy
from fitloom.plans.darts.throws import (
    COORDINATES,
    load_round_robin_folds,
    load_test_throws,
    load_training_throws,
)
from fitloom.sources.tables import Source
from fitloom.workspace import create_small_dataframe

MAX_K = 30
QUERY_KEYS = ("point", "fold")

# At this vote margin, replacing some of the 30 neighbours with other nearby points rarely changes the prediction.
SAFE_VOTE_MARGIN = 7


def _as_points(throws: DataFrame) -> DataFrame:
    return throws.withColumns(
        {
            "id": col("throw_id"),
            "point": array(*COORDINATES),
            "label": col("competitor"),
        }
    )


def _build_search(
    training: DataFrame, throws: DataFrame, k: int
) -> tuple[DataFrame, NeighbourSearch]:
    queries = throws.withColumns(
        {"id": col("throw_id"), "point": array(*COORDINATES), "fold": lit(NO_FOLD)}
    )
    return queries, NeighbourSearch(
        queries, _as_points(training).withColumn("fold", lit(NO_FOLD + 1)), k
    )


def _build_test_search(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, NeighbourSearch]:
    return _build_search(
        load_training_throws(spark, source), load_test_throws(spark, source), MAX_K
    )


def _predicted_label(k: int) -> Column:
    return get("neighbours.label", tally(col("neighbours"), k)["winners"][k - 1])


@dataclass(frozen=True)
class KnnModel:
    """A KNN classifier, defined by its training data and the number of neighbours ``k``."""

    training: DataFrame
    k: int

    def save(self, path: str) -> None:
        throws = self.training.select("throw_id", *COORDINATES, "competitor")
        throws.withMetadata("competitor", {"voters": self.k}).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KnnModel":
        throws = spark.read.parquet(path)
        return cls(throws, throws.schema["competitor"].metadata["voters"])

    def with_prediction(self, throws: DataFrame, output_column: str) -> DataFrame:
        queries, search = _build_search(self.training, throws, self.k)
        predictions = search.exact().select(
            *QUERY_KEYS, _predicted_label(self.k).alias(output_column)
        )
        return join_lookup(queries, predictions, QUERY_KEYS).select(
            *throws.columns, output_column
        )


@dataclass(frozen=True)
class TunedKnn:
    """Votes, correct prediction counts and cross-validation scores for each k, from a single neighbour search."""

    ballots: Lookup
    hits: list[int]
    scores: list[Fraction]

    @classmethod
    def fit(cls, training: DataFrame, test: DataFrame | None = None) -> "TunedKnn":
        """Cross-validate k on the training folds, finding neighbours for any ``test`` rows in the same join."""
        queries = training if test is None else training.unionByName(test)
        neighbours = NeighbourSearch(
            _as_points(queries), _as_points(training), MAX_K
        ).exact()
        vote_counts = neighbours.withColumn("tally", tally(col("neighbours"), MAX_K))
        vote_lookup = Lookup.of(
            vote_counts.selectExpr(
                *QUERY_KEYS,
                "neighbours.label as voters",
                "tally.winners",
                "tally.votes",
            )
        )
        fold_counts = (
            vote_lookup.attach(_as_points(training), QUERY_KEYS)
            .select(
                "fold",
                "competitor",
                "voters",
                posexplode("winners").alias("index", "winner"),
            )
            .groupBy("index", "fold")
            .agg(count_if(get("voters", "winner") == col("competitor")), count("*"))
            .collect()
        )
        counts_by_k = [
            [(correct, total) for index, _, correct, total in fold_counts if index == k]
            for k in range(MAX_K)
        ]
        return cls(
            vote_lookup,
            [sum(correct for correct, _ in folds) for folds in counts_by_k],
            list(map(mean_fold_accuracy, counts_by_k)),
        )

    @property
    def best_k(self) -> int:
        return best_score_index(self.scores) + 1

    def grid(self, spark: SparkSession) -> DataFrame:
        rows = [
            (k, self.hits[k - 1], float(self.scores[k - 1]), k == self.best_k)
            for k in range(1, MAX_K + 1)
        ]
        return create_small_dataframe(
            spark, rows, "k int, hits bigint, score double, is_best boolean"
        )

    def with_prediction(self, throws: DataFrame, output_column: str) -> DataFrame:
        """Add the out-of-fold prediction for the best k and its vote count, ``votes``."""
        index = self.best_k - 1
        best_k_exprs = (
            f"get(voters, winners[{index}]) as {output_column}",
            f"votes[{index}] as votes",
        )
        prediction_lookup = self.ballots.part(
            lambda df: df.selectExpr(*QUERY_KEYS, *best_k_exprs)
        )
        return prediction_lookup.attach(_as_points(throws), QUERY_KEYS).select(
            *throws.columns, output_column, "votes"
        )


def nearest_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the 30 nearest training throws for each test throw."""
    queries, search = _build_test_search(spark, source)
    pairs = join_lookup(queries, search.exact(), QUERY_KEYS).select(
        "throw_id", posexplode("neighbours").alias("place", "near")
    )
    return pairs.selectExpr(
        "throw_id",
        "place + 1 as neighbour_rank",
        "near.id as neighbour_id",
        "near.label as competitor",
        "sqrt(near.squared_distance) as distance",
    )


def knn_grid(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-validate k from 1 to 30 and flag the best value."""
    return TunedKnn.fit(load_round_robin_folds(spark, source)).grid(spark)


def classify_by_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Tune k by cross-validation, then predict the competitor for each test throw."""
    test = load_test_throws(spark, source)
    knn = TunedKnn.fit(load_round_robin_folds(spark, source), test)
    return knn.with_prediction(test, "prediction").select(
        "throw_id", "competitor", lit(knn.best_k).alias("best_k"), "prediction", "votes"
    )


def knn_meta_features(spark: SparkSession, source: Source) -> DataFrame:
    """Add the out-of-fold prediction for the best k to each training throw, one-hot encoded for stacking."""
    training = load_round_robin_folds(spark, source)
    knn = TunedKnn.fit(training)
    return knn.with_prediction(training, "meta_knn").select(
        "throw_id",
        "fold",
        "competitor",
        lit(knn.best_k).alias("best_k"),
        "meta_knn",
        one_hot(col("meta_knn"), sorted_levels(training, "competitor")).alias(
            "meta_one_hot"
        ),
    )


def classify_approximately(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each test throw using 30 neighbours from its own spatial partition.

    Falls back to exact search only when the vote margin is below ``SAFE_VOTE_MARGIN``.
    """

    def has_low_margin(neighbours: Column) -> Column:
        return tally(neighbours, MAX_K)["lead"] < SAFE_VOTE_MARGIN

    queries, search = _build_test_search(spark, source)
    predictions = search.exact_where(has_low_margin).select(
        *QUERY_KEYS, _predicted_label(MAX_K).alias("prediction")
    )
    return join_lookup(queries, predictions, QUERY_KEYS).select(
        "throw_id", "competitor", "prediction"
    )


JOBS = (
    nearest_neighbours,
    knn_grid,
    classify_by_neighbours,
    knn_meta_features,
    classify_approximately,
)
