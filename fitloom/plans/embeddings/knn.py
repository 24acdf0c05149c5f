"""Exact and approximate out-of-fold nearest-neighbour search on labelled embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from fitloom.functions.vectors import is_finite_vector
from fitloom.models.neighbours import NeighbourSearch, VoronoiCells, tally
from fitloom.operators.folds import modulo_fold
from fitloom.operators.lookup import join_lookup
from fitloom.sources.tables import EMBEDDINGS

DIMENSIONS = 64
NUM_NEIGHBOURS = 30
TARGET_RECALL = 0.9
QUERY_KEYS = ("point", "fold")


def _load_valid_vectors(spark: SparkSession, source: str) -> DataFrame:
    is_valid = col("label").isNotNull() & is_finite_vector(col("embedding"), DIMENSIONS)
    return (
        EMBEDDINGS.read(spark, source)
        .filter(is_valid)
        .select(
            col("vec_id").alias("id"),
            col("embedding").cast("array<double>").alias("point"),
            modulo_fold(col("vec_id")).alias("fold"),
            "label",
        )
    )


def classify_by_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Predict each vector's label by majority vote of its 30 nearest out-of-fold neighbours."""
    vectors = _load_valid_vectors(spark, source)
    neighbours = NeighbourSearch(vectors, vectors, NUM_NEIGHBOURS, VoronoiCells).exact()
    predictions = neighbours.withColumn(
        "tally", tally(col("neighbours"), NUM_NEIGHBOURS)
    ).selectExpr(
        *QUERY_KEYS,
        "get(neighbours.label, element_at(tally.winners, -1)) as prediction",
        "element_at(tally.votes, -1) as votes",
    )
    return join_lookup(vectors, predictions, QUERY_KEYS).selectExpr(
        "id as vec_id", "fold", "label", "prediction", "votes"
    )


def approximate_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find each vector's 30 nearest out-of-fold neighbours at about 90% recall. Reported distances are exact."""
    vectors = _load_valid_vectors(spark, source)
    neighbours = NeighbourSearch(
        vectors, vectors, NUM_NEIGHBOURS, VoronoiCells
    ).with_recall(TARGET_RECALL)
    pairs = join_lookup(vectors, neighbours, QUERY_KEYS).select(
        "id", posexplode("neighbours").alias("place", "near")
    )
    return pairs.selectExpr(
        "id as vec_id",
        "place + 1 as neighbour_rank",
        "near.id as neighbour_id",
        "near.label as neighbour_label",
        "sqrt(near.squared_distance) as distance",
    )


JOBS = (classify_by_neighbours, approximate_neighbours)
