"""Random forests trained on opponent, opponent rank, venue and two expert predictions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, explode, sort_array

from fitloom.models.forest import (
    Forest,
    ForestSpec,
    gini_importance,
    out_of_bag_confusion,
    permutation_importance,
    tree_table,
)
from fitloom.operators.levels import LevelDictionary
from fitloom.plans.games.encoding import FEATURES, IS_COMPLETE, load_encoded_games
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import IS_TEST, IS_TRAIN, Source
from fitloom.workspace import run_concurrently

SPEC = ForestSpec(
    "game_id",
    "won",
    FEATURES,
    unordered=("opponent",),
    trees=101,
    features_per_split=2,
    seed=2016,
)
IMPORTANCE_SPEC = replace(SPEC, features_per_split=3)
INSPECTED_TREE = 2
IS_TRAINING = f"{IS_TRAIN} and {IS_COMPLETE} and won is not null"


def _predict_games(forest: Forest, games: DataFrame) -> DataFrame:
    return forest.with_vote_share(
        games.filter(f"{IS_TRAINING} or {IS_TEST}"), "prob_win"
    ).selectExpr(
        "game_id",
        "split",
        "won",
        "complete as scorable",
        "prob_win",
        "prob_win > 0.5 as predicted_win",
    )


def _confusion_matrix(forest: Forest) -> DataFrame:
    return out_of_bag_confusion(forest).toDF(
        "won", "predicted_win", "games", "class_games", "class_error"
    )


def _compute_feature_importance(games: DataFrame) -> DataFrame:
    forest = Forest.fit(games.filter(IS_TRAINING), IMPORTANCE_SPEC)
    return permutation_importance(forest).join(
        gini_importance(forest), "feature", "right"
    )


def _tree_nodes(forest: Forest, opponent_levels: LevelDictionary) -> DataFrame:
    nodes = tree_table(forest, INSPECTED_TREE)
    left_levels = opponent_levels.decode(
        nodes.select("node_id", "feature", explode("left_levels").alias("level_index"))
    )
    opponents_by_node = left_levels.groupBy("node_id").agg(
        sort_array(collect_list("level")).alias("opponents")
    )
    return nodes.join(opponents_by_node, "node_id", "left").selectExpr(
        "node_id",
        "left_child",
        "right_child",
        "feature",
        "split_point",
        "opponents as left_levels",
        "vote as predicted_win",
        "rows as games",
        "positives as wins",
    )


def predict_winners(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return random forest predictions for the test games and fitted values for the training games.

    Writes ``predictions``, ``out_of_bag_confusion``, ``tree_nodes`` and, from a second forest, ``importance``.
    """
    outputs = Outputs(spark, output)
    games, opponent_levels = load_encoded_games(spark, source, IS_TRAINING)

    def fit_and_write_outputs() -> DataFrame:
        forest = Forest.fit(games.filter(IS_TRAINING), SPEC)
        return run_concurrently(
            spark,
            lambda: outputs.write("predictions", _predict_games(forest, games)),
            lambda: outputs.write("tree_nodes", _tree_nodes(forest, opponent_levels)),
            lambda: outputs.report(out_of_bag_confusion=_confusion_matrix(forest)),
        )[0]

    return run_concurrently(
        spark,
        fit_and_write_outputs,
        lambda: outputs.report(importance=_compute_feature_importance(games)),
    )[0]


def oob_confusion(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the out-of-bag confusion matrix to estimate the forest's error without a test set."""
    games, _ = load_encoded_games(spark, source, IS_TRAINING)
    return _confusion_matrix(Forest.fit(games.filter(IS_TRAINING), SPEC))


def feature_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute permutation and Gini importance from a forest with three candidate features per split."""
    games, _ = load_encoded_games(spark, source, IS_TRAINING)
    return _compute_feature_importance(games)


def second_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Return the forest's second tree as a table of nodes. Later trees do not affect it, so they are not trained."""
    games, opponent_levels = load_encoded_games(spark, source, IS_TRAINING)
    return _tree_nodes(
        Forest.fit(games.filter(IS_TRAINING), replace(SPEC, trees=INSPECTED_TREE)),
        opponent_levels,
    )


JOBS = (predict_winners, oob_confusion, feature_importance, second_tree)
