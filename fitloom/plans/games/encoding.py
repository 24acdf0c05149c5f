"""Numeric encoding of game features, using the training set's opponent levels for both splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fitloom.operators.levels import LevelDictionary
from fitloom.sources.tables import GAMES, IS_TRAIN, Source

FLAGS = ("at_home", "expert1_pred_win", "expert2_pred_win")
FEATURES = ("opponent", "opp_rank", *FLAGS)
IS_COMPLETE = " and ".join(f"{name} is not null" for name in FEATURES)


def load_encoded_games(
    spark: SparkSession, source: Source, fit_condition: str
) -> tuple[DataFrame, LevelDictionary]:
    """Return all games with integer features, and the opponent dictionary fitted on rows matching ``fit_condition``.

    Unseen opponents are encoded as null. ``complete`` is true if no feature is null after encoding.
    """
    games = GAMES.read(spark, source)
    opponent_levels = LevelDictionary.fit(games.filter(fit_condition), ["opponent"])
    encoded = opponent_levels.encode(games).withColumns(
        {name: col(name).cast("int") for name in FEATURES}
    )
    return encoded.withColumn("complete", expr(IS_COMPLETE)), opponent_levels


def level_alignment(spark: SparkSession, source: Source) -> DataFrame:
    """Encode features as integers, applying the training opponent codes to test rows and flagging incomplete rows."""
    games, _ = load_encoded_games(spark, source, f"{IS_TRAIN} and opponent is not null")
    return games.withColumn("won", col("won").cast("int")).withColumnRenamed(
        "opponent", "opponent_code"
    )


JOBS = (level_alignment,)
