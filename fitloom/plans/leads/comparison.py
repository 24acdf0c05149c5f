"""Comparison of the three lead scoring models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.functions.codes import fill_missing_number
from fitloom.operators.ranking import exact_auc
from fitloom.plans.leads import boosted, forest, logistic
from fitloom.sources.tables import Source
from fitloom.workspace import run_concurrently


def compare_models(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the logistic, forest and boosted models on the same leads and compare their test AUC.

    All models are evaluated on the same labelled test leads. Leads that a model cannot score are ranked last.
    """

    def score_with_forest() -> DataFrame:
        return forest.score_test_leads(
            spark, source, forest.ForestLeadModel.fit(spark, source)
        )

    def score_with_boosting() -> DataFrame:
        model = boosted.BoostedLeadModel.fit(boosted.load_training_leads(spark, source))
        return boosted.score_test_leads(spark, source, model)

    def score_with_logistic() -> DataFrame:
        return logistic.score_test_leads(spark, source, logistic.fit(spark, source))

    scorers = {
        "logistic": score_with_logistic,
        "forest": score_with_forest,
        "boosted": score_with_boosting,
    }
    score_dfs = [
        scored_df.select(
            lit(name).alias("model"),
            "sale",
            fill_missing_number(col("prob_sale")).alias("score"),
        )
        for name, scored_df in zip(scorers, run_concurrently(spark, *scorers.values()))
    ]
    return exact_auc(
        reduce(DataFrame.unionByName, score_dfs), "score", "sale", ["model"]
    )


JOBS = (compare_models,)
