"""Streaming classification of job titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from fitloom.models.bayes import BayesScorer, BernoulliBayes
from fitloom.plans.titles.bayes import LAPLACE_SMOOTHING
from fitloom.plans.titles.terms import as_documents, documents
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import JOB_TITLES
from fitloom.streaming.feeds import append_to_table, read_feed, get_or_fit_model_path


def classify_arrivals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Classify unlabelled titles with a saved naive Bayes ``model``. Appends to ``predictions``."""
    outputs = Outputs(spark, output)
    labelled_df = documents(spark, source).filter("category is not null")
    model_path = get_or_fit_model_path(
        outputs, "model", lambda path: BernoulliBayes.fit(labelled_df).save(path)
    )
    scorer = BayesScorer(
        BernoulliBayes.load(spark, model_path), {"posteriors": LAPLACE_SMOOTHING}
    )

    def classify_batch(batch_df: DataFrame) -> DataFrame:
        posteriors = col("posteriors")
        return scorer.posteriors(batch_df).select(
            "title_id",
            scorer.winner(posteriors).alias("prediction"),
            array_max(posteriors).alias("posterior"),
        )

    unlabelled_df = (
        as_documents(read_feed(spark, JOB_TITLES, source))
        .filter("category is null")
        .drop("category")
    )
    return append_to_table(unlabelled_df, outputs, "predictions", classify_batch)


JOBS = (classify_arrivals,)
