"""Bernoulli naive Bayes classification of job titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline

from fitloom.functions.vectors import array_literal
from fitloom.models.bayes import BayesScorer, BernoulliBayes
from fitloom.operators.folds import FOLD_COUNT, modulo_fold
from fitloom.operators.metrics import confusion_matrix
from fitloom.plans.titles.terms import documents
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import Source

NEAR_ZERO_SMOOTHING, LAPLACE_SMOOTHING = 1e-9, 1.0


def category_posteriors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute category posteriors for each unlabelled title, with near-zero and with Laplace smoothing.

    Writes ``posteriors``.
    """
    titles_df = documents(spark, source)
    smoothing_by_col = {
        "posterior_near_zero": NEAR_ZERO_SMOOTHING,
        "posterior_one": LAPLACE_SMOOTHING,
    }
    scorer = BayesScorer(BernoulliBayes.fit(titles_df), smoothing_by_col)
    scored_df = scorer.posteriors(titles_df.filter("category is null").drop("category"))
    scored_df = scored_df.withColumn(
        "category", array_literal(scorer.categories, "array<string>")
    )
    posteriors_df = scored_df.select(
        "title_id", inline(arrays_zip("category", *smoothing_by_col))
    )
    return Outputs(spark, output).write("posteriors", posteriors_df)


def model_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the fitted model as a table of priors and term probabilities. Writes ``model``."""
    model = BernoulliBayes.fit(documents(spark, source))
    model_df = model.table(
        {"p_near_zero": NEAR_ZERO_SMOOTHING, "p_one": LAPLACE_SMOOTHING}
    )
    return Outputs(spark, output).write(
        "model",
        model_df.withColumnsRenamed(
            {"documents": "category_titles", "holders": "term_titles"}
        ),
    )


def cross_validated_confusion(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Cross-validate the classifier and return its confusion matrix.

    Writes ``confusion`` and the overall ``accuracy``.
    """
    labelled_df = (
        documents(spark, source)
        .filter("category is not null")
        .withColumn("fold", modulo_fold(col("title_id")))
    )
    scorer = BayesScorer(
        BernoulliBayes.fit(labelled_df, by_fold=True),
        {"posteriors": LAPLACE_SMOOTHING},
        FOLD_COUNT,
    )
    predictions_df = scorer.posteriors(labelled_df).withColumn(
        "predicted", scorer.winner(col("posteriors"))
    )
    confusion_df = confusion_matrix(predictions_df, "category", "predicted", "titles")
    accuracy_df = confusion_df.selectExpr(
        "sum(titles) as titles",
        "sum(if(category = predicted, titles, 0)) / sum(titles) as accuracy",
    )
    outputs = Outputs(spark, output)
    outputs.report(accuracy=accuracy_df)
    return outputs.write("confusion", confusion_df)


JOBS = (category_posteriors, model_table, cross_validated_confusion)
