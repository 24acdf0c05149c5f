"""Logistic regression that predicts a sale from contact type and area code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.models.glm import LogisticFit, fit_logistic, with_probability_by_fold
from fitloom.operators.folds import FOLDS, NO_FOLD, modulo_fold
from fitloom.operators.ranking import exact_auc
from fitloom.plans.leads.ranking import rank_and_evaluate
from fitloom.plans.leads.rows import (
    AREA_CODE_PREFIX,
    BASE_AREA_CODE,
    load_distinct_leads,
)
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import IS_TEST, IS_TRAIN, Source

FEATURES = ("contact_code", "area_code")


def _load_training_leads(spark: SparkSession, source: Source) -> DataFrame:
    train_df = load_distinct_leads(spark, source, *FEATURES, "sale").filter(IS_TRAIN)
    return train_df.withColumn("fold", modulo_fold(col("lead_id")))


def _fit_excluding_folds(
    train_df: DataFrame, folds: Sequence[int]
) -> dict[int, LogisticFit]:
    return fit_logistic(
        train_df, "sale", ["contact_code"], "area_code", BASE_AREA_CODE, folds
    )


def fit(spark: SparkSession, source: Source) -> LogisticFit:
    """Fit the model on all training leads. Raises ``NoUniqueOptimumError`` if there is no unique optimum."""
    return _fit_excluding_folds(_load_training_leads(spark, source), [NO_FOLD])[NO_FOLD]


def score_test_leads(
    spark: SparkSession, source: Source, fit_result: LogisticFit
) -> DataFrame:
    test_df = load_distinct_leads(
        spark, source, *FEATURES, "company_name", "sale"
    ).filter(IS_TEST)
    return fit_result.model.with_probability(test_df, "prob_sale")


def _coefficients(spark: SparkSession, fit_result: LogisticFit) -> DataFrame:
    return fit_result.coefficients(spark, AREA_CODE_PREFIX).replace(
        "contact_code", "Contact", "term"
    )


def rank_leads(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rank the test leads with logistic regression and evaluate the ranking.

    Writes ``ranking``, ``roc_points``, ``auc``, ``hit_ratio`` and ``coefficients``.
    """
    fit_result = fit(spark, source)
    scored_df = score_test_leads(spark, source, fit_result)
    return rank_and_evaluate(
        scored_df,
        source,
        Outputs(spark, output),
        coefficients=_coefficients(spark, fit_result),
    )


def coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Return the coefficients with standard errors, significance and importance."""
    return _coefficients(spark, fit(spark, source))


def fit_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return goodness-of-fit statistics: deviances, degrees of freedom and AIC."""
    return fit(spark, source).summary(spark)


def cross_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-fold AUC with five-fold cross-validation, using only the training split."""
    train_df = _load_training_leads(spark, source)
    models = {
        fold: fit_result.model
        for fold, fit_result in _fit_excluding_folds(train_df, FOLDS).items()
    }
    scored_df = with_probability_by_fold(models, train_df, col("fold"), "prob_sale")
    return exact_auc(scored_df, "prob_sale", "sale", ["fold"]).selectExpr(
        "fold", "positives + negatives as samples", "positives as sales", "auc"
    )


JOBS = (rank_leads, coefficients, fit_summary, cross_validation)
