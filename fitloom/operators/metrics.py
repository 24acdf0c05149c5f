"""Evaluation metrics for classification and regression."""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, try_divide

from fitloom.operators.lookup import join_lookup
from fitloom.workspace import materialize_and_measure


def hit_ratio(outcome: Column) -> Column:
    """Aggregate function: return the fraction of non-null outcomes that are true, or null if all are missing."""
    return try_divide(count_if(outcome), count(outcome))


def accuracy(prediction: Column, label: Column) -> Column:
    """Aggregate function: return the accuracy over rows with a non-null prediction and label."""
    return hit_ratio(prediction == label)


def squared_error(prediction: Column, label: Column) -> Column:
    return (prediction - label) * (prediction - label)


def rmse(prediction: Column, label: Column) -> Column:
    """Aggregate function: return the root mean squared error over rows with a non-null prediction and label."""
    return sqrt(avg(squared_error(prediction, label)))


def with_share(df: DataFrame, count_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share``: each row's count divided by its group total, or by the grand total if ``by`` is empty."""
    df, (total,) = materialize_and_measure(df, F.sum(count_col))
    if not by:
        return df.withColumn("share", col(count_col) / lit(total))
    totals_df = df.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    return (
        join_lookup(df, totals_df, by)
        .withColumn("share", col(count_col) / col("_total"))
        .drop("_total")
    )


def confusion_matrix(
    df: DataFrame, label_col: str, prediction_col: str, count_col: str
) -> DataFrame:
    """Count each observed pair of true and predicted class, with its ``share`` of the true class."""
    return with_share(
        df.groupBy(label_col, prediction_col).agg(count("*").alias(count_col)),
        count_col,
        [label_col],
    )


def mean_fold_accuracy(folds: Iterable[tuple[int, int]]) -> Fraction:
    """Return the unweighted mean accuracy of the non-empty folds, given as (correct, total) counts.

    The result is an exact fraction so that tied hyperparameter settings compare equal.
    """
    accuracies = [
        Fraction(int(correct), int(total)) for correct, total in folds if total
    ]
    return sum(accuracies) / len(accuracies) if accuracies else Fraction(0)


def best_score_index(scores: Sequence) -> int:
    """Return the index of the highest score, taking the first on ties."""
    return max(range(len(scores)), key=scores.__getitem__)
