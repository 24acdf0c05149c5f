"""Rank scored rows and evaluate the ranking against a boolean outcome.

A higher score always means that the outcome is more likely to be true. The evaluations ignore rows
with a null score or outcome.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from fitloom.functions.vectors import bin_index, array_literal
from fitloom.operators.ordering import with_position, with_running_totals
from fitloom.workspace import materialize

# A sketch approximates a distribution with evenly spaced quantiles. The error of any fraction estimated
# from it is at most 1 / (2 * SKETCH_POINTS) + 1 / SKETCH_ACCURACY = 0.0015.
SKETCH_POINTS = 400
SKETCH_ACCURACY = 4000


def _rank_order(score: str, id_col: str) -> list[Column]:
    return [col(score).desc_nulls_last(), col(id_col).asc()]


def with_rank(df: DataFrame, score: str, id_col: str, output_col: str) -> DataFrame:
    """Add a 1-based rank by descending score, with nulls last and ties broken by id."""
    return with_position(df, _rank_order(score, id_col), output_col)


def get_top_ranked(
    df: DataFrame, score: str, id_col: str, output_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows of ``with_rank`` without a global sort: each task emits only its local top ``n``."""
    order_by = _rank_order(score, id_col)
    return with_position(
        materialize(df.orderBy(*order_by).limit(n)), order_by, output_col
    )


def gains_table(
    df: DataFrame, score: str, id_col: str, outcome: str, parts: int
) -> DataFrame:
    """Split the ranking into equal buckets: ``part``, ``samples``, ``hits`` and the cumulative gain, ``captured``."""
    ranked_df = with_rank(
        df.filter(col(outcome).isNotNull()).select(score, id_col, outcome),
        score,
        id_col,
        "rank",
    )
    bucket = expr(
        f"int(1 + {parts} * (rank - 1) div {max(ranked_df.count(), 1)}) as part"
    )
    counts_df = ranked_df.groupBy(bucket).agg(
        F.count("*").alias("samples"), count_if(outcome).alias("hits")
    )
    cumulative_df = with_running_totals(counts_df, ["part"], ["hits"])
    return cumulative_df.selectExpr(
        *counts_df.columns, "try_divide(hits_so_far, hits_total) as captured"
    )


def _count_outcomes_by_score(
    df: DataFrame, score: str, outcome: str, by: Sequence[str]
) -> DataFrame:
    return (
        df.dropna(subset=[score, outcome])
        .groupBy(*by, score)
        .agg(
            count_if(outcome).alias("positives"),
            count_if(~col(outcome)).alias("negatives"),
        )
    )


def roc_curve(df: DataFrame, score: str, outcome: str) -> DataFrame:
    """Return one ROC point per distinct score: true and false positive counts and rates at or above that threshold."""
    counts_df = _count_outcomes_by_score(df, score, outcome, ())
    return with_running_totals(
        counts_df, [desc(score)], ["positives", "negatives"]
    ).selectExpr(
        f"`{score}` as threshold",
        "positives_so_far as true_positives",
        "negatives_so_far as false_positives",
        "try_divide(positives_so_far, positives_total) as tpr",
        "try_divide(negatives_so_far, negatives_total) as fpr",
    )


def _area_under_curve() -> Column:
    """Aggregate per-score counts into the AUC. Requires ``negatives_so_far``, accumulated by ascending score."""
    u_statistic = F.sum(
        col("positives") * (col("negatives_so_far") - col("negatives") / 2)
    )
    return try_divide(
        u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
    ).alias("auc")


def exact_auc(
    df: DataFrame, score: str, outcome: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group.

    The AUC is the fraction of (positive, negative) pairs that the score orders correctly, with ties
    counting as half. It is computed from counts per distinct score, without generating the pairs.
    """
    counts_df = _count_outcomes_by_score(df, score, outcome, by)
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("positives", "negatives")
    ]
    cumulative_df = with_running_totals(counts_df, [score], ["negatives"], by)
    return cumulative_df.groupBy(*by).agg(*totals, _area_under_curve())


def _quantile_sketch(value: Column) -> Column:
    probabilities = [(point + 0.5) / SKETCH_POINTS for point in range(SKETCH_POINTS)]
    return percentile_approx(
        value,
        expr(f"array({', '.join(f'{p}D' for p in probabilities)})"),
        SKETCH_ACCURACY,
    )


def approximate_auc(
    df: DataFrame, score: str, outcome: str, by: Sequence[str]
) -> DataFrame:
    """Approximate ``exact_auc`` to within 0.003, using two mergeable quantile sketches per group instead of a sort."""
    is_positive = col(outcome)
    sketches_df = (
        df.dropna(subset=[score, outcome])
        .groupBy(*by, outcome)
        .agg(F.count("*").alias("rows"), _quantile_sketch(col(score)).alias("points"))
    )
    counts_df = (
        sketches_df.withColumn(score, explode("points"))
        .groupBy(*by, score)
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.max(when(is_positive, col("rows")).otherwise(0)).alias("positive_rows"),
            F.max(when(~is_positive, col("rows")).otherwise(0)).alias("negative_rows"),
        )
    )
    # Each group has been reduced to two sketches, so a regular window is safe from skew.
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy(score)
    )
    return (
        counts_df.withColumn("negatives_so_far", cumulative_negatives)
        .groupBy(*by)
        .agg(
            F.max("positive_rows").alias("positives"),
            F.max("negative_rows").alias("negatives"),
            _area_under_curve(),
        )
    )


def with_approximate_share_above(
    df: DataFrame, score: str, output_col: str
) -> DataFrame:
    """Add the fraction of rows with a strictly higher score, to within 0.0015 and without a shuffle."""
    point_counts = Counter(
        df.agg(_quantile_sketch(col(score).cast("double"))).collect()[0][0] or ()
    )
    bin_edges = sorted(point_counts)
    cumulative_counts = accumulate(
        (point_counts[edge] for edge in bin_edges), initial=0
    )
    shares = array_literal(
        [1 - count / SKETCH_POINTS for count in cumulative_counts], "array<double>"
    )
    return df.withColumn(output_col, get(shares, bin_index(col(score), bin_edges)))
