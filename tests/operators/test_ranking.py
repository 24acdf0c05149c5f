import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from fitloom.operators.ranking import (
    approximate_auc,
    exact_auc,
    get_top_ranked,
    with_approximate_share_above,
    with_rank,
)
from tests.support import fetch, pairwise_auc


@pytest.fixture(scope="module")
def scored() -> pd.DataFrame:
    """Return scored rows with highly skewed group sizes and a third of all scores tied."""
    rng = np.random.default_rng(0)
    group = np.repeat(["large", "small", "tiny"], [9000, 90, 7])
    outcome = np.arange(len(group)) % 3 == 0
    score = np.where(
        rng.random(len(group)) < 1 / 3, 0, rng.normal(outcome * 0.8).round(3)
    )
    return pd.DataFrame(
        {
            "id": np.arange(len(group)),
            "group": group,
            "outcome": outcome,
            "score": score,
        }
    )


@pytest.mark.parametrize(
    ("auc", "tolerance"), [(exact_auc, 1e-12), (approximate_auc, 0.003)]
)
def test_auc_matches_pairwise_reference(spark_at_scale, scored, auc, tolerance):
    result = fetch(
        auc(spark_at_scale.createDataFrame(scored), "score", "outcome", ["group"])
    ).set_index("group")
    for name, group in scored.groupby("group"):
        assert result.auc[name] == pytest.approx(
            pairwise_auc(group.score, group.outcome), abs=tolerance
        )
        assert (result.positives[name], result.negatives[name]) == (
            group.outcome.sum(),
            (~group.outcome).sum(),
        )


def test_auc_below_half_is_not_inverted(spark, scored):
    negated_df = spark.createDataFrame(scored).withColumn("score", -col("score"))
    expected = 1 - pairwise_auc(scored.score, scored.outcome)
    assert exact_auc(negated_df, "score", "outcome").first().auc == pytest.approx(
        expected
    )


@pytest.mark.parametrize("auc", [exact_auc, approximate_auc])
def test_auc_is_null_without_positive_negative_pairs(spark, auc):
    df = spark.createDataFrame(
        [(1, 0.5, True), (1, None, False), (1, 0.2, None)],
        "g int, score double, hit boolean",
    )
    assert auc(df, "score", "hit", ["g"]).collect() == [(1, 1, 0, None)]


@pytest.mark.parametrize("group", ["large", "tiny"])
def test_approximate_share_above_is_within_tolerance_and_monotonic(
    spark, scored, group
):
    df = spark.createDataFrame(scored[scored.group == group])
    result = fetch(with_approximate_share_above(df, "score", "above")).sort_values(
        "score"
    )
    assert (
        result.above - (1 - result.score.rank(method="max") / len(result))
    ).abs().max() <= 0.0015
    assert result.above.is_monotonic_decreasing
    assert result.groupby("score").above.nunique().max() == 1


def test_null_scores_rank_last_and_top_n_truncates_ties(spark):
    df = spark.createDataFrame(
        [(4, None), (3, 0.5), (2, 0.9), (1, 0.5)], "id int, score double"
    )
    assert with_rank(df, "score", "id", "rank").select("rank", "id").collect() == [
        (1, 2),
        (2, 1),
        (3, 3),
        (4, 4),
    ]
    assert get_top_ranked(df, "score", "id", "rank", 2).select(
        "rank", "id"
    ).collect() == [(1, 2), (2, 1)]
