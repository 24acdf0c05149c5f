import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from fitloom.operators.folds import with_round_robin_folds, with_shuffled_folds
from fitloom.operators.ordering import (
    with_position,
    with_position_in_group,
    with_running_totals,
)
from tests.support import fetch


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Return skewed data with one group large enough to span several partitions and one with a null key."""
    rng = np.random.default_rng(0)
    groups = rng.choice(
        np.array(["a", "hot", "x", "y", None]), 400, p=[0.1, 0.7, 0.05, 0.05, 0.1]
    )
    return pd.DataFrame(
        {"id": rng.permutation(400), "group": groups, "amount": rng.integers(0, 3, 400)}
    )


def test_positions_follow_sort_order_with_many_ties(spark_at_scale, rows):
    numbered_df = with_position(
        spark_at_scale.createDataFrame(rows), [desc("amount"), "id"], "position"
    )
    expected = rows.sort_values(["amount", "id"], ascending=[False, True]).id
    assert fetch(numbered_df)[["position", "id"]].values.tolist() == [
        list(pair) for pair in enumerate(expected, 1)
    ]
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1


def test_positions_restart_in_every_group(spark_at_scale, rows):
    result = fetch(
        with_position_in_group(
            spark_at_scale.createDataFrame(rows), ["group"], ["id"], "position"
        )
    )
    assert (result.position == result.groupby("group", dropna=False).id.rank()).all()


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_totals_accumulate_across_partitions(spark_at_scale, rows, by):
    result = fetch(
        with_running_totals(
            spark_at_scale.createDataFrame(rows), ["id"], ["amount"], by
        )
    ).sort_values("id")
    amounts = result.groupby(by or np.zeros(len(result)), dropna=False).amount
    assert (result.amount_so_far == amounts.cumsum()).all()
    assert (result.amount_total == amounts.transform("sum")).all()


def test_empty_input_returns_no_rows(spark):
    assert with_position(spark.range(0), ["id"], "position").count() == 0
    assert with_running_totals(spark.range(0), ["id"], ["id"]).count() == 0


def test_round_robin_folds_cycle_within_each_stratum(spark_at_scale, rows):
    result = fetch(
        with_round_robin_folds(spark_at_scale.createDataFrame(rows), "id", ["group"])
    ).sort_values("id")
    assert (
        result.fold == result.groupby("group", dropna=False).cumcount() % 5 + 1
    ).all()


def test_shuffled_folds_are_balanced_and_independent_of_row_order_and_partitioning(
    spark, spark_at_scale, rows
):
    def assign_folds(df, seed):
        return fetch(with_shuffled_folds(df, "id", seed, ["group"])).sort_values(
            "id", ignore_index=True
        )

    baseline = assign_folds(spark.createDataFrame(rows), seed=1)
    fold_sizes = pd.crosstab(baseline.group.fillna("null"), baseline.fold)
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    assert fold_sizes.sum().tolist() == [80] * 5
    assert baseline.equals(
        assign_folds(spark_at_scale.createDataFrame(rows[::-1]).repartition(3), seed=1)
    )
    assert (
        baseline.fold == assign_folds(spark.createDataFrame(rows), seed=2).fold
    ).mean() < 0.35
