"""Test vote shares computed from packed vote counts against aggregating individual votes."""

import numpy as np
import pytest

from fitloom.models.forest import Forest, ForestSpec
from fitloom.models.forest.subtrees import feature_matrix

SPEC = ForestSpec(
    "id", "label", ("kind", "size"), ("kind",), trees=4, features_per_split=1, seed=3
)


@pytest.fixture(scope="module")
def forest(spark) -> Forest:
    return Forest.fit(
        spark.range(300).selectExpr(
            "id", "id % 9 as kind", "id as size", "id % 4 = 0 as label"
        ),
        SPEC,
    )


def test_tasks_emit_packed_votes_with_correct_counts(spark, forest, monkeypatch):
    df = spark.range(4000).selectExpr("id", "id % 11 as kind", "id / 10 as size")
    expected = (
        forest.with_tally(df, f"count_if(vote) / {SPEC.trees}", "share")
        .select("id", "share")
        .collect()
    )
    original_in_subtrees = Forest.in_subtrees
    outputs = []

    def in_subtrees_spy(*args):
        outputs.append(original_in_subtrees(*args))
        return outputs[-1]

    monkeypatch.setattr(Forest, "in_subtrees", in_subtrees_spy)
    shares = dict(forest.with_vote_share(df, "share").select("id", "share").collect())
    assert shares == dict(expected) and {0.0, 0.25, 0.5} <= set(shares.values())
    assert outputs[0].count() < len(shares) / 10


def test_vote_share_is_null_when_every_row_has_a_null_feature(spark, forest):
    df = spark.range(3).selectExpr("id as kind", "double(null) as size")
    assert [row.share for row in forest.with_vote_share(df, "share").collect()] == [
        None
    ] * 3


def test_counting_skewed_subtrees_does_not_recompute_per_tree_rows(spark_at_scale):
    df = spark_at_scale.range(300).selectExpr(
        "id", "id % 9 as kind", "id as size", "id % 4 = 0 as label"
    )
    row_counter = spark_at_scale.sparkContext.accumulator(0)
    spec = SPEC

    def iter_first_tree_rows(chunk):
        row_counter.add(len(chunk))
        yield 1, chunk, feature_matrix(chunk, spec), np.arange(len(chunk))

    votes = Forest.fit(df, spec).votes(df, ["id"], 300, iter_first_tree_rows).collect()
    assert (
        sorted(row.id for row in votes) == list(range(300)) and row_counter.value == 300
    )
