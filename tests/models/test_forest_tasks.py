"""Test the forest logic that runs inside Spark tasks against reference implementations."""

import numpy as np

from fitloom.models.forest import Forest, ForestSpec
from fitloom.models.forest.spec import bootstrap_weights
from fitloom.operators.lookup import Lookup
from tests.support import fetch

SPEC = ForestSpec(
    "id", "label", ("kind", "size"), ("kind",), trees=3, features_per_split=2, seed=7
)


def test_bootstrap_weights_match_column_expression(spark):
    columns = "tree", SPEC.row_key().alias("key"), SPEC.times_drawn().alias("times")
    for tree, rows in fetch(
        SPEC.per_tree(spark.range(-5000, 5000)).select(*columns)
    ).groupby("tree"):
        assert rows.times.max() > 4
        assert (
            bootstrap_weights(rows.key.to_numpy(np.int64), int(tree)) == rows.times
        ).all()


def test_feature_rows_are_not_joined_with_trunk(spark, monkeypatch):
    original_attach = Lookup.attach
    joined_columns = set()

    def attach_spy(table, rows, keys):
        joined_columns.update(rows.columns)
        return original_attach(table, rows, keys)

    monkeypatch.setattr(Lookup, "attach", attach_spy)
    df = spark.range(200).selectExpr(
        "id", "id % 50 * 1000003 as kind", "id % 7 as size", "id % 5 = 0 as label"
    )
    votes = Forest.fit(df, SPEC).votes(SPEC.per_tree(df), ["label"], 200).collect()
    assert len(votes) == 600 and sum(label == vote for label, vote in votes) > 570
    assert joined_columns.isdisjoint(SPEC.features)
