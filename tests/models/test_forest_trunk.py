"""Test the work submitted to Spark during split search on large nodes."""

from dataclasses import replace

from fitloom.models.forest import Forest, ForestSpec, model, trunk

SPEC = ForestSpec(
    "id", "label", ("kind", "size"), ("kind",), trees=3, features_per_split=2, seed=11
)


def test_pre_aggregation_reduces_sorted_rows_without_changing_split(spark, monkeypatch):
    size_expr = "if(id % 10 < 2, (id % 10 - 0.5D) * 0, sin(id)) as size"
    df = spark.range(3000).selectExpr(
        "id", "id % 4 as kind", size_expr, "sin(id) + sin(id * id) > 0.3 as label"
    )
    original_split = trunk._split
    sorted_row_counts = []

    def split_spy(per_value, spec):
        assert (
            per_value.count()
            == per_value.dropDuplicates(["tree", "path", "feature", "value"]).count()
        )
        sorted_row_counts.append(per_value.count())
        return original_split(per_value, spec)

    monkeypatch.setattr(trunk, "_split", split_spy)
    baseline = Forest.fit(df, SPEC).trunk[0]
    assert sorted_row_counts == [SPEC.trees * (4 + 2)]

    monkeypatch.setattr(trunk, "NODES_PER_PART", 0.2)
    partitioned = Forest.fit(df, replace(SPEC, task_rows=3000)).trunk[0]
    assert sorted_row_counts[1] > 4000
    assert sorted(partitioned.nodes.table.collect()) == sorted(
        baseline.nodes.table.collect()
    )


def test_bundle_supports_trees_with_different_weight_dtypes(spark, monkeypatch):
    monkeypatch.setattr(model, "_trees_per_bundle", lambda *_: 20)
    monkeypatch.setattr("fitloom.models.forest.samples.block_count", lambda *_: 1)
    df = spark.range(500).selectExpr(
        "id", "id % 2 as kind", "0 as size", "id % 2 = 0 as label"
    )
    scored = Forest.fit(df, replace(SPEC, trees=20)).with_vote_share(df, "share")
    assert sorted(scored.select("label", "share").distinct().collect()) == [
        (False, 0.0),
        (True, 1.0),
    ]
