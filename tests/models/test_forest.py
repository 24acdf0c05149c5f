"""Test random forests against naive traversal and exhaustive split search over their node tables."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from fitloom.models.forest import (
    Forest,
    ForestSpec,
    gini_importance,
    out_of_bag_confusion,
    permutation_importance,
    tree_table,
)
from fitloom.models.forest import model as forest_module
from fitloom.operators.salting import TASK_ROWS_SETTING
from tests.support import fetch

FEATURES = ("colour", "size", "noise")

# All features are evaluated, so every split has a known optimum. The low task_rows limit forces a deep trunk.
SPEC = ForestSpec(
    "id",
    "label",
    FEATURES,
    unordered=("colour",),
    trees=3,
    features_per_split=3,
    task_rows=60,
)


def _rows(size: int) -> pd.DataFrame:
    """Generate data in which a third of the rows have identical features but mixed labels."""
    rng = np.random.default_rng(size)
    columns = (
        rng.integers(0, 6, size),
        rng.normal(size=size).round(1),
        rng.integers(-1, 3, size),
    )
    pdf = pd.DataFrame(dict(zip(FEATURES, columns)))
    pdf.loc[: size // 3] = (2, 0.5, 0)
    probability = 0.1 + 0.4 * pdf.colour.isin([0, 3, 4]) + 0.4 * (pdf["size"] > 0)
    return pdf.assign(id=np.arange(size), label=rng.random(size) < probability)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    return _rows(600)


@pytest.fixture(scope="module")
def forest(spark, rows) -> Forest:
    return Forest.fit(spark.createDataFrame(rows), SPEC)


@pytest.fixture(scope="module")
def trees(forest, pool) -> list[pd.DataFrame]:
    return list(
        pool.map(
            lambda tree: fetch(tree_table(forest, tree)).set_index("node_id"),
            range(1, SPEC.trees + 1),
        )
    )


@pytest.fixture(scope="module")
def times_drawn(spark, rows) -> np.ndarray:
    bootstrap_counts = fetch(
        SPEC.per_tree(spark.createDataFrame(rows)).withColumn(
            "times", SPEC.times_drawn()
        )
    )
    return bootstrap_counts.pivot(index="tree", columns="id", values="times").to_numpy()


def _walk_tree(nodes: pd.DataFrame, rows: pd.DataFrame, node_id: int = 1):
    """Yield each node, the rows routed to it and their left-branch mask (None for leaves)."""
    node = nodes.loc[node_id]
    if node.feature is None:
        yield node, rows, None
        return
    values = rows[node.feature]
    left_mask = (
        values <= node.split_point
        if node.left_levels is None
        else values.isin(node.left_levels)
    )
    yield node, rows, left_mask
    yield from _walk_tree(nodes, rows[left_mask], node.left_child)
    yield from _walk_tree(nodes, rows[~left_mask], node.right_child)


def _votes(nodes: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    votes = [
        pd.Series(node.vote, pdf.index, bool)
        for node, pdf, _ in _walk_tree(nodes, rows)
        if node.feature is None
    ]
    return pd.concat(votes).sort_index().to_numpy()


def _impurity_decrease(rows: pd.DataFrame, left_mask: pd.Series) -> float:
    def impurity(weight: np.ndarray) -> float:
        positives = weight @ rows.label.to_numpy()
        return 2 * positives * (1 - positives / weight.sum()) if weight.any() else 0.0

    weight = rows.weight.to_numpy()
    left_mask = left_mask.to_numpy()
    return (
        impurity(weight) - impurity(weight * left_mask) - impurity(weight * ~left_mask)
    )


def _best_impurity_decrease(rows: pd.DataFrame) -> float:
    splits = [
        rows[name] <= value
        for name in ("size", "noise")
        for value in rows[name].unique()
    ]
    splits += [
        rows.colour.isin(levels)
        for count in (1, 2, 3)
        for levels in combinations(rows.colour.unique(), count)
    ]
    return max(_impurity_decrease(rows, split) for split in splits)


def test_bootstrap_samples_are_poisson(times_drawn):
    assert (
        times_drawn.mean(),
        times_drawn.var(),
        (times_drawn == 0).mean(),
    ) == pytest.approx((1, 1, 0.368), rel=0.1)


def test_trunk_and_subtrees_are_fully_grown_with_optimal_splits(
    forest, trees, rows, times_drawn
):
    assert len(forest.trunk) > 2
    gains = dict.fromkeys(FEATURES, 0.0)
    for nodes, weight in zip(trees, times_drawn):
        visited = list(_walk_tree(nodes, rows.assign(weight=weight)))
        assert sorted(node.name for node, _, _ in visited) == list(
            range(1, len(nodes) + 1)
        )
        for node, node_rows, left_mask in visited:
            assert (node.rows, node.positives) == (
                len(node_rows),
                node_rows.label.sum(),
            )
            if left_mask is None:
                in_bag = node_rows[node_rows.weight > 0]
                positive_rate = np.average(in_bag.label, weights=in_bag.weight)
                assert (
                    positive_rate in (0, 1)
                    or len(in_bag.drop_duplicates(list(FEATURES))) == 1
                )
                assert positive_rate == 0.5 or node.vote == (positive_rate > 0.5)
            else:
                assert _impurity_decrease(node_rows, left_mask) == pytest.approx(
                    _best_impurity_decrease(node_rows), abs=1e-9
                )
                gains[node.feature] += (
                    _impurity_decrease(node_rows, left_mask) / SPEC.trees
                )
    assert dict(gini_importance(forest).collect()) == pytest.approx(gains)


def test_vote_shares_match_node_table_traversal(spark, forest, trees):
    unseen = _rows(200).assign(colour=lambda pdf: pdf.colour + 1)
    scored = forest.with_vote_share(
        spark.createDataFrame(unseen).replace(-1, None, "noise"), "share"
    )
    expected = np.where(
        unseen.noise == -1,
        np.nan,
        np.mean([_votes(nodes, unseen) for nodes in trees], axis=0),
    )
    assert fetch(scored).sort_values("id").share.to_numpy() == pytest.approx(
        expected, nan_ok=True
    )


def test_trees_are_independent_of_task_size_and_merge_threshold(
    spark, rows, pool, monkeypatch
):
    spec, rows = (
        replace(SPEC, trees=4, features_per_split=2, node_size=2),
        rows[180:380],
    )
    perturbed_rows = _rows(300).assign(
        size=lambda pdf: pdf["size"] + np.linspace(-0.1, 0.1, 300)
    )

    def fit_and_score(task_rows: int) -> list[float]:
        forest = Forest.fit(
            spark.createDataFrame(rows), replace(spec, task_rows=task_rows)
        )
        scored = forest.with_vote_share(spark.createDataFrame(perturbed_rows), "share")
        return fetch(scored).sort_values("id").share.tolist()

    results = []
    for merge_threshold in (0.0, 2.0):
        monkeypatch.setattr(forest_module, "WORTH_MERGING", merge_threshold)
        results += pool.map(fit_and_score, (60, 500_000))
    assert len(set(results[0])) > 3 and all(result == results[0] for result in results)


def test_save_load_round_trip_preserves_vote_shares(spark, forest, rows, tmp_path):
    forest.save(str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    scored = fetch(
        loaded.with_vote_share(
            forest.with_vote_share(spark.createDataFrame(rows), "saved"), "loaded"
        )
    )
    assert loaded.spec == SPEC and (scored.saved == scored.loaded).all()


def test_permutation_importance_is_independent_of_task_size(spark, rows):
    def compute_importance(task_rows: int) -> np.ndarray:
        session = spark.newSession()
        session.conf.set(TASK_ROWS_SETTING, str(task_rows))
        forest = Forest.fit(
            session.createDataFrame(rows), replace(SPEC, task_rows=10_000)
        )
        return (
            fetch(permutation_importance(forest))
            .sort_values("feature")
            .accuracy_decrease.to_numpy()
        )

    assert compute_importance(100) == pytest.approx(compute_importance(100_000))


def test_confusion_matrix_uses_only_out_of_bag_votes(forest, trees, rows, times_drawn):
    votes = np.array([_votes(nodes, rows) for nodes in trees])
    is_oob = times_drawn == 0
    expected = pd.crosstab(
        rows.label, 2 * (votes & is_oob).sum(axis=0) > is_oob.sum(axis=0)
    )
    confusion = out_of_bag_confusion(forest).collect()
    assert len(confusion) == 4
    for actual, predicted, count, class_rows, class_error in confusion:
        assert (count, class_rows) == (
            expected[predicted][actual],
            (rows.label == actual).sum(),
        )
        assert class_error == pytest.approx(expected[not actual][actual] / class_rows)


def test_permutation_importance_is_high_only_for_informative_features(spark):
    spec = replace(SPEC, trees=30, features_per_split=2, task_rows=10_000)
    forest = Forest.fit(spark.createDataFrame(_rows(3000)), spec)
    importance = fetch(permutation_importance(forest)).set_index("feature")
    assert (importance.accuracy_decrease[["colour", "size"]] > 0.04).all()
    assert abs(importance.accuracy_decrease["noise"]) < 0.02
    assert (importance.scaled_decrease[["colour", "size"]] > 5).all()


@pytest.mark.parametrize(("label", "node_size"), [("true", 1), ("id > 2", 1000)])
def test_pure_or_undersized_root_is_not_split(spark_at_scale, label, node_size):
    features = ("id % 3 as colour", "id as size", "0 as noise")
    df = spark_at_scale.range(40).selectExpr("id", *features, f"{label} as label")
    forest = Forest.fit(df, replace(SPEC, node_size=node_size))
    assert forest.with_vote_share(df, "share").select("share").distinct().collect() == [
        (1.0,)
    ]
