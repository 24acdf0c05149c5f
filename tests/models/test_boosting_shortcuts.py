"""Test boosting optimizations against exhaustive split evaluation."""

import numpy as np
import pytest

from fitloom.models.boosting import BoostingParams
from fitloom.models.boosting.candidates import (
    Candidates,
    Runs,
    _is_enclosed,
    threshold_runs,
)
from fitloom.models.boosting.splits import SplitSearch
from fitloom.models.boosting.trees import Node, Ranked, Router, Split


def _best(runs: Runs, totals: np.ndarray, min_weight: float, is_numeric: bool) -> dict:
    search = SplitSearch(
        totals,
        [BoostingParams(1, 1, 1.0, min_child_weight=min_weight)] * totals.shape[1],
    )
    (search.offer_thresholds if is_numeric else search.offer_indicators)("x", runs)
    return {node: choice.split for node, choice in search.best.items()}


@pytest.mark.parametrize("min_weight", [0.0, 1.0, 300.0])
@pytest.mark.parametrize("nodes", [1, 4, 7])
def test_threshold_pruning_preserves_best_split(nodes, min_weight):
    for rng in map(np.random.default_rng, range(20)):
        node, value = (
            rng.integers(0, nodes + 1, 12_000, np.uint8),
            np.sort(rng.integers(0, 5000, 12_000)) / 2,
        )
        gradient, weight = (
            rng.integers(-50, 51, 12_000) / 4,
            rng.integers(1, 9, 12_000) / 4,
        )
        unpruned = Runs.joined(
            [Runs(node.astype(int), value, value, gradient, weight).take(node > 0)]
        )
        parts = zip(
            *(np.array_split(column, 3) for column in (node, value, gradient, weight))
        )
        pruned = Runs.joined([threshold_runs(*part, min_weight) for part in parts])
        totals = np.array(
            [
                np.bincount(node, gradient) + rng.integers(-500, 500),
                np.bincount(node, weight) + 50,
            ]
        )
        assert _best(pruned, totals, min_weight, True) == _best(
            unpruned, totals, min_weight, True
        )
        assert min_weight > 1 or len(pruned.node) < len(unpruned.node) / 2


@pytest.mark.parametrize("min_weight", [0.0, 3.0, 5000.0])
def test_indicator_pruning_preserves_best_split(min_weight):
    for rng in map(np.random.default_rng, range(20)):
        node = np.repeat(np.arange(3), 2000)
        level = np.tile(np.arange(1.0, 2001), 3)
        weight = np.minimum(rng.zipf(1.7, 6000), 10**7) / 4
        runs = Runs(
            node, level, level, np.rint(9 * rng.normal(size=6000) * weight**0.5), weight
        )
        totals = np.array([np.bincount(node, runs.gradient), np.bincount(node, weight)])
        pruned = Candidates(runs, False, np.full(3, min_weight)).pruned().runs
        assert _best(pruned, totals, min_weight, False) == _best(
            runs, totals, min_weight, False
        )


@pytest.mark.parametrize("distinct", [0, 3, 255, 256])
def test_splits_on_ranks_match_splits_on_raw_values(distinct):
    x = np.append(np.arange(float(distinct)), np.nan)
    ranked = Ranked.of(x[None])
    for split_point in (-1.0, 0.0, 1.5, 2.0, 255.0, 1e9):
        assert (ranked.is_no(0, True, split_point, False) == (x != split_point)).all()
        assert (ranked.is_no(0, False, split_point, True) == (x >= split_point)).all()
        assert (ranked.is_no(0, False, split_point, False) == ~(x < split_point)).all()


@pytest.mark.parametrize("inner", [0, 1, 7, 15, 40])
def test_router_matches_naive_tree_traversal(inner):
    for rng in map(np.random.default_rng, range(60)):
        domains = [rng.choice([0, 1, 2, 3, np.nan], rng.integers(1, 5)) for _ in "ab"]
        values = np.array([rng.choice(domain, 30) for domain in domains])
        splits = [
            (
                Split("a", 1, point / 2, missing_is_yes=kind == 1)
                if kind
                else Split("b", 1, level_index=point % 4)
            )
            for kind, point in rng.integers(0, (3, 8), (inner, 2)).tolist()
        ]
        tree = [
            Node(split=split, yes_child=2 * node + 1)
            for node, split in enumerate(splits)
        ]
        tree += [Node(value=float(node)) for node in range(inner, 2 * inner + 1)]

        def find_leaf(a: float, b: float, node: int = 0) -> int:
            while split := tree[node].split:
                if split.feature == "a":
                    is_yes = (
                        split.missing_is_yes if np.isnan(a) else a < split.split_point
                    )
                else:
                    is_yes = b == split.level_index
                node = tree[node].yes_child + (not is_yes)
            return node

        router = Router.of(tree, ["a", "b"])
        ranked = Ranked.of(values)
        assert (
            router.leaves(ranked).tolist()
            == router.output(ranked).tolist()
            == list(map(find_leaf, *values))
        )


def test_router_skips_split_evaluation_when_all_rows_take_same_branch(monkeypatch):
    monkeypatch.delattr(Ranked, "is_no")
    tree = [
        Node(split=Split("x", 1, 0.5), yes_child=1),
        Node(value=-1.0),
        Node(value=1.0),
    ]
    assert Router.of(tree, ["x"]).output(
        Ranked.of(np.array([[1.0, 2.0]]))
    ).tolist() == [1.0, 1.0]


def test_lowest_weight_levels_are_pruned_to_gradient_extremes():
    weight = np.append(np.ones(1000), 1.25)
    gradient = np.arange(1001.0)
    assert np.flatnonzero(
        ~_is_enclosed(np.zeros(1001, int), weight, gradient)
    ).tolist() == [0, 999, 1000]
