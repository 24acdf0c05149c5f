"""Tests for the partitioned nearest-neighbour search against a brute-force reference."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from fitloom.models.neighbours import BoxCells, NeighbourSearch, VoronoiCells, tally
from fitloom.operators.salting import TASK_ROWS_SETTING

SCHEMA = "id bigint, point array<double>, fold int, label int"


def _make_points_table(points: np.ndarray, folds: np.ndarray) -> pd.DataFrame:
    ids = np.random.default_rng(0).permutation(len(points)) - 50
    return pd.DataFrame(
        {"id": ids, "point": points.tolist(), "fold": folds, "label": ids % 3}
    )


def _make_edge_case_points() -> pd.DataFrame:
    """Build points with many duplicates, tied distances, a tight cluster and outliers whose squares overflow."""
    rng = np.random.default_rng(1)
    point_groups = [
        np.zeros((500, 2)),
        rng.integers(-4, 5, (400, 2)) / 4,
        rng.normal(size=(500, 2)),
        rng.normal(0.3, 1e-9, (100, 2)),
        [[1e6, -1e6], [1e200, 0], [-1e200, 1]],
    ]
    points = np.concatenate(point_groups)
    return _make_points_table(points, rng.integers(1, 4, len(points)))


def _make_clustered_points() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    points = rng.normal(size=(12, 16))[rng.integers(0, 12, 700)] * 2 + rng.normal(
        size=(700, 16)
    )
    return _make_points_table(points, rng.integers(1, 4, 700))


def _brute_force_neighbours(table: pd.DataFrame, k: int):
    points = np.array(table.point.tolist())
    ids = table.id.to_numpy()
    folds = table.fold.to_numpy()

    def find_nearest(row) -> list[int]:
        with np.errstate(over="ignore"):
            order = np.lexsort((ids, ((points - row.point) ** 2).sum(axis=1)))
        return ids[order[folds[order] != row.fold]][:k].tolist()

    return find_nearest


@pytest.mark.parametrize(
    ("table", "cells", "tile_rows"),
    [
        pytest.param(_make_edge_case_points(), BoxCells, 10_000, id="plane"),
        pytest.param(_make_edge_case_points(), BoxCells, 50, id="plane in small tiles"),
        pytest.param(
            _make_clustered_points(), VoronoiCells, 40, id="clusters in small tiles"
        ),
        pytest.param(
            _make_points_table(np.eye(2)[[0, 1, 1]], np.array([1, 2, 2])),
            BoxCells,
            50,
            id="fewer than k",
        ),
        pytest.param(
            _make_points_table(np.eye(3), np.ones(3, int)),
            VoronoiCells,
            50,
            id="no other fold",
        ),
    ],
)
def test_exact_search_matches_brute_force(spark, monkeypatch, table, cells, tile_rows):
    # Mimic a very large table: 4 of the 16 box cells come from the sample and the rest from bisection.
    monkeypatch.setattr(BoxCells, "MAX_SAMPLED_CELLS", 4)
    spark = spark.newSession()
    spark.conf.set(TASK_ROWS_SETTING, str(2 * tile_rows))
    df = spark.createDataFrame(table, SCHEMA)
    find_nearest = _brute_force_neighbours(table, 7)
    results = NeighbourSearch(df, df, 7, cells, tile_rows).exact().collect()
    assert len(results) == len(
        {(tuple(row.point), row.fold) for row in table.itertuples()}
    )
    for row in results:
        assert [neighbour.id for neighbour in row.neighbours] == find_nearest(row)


def test_approximate_search_recall_is_close_to_target(spark):
    rng = np.random.default_rng(3)
    table = _make_points_table(rng.normal(size=(800, 16)), rng.integers(1, 4, 800))
    df = spark.createDataFrame(table, SCHEMA)
    find_nearest = _brute_force_neighbours(table, 10)
    results = NeighbourSearch(df, df, 10, VoronoiCells).with_recall(0.8).collect()
    recall = np.mean(
        [
            len({n.id for n in row.neighbours} & set(find_nearest(row))) / 10
            for row in results
        ]
    )
    assert 0.77 < recall < 0.95


def test_empty_training_set_returns_no_neighbours(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0, 2.0], 1, 0)], SCHEMA)
    assert (
        NeighbourSearch(df, df.limit(0), 3, VoronoiCells)
        .with_recall(0.9)
        .first()
        .neighbours
        == []
    )


def test_small_radius_query_intersects_few_cells(monkeypatch):
    monkeypatch.setattr(BoxCells, "MAX_SAMPLED_CELLS", 64)
    points = np.random.default_rng(4).normal(size=(100_000, 2))
    cells = BoxCells.of(points[:1500], 1024)
    assert np.bincount(cells.home(points)).max() < 8 * len(points) / 1024
    assert len(cells.within(points, np.full(len(points), 0.005**2))[0]) < 1.5 * len(
        points
    )


def test_plurality_vote_breaks_ties_by_nearest_neighbour(spark):
    label_sequences = ["abbacc", "abcabc", "ccabab", "ab", "a", ""]
    neighbour_rows = [([(label,) for label in labels],) for labels in label_sequences]
    df = spark.createDataFrame(neighbour_rows, "near array<struct<label string>>")
    for labels, (result,) in zip(
        label_sequences, df.select(tally(col("near"), 6)).collect()
    ):
        for k in range(1, 7):
            label, votes = [*Counter(labels[:k]).most_common(1), ("", 0)][0]
            assert (result.winners[k - 1], result.votes[k - 1]) == (
                labels.index(label),
                votes,
            )
        top_votes, runner_up_votes, *_ = sorted(
            [*Counter(labels).values(), 0, 0], reverse=True
        )
        assert result.lead == top_votes - runner_up_votes
