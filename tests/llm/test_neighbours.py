"""Test collision-counting nearest neighbour search against brute-force cosine similarity ranking."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fitloom.llm.neighbours import (
    CollisionIndex,
    CollisionSearch,
    find_nearest_neighbours,
)
from fitloom.workspace import create_small_dataframe
from tests.support import fetch

SCHEMA = "vec_id bigint, embedding array<double>"


def test_recall_on_random_vectors_with_one_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4500, 32)) * rng.lognormal(size=(4500, 1))
    points[::3] = points[0]
    vectors = create_small_dataframe(spark, enumerate(points.tolist()), SCHEMA)
    result = fetch(
        find_nearest_neighbours(
            vectors.filter("vec_id % 50 = 0"),
            vectors,
            5,
            CollisionSearch(tile_vectors=2000),
        )
    )
    unit_vectors = points / np.linalg.norm(points, axis=1)[:, None]
    cosines = unit_vectors[result.query_id] @ unit_vectors.T
    cosines[result.index, result.query_id] = -np.inf

    assert len(result) == 90 * 5
    assert result.score.to_numpy() == pytest.approx(
        cosines[result.index, result.vec_id], abs=1e-12
    )
    assert (result.score >= np.sort(cosines)[:, -5] - 1e-12)[
        result.query_id % 3 > 0
    ].mean() >= 0.95
    assert result[result.query_id == 150].sort_values("rank").vec_id.tolist() == [
        0,
        3,
        6,
        9,
        12,
    ]


@pytest.mark.parametrize(("spread", "largest_share"), [(0.05, 0.02), (100.0, 0.25)])
def test_verifies_only_a_fraction_of_vectors(spread, largest_share):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(200, 64)), 40, axis=0) + spread * rng.normal(
        size=(8000, 64)
    )
    index = CollisionIndex(np.arange(8000), points, CollisionSearch())
    verified_counts = [
        len(index.verified(query_id, points[query_id], 5)[0])
        for query_id in range(0, 8000, 200)
    ]
    assert np.mean(verified_counts) < largest_share * 8000


def test_handles_edge_case_rows_few_candidates_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 3e30]),
        (3, [0.0, -1e-30]),
        (4, [-1.0, 0.0]),
        (5, [1.0] * 3),
    ]
    vectors = create_small_dataframe(
        spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)], SCHEMA
    )
    vectors = vectors.withColumns(
        {name: lit("x") for name in ("score", "rank", "shard", "block", "query_id")}
    )
    queries = vectors.filter("vec_id not in (2, 3, 4)")
    result = find_nearest_neighbours(
        queries, vectors, 5, CollisionSearch(tile_vectors=1)
    ).collect()
    assert sorted(result) == [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)]
    assert (
        find_nearest_neighbours(vectors.limit(0), vectors.limit(0), 5).collect() == []
    )
