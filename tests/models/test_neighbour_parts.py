"""Test how comparisons of high-dimensional vectors are partitioned across tasks."""

import numpy as np

from fitloom.models.neighbours import NeighbourSearch, VoronoiCells, search


def test_queries_in_skewed_tile_are_partitioned(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(600, 16)).tolist()
    records = [(i, point, i % 3, 0) for i, point in enumerate(points)]
    df = spark.createDataFrame(
        records, "id bigint, point array<double>, fold int, label int"
    )
    expected = NeighbourSearch(df, df, 5, VoronoiCells).with_recall(0.9).collect()
    original_search = search.search_tile

    def search_with_pair_limit(k, queries, examples):
        if len(queries) * len(examples) > 10_000:
            raise ValueError("This part is too much work.")
        return original_search(k, queries, examples)

    monkeypatch.setattr(search, "PAIRS_PER_PART", 5000)
    monkeypatch.setattr(search, "search_tile", search_with_pair_limit)
    assert sorted(
        NeighbourSearch(df, df, 5, VoronoiCells).with_recall(0.9).collect()
    ) == sorted(expected)
