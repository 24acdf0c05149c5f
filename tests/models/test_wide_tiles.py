"""Tests for nearest-neighbour search within a tile of high-dimensional vectors."""

import numpy as np
import pyarrow as pa

from fitloom.models.neighbours import tiles


def test_high_dimensional_search_is_exact_without_bounding_box_pruning():
    points = np.random.default_rng(0).integers(0, 3, (900, 32)) / 3
    ids = np.arange(900)
    sq_radii = np.where(ids % 2, np.inf, 3.0)
    columns = dict.fromkeys(("id", "query", "label", "cell"), ids)
    table = pa.table(
        {
            **columns,
            "point": points.tolist(),
            "fold": ids % 3,
            "squared_radius": sq_radii,
        }
    )
    assert len(list(tiles._prune_examples(points, sq_radii, points, ids, ids, 5))) == 1
    for query_id, actual in enumerate(
        tiles.search_tile(5, table, table)["neighbours"].to_pylist()
    ):
        sq_dist = np.cumsum((points - points[query_id]) ** 2, axis=1)[:, -1]
        eligible = ids[(ids % 3 != query_id % 3) & (sq_dist <= sq_radii[query_id])]
        assert [(row["squared_distance"], row["id"]) for row in actual] == sorted(
            zip(sq_dist[eligible], eligible)
        )[:5]
