"""Exact k-nearest-neighbour search, within one task, of a batch of queries against one bounded tile of examples."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

QUERIES_PER_STEP = 96
ROUNDING_MARGIN = 1e-12

# Above this many dimensions, bounding-box pruning removes almost nothing and costs more than the search.
BOXED_DIMENSIONS = 8

# Bound the k-th distance with the minima of this many groups per neighbour, to avoid a full top-k selection.
GROUPS_PER_NEIGHBOUR = 8


def point_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(len(points), -1)


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array | np.ndarray, num_groups: int
) -> pa.ListArray:
    """Return one list per group id from 0 to ``num_groups - 1``. ``values`` must be sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)), values
    )


def search_tile(k: int, queries: pa.Table, examples: pa.Table) -> pa.Table:
    """Find each query's ``k`` nearest out-of-fold examples within its ``squared_radius``, breaking ties by id."""
    examples = examples.sort_by("id")
    points = point_matrix(queries["point"])
    example_points = point_matrix(examples["point"])
    folds = queries["fold"].to_numpy()
    example_folds = examples["fold"].to_numpy()
    radii = queries["squared_radius"].to_numpy()
    matches = []
    with np.errstate(over="ignore", invalid="ignore"):
        for fold in np.unique(folds):
            fold_queries, eligible = np.flatnonzero(folds == fold), np.flatnonzero(
                example_folds != fold
            )
            for batch, candidates in _prune_examples(
                points, radii, example_points, fold_queries, eligible, k
            ):
                for rows, cols in _iter_candidate_pairs(
                    points[batch], radii[batch], example_points[candidates], k
                ):
                    matches.append(
                        _select_nearest(
                            points,
                            radii,
                            example_points,
                            batch[rows],
                            candidates[cols],
                            k,
                        )
                    )
    query_idx, example_idx, sq_dists = map(np.concatenate, zip(*matches))
    order = np.argsort(query_idx, kind="stable")
    selected = examples.select(["id", "label", "cell"]).take(example_idx[order])
    neighbours = selected.add_column(
        0, "squared_distance", pa.array(sq_dists[order])
    ).to_struct_array()
    return queries.select(["query"]).append_column(
        "neighbours",
        group_into_lists(query_idx[order], neighbours.combine_chunks(), len(queries)),
    )


def _prune_examples(
    points: np.ndarray,
    radii: np.ndarray,
    examples: np.ndarray,
    query_idx: np.ndarray,
    example_idx: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively bisect the queries, pruning examples that are too far from each half's bounding box."""
    if points.shape[1] > BOXED_DIMENSIONS:
        yield query_idx, example_idx
        return
    box_min = points[query_idx].min(axis=0)
    box_max = points[query_idx].max(axis=0)
    if len(example_idx) > k:
        below = box_min - examples[example_idx]
        above = examples[example_idx] - box_max
        min_sq_dists = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=1)
        max_sq_dists = (np.minimum(below, above) ** 2).sum(axis=1)
        cutoff = min(np.partition(max_sq_dists, k - 1)[k - 1], radii[query_idx].max())
        example_idx = example_idx[min_sq_dists <= cutoff * (1 + ROUNDING_MARGIN)]
    if len(query_idx) <= QUERIES_PER_STEP:
        yield query_idx, example_idx
        return
    for half in np.array_split(
        query_idx[np.argsort(points[query_idx, (box_max - box_min).argmax()])], 2
    ):
        yield from _prune_examples(points, radii, examples, half, example_idx, k)


def _iter_candidate_pairs(
    points: np.ndarray, radii: np.ndarray, examples: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield candidate (query, example) index pairs per query batch, prefiltered by matrix-product distances."""
    centre = np.sort(points, axis=0)[len(points) // 2]
    points = points - centre
    examples = examples - centre
    norms = (points**2).sum(axis=1)
    example_norms = (examples**2).sum(axis=1)
    points = np.column_stack([-2 * points, np.ones(len(points))])
    examples = np.column_stack([examples, example_norms])
    margins = ROUNDING_MARGIN * (norms + example_norms.max(initial=0))
    group_size = max(len(examples) // (GROUPS_PER_NEIGHBOUR * k), 1)
    num_grouped = len(examples) - len(examples) % group_size
    for start in range(0, len(points), QUERIES_PER_STEP):
        batch = slice(start, start + QUERIES_PER_STEP)

        # Both values are squared distances minus the query's squared norm.
        estimates = points[batch] @ examples.T
        cutoff = radii[batch] - norms[batch]
        if len(examples) > k:
            group_minima = (
                estimates[:, :num_grouped]
                .reshape(len(estimates), group_size, -1)
                .min(axis=1)
            )
            cutoff = np.fmin(
                np.partition(group_minima, k - 1, axis=1)[:, k - 1], cutoff
            )
        rows, cols = np.divmod(
            np.flatnonzero(~(estimates > (cutoff + margins[batch])[:, None])),
            len(examples),
        )
        yield start + rows, cols


def _select_nearest(
    points: np.ndarray,
    radii: np.ndarray,
    examples: np.ndarray,
    query_idx: np.ndarray,
    example_idx: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Keep each query's ``k`` nearest candidates within its radius, using squared distances summed term by term."""
    sq_dists = np.cumsum((points[query_idx] - examples[example_idx]) ** 2, axis=1)[
        :, -1
    ]
    order = np.lexsort((sq_dists, query_idx))
    query_idx = query_idx[order]
    example_idx = example_idx[order]
    sq_dists = sq_dists[order]
    mask = (np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k) & (
        sq_dists <= radii[query_idx]
    )
    return query_idx[mask], example_idx[mask], sq_dists[mask]
