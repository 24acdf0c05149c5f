"""Split finding for high-cardinality numeric and indicator features, without collecting all their values.

Split gain is a convex function of the gradient and weight sums in the yes branch. Among splits
known to be valid, the best is therefore a vertex of the convex hull of those points, regardless
of the data in other blocks, so tasks can prune the rest. Splits that could still violate
``min_child_weight`` are excluded from the hull so that they cannot eliminate valid candidates.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

# A node with more split points than this in one block is pre-filtered on its own, before computing all nodes' hulls.
MANY_CUTS = 256
ROUNDING_MARGIN = 1e-12

# Up to this many nodes, scanning the cells once per node is faster than sorting them by node.
SCANNED_NODES = 4


class Runs(NamedTuple):
    """Gradient and weight sums per node and value range (``low`` to ``high``), sorted by node and value."""

    node: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gradient: np.ndarray
    weight: np.ndarray

    @classmethod
    def joined(cls, parts: list["Runs"]) -> "Runs":
        """Concatenate runs from consecutive value ranges, merging runs that share a boundary value."""
        runs = cls(*map(np.concatenate, zip(*parts)))
        runs = runs.take(np.argsort(runs.node, kind="stable"))
        is_start = is_run_start(runs.node)
        is_start[1:] |= runs.low[1:] != runs.high[:-1]
        return runs.fused(is_start)

    def take(self, indices: np.ndarray) -> "Runs":
        return Runs(*(column[indices] for column in self))

    def fused(self, is_start: np.ndarray) -> "Runs":
        """Merge each run into the previous one unless it is flagged in ``is_start``."""
        starts = np.flatnonzero(is_start)
        is_end = np.roll(is_start, -1)
        sums = (
            np.add.reduceat(column, starts) for column in (self.gradient, self.weight)
        )
        return Runs(self.node[starts], self.low[starts], self.high[is_end], *sums)

    def running_sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's inclusive cumulative (gradient, weight) within its node, and that node's totals."""
        sums = np.zeros((2, len(self.node) + 1))
        np.cumsum([self.gradient, self.weight], axis=1, out=sums[:, 1:])
        bounds = np.append(np.flatnonzero(is_run_start(self.node)), len(self.node))
        offsets = sums[:, bounds]
        lengths = np.diff(bounds)
        return sums[:, 1:] - offsets[:, :-1].repeat(lengths, axis=1), np.diff(
            offsets
        ).repeat(lengths, axis=1)


class Candidates(NamedTuple):
    """One feature's candidate runs across adjacent blocks, with the ``min_child_weight`` of each open node."""

    runs: Runs
    is_numeric: bool
    min_weights: np.ndarray

    def pruned(self) -> "Candidates":
        if not len(self.runs.node):
            return self
        prune = _prune_thresholds if self.is_numeric else _prune_indicators
        return self._replace(runs=prune(self.runs, self.min_weights[self.runs.node]))

    @classmethod
    def merge(cls, parts: list["Candidates"]) -> "Candidates":
        return (
            parts[0]._replace(runs=Runs.joined([part.runs for part in parts])).pruned()
        )


def threshold_runs(
    node: np.ndarray,
    value: np.ndarray,
    gradient: np.ndarray,
    weight: np.ndarray,
    min_weight: float,
) -> Runs:
    """Aggregate cells sorted by value into runs, pruning most suboptimal split points. Node 0 is excluded."""
    if (max_node := int(node.max(initial=0))) <= SCANNED_NODES:
        indices_by_node = [
            (node == node_id).nonzero()[0] for node_id in range(1, max(max_node, 1) + 1)
        ]
        order = np.concatenate(indices_by_node)
        sizes = list(map(len, indices_by_node))
    else:
        order = np.argsort(node, kind="stable")[np.count_nonzero(node == 0) :]
        sizes = np.bincount(node)[1:]
    bounds = np.cumsum([0, *sizes])
    sums = np.empty(len(node), complex)
    sums.real, sums.imag = weight, gradient
    value, sums = value[order], sums[order].cumsum()
    is_run_end = np.ones(len(order), bool)
    is_run_end[:-1] = value[1:] != value[:-1]
    is_run_end[bounds[bounds > 0] - 1] = True
    weight = sums.real.copy()
    min_weight = max(min_weight, 0)
    for start, stop in pairwise(bounds.tolist()):
        if stop - start > MANY_CUTS:
            first_valid = weight.searchsorted(
                (weight[start - 1] if start else 0) + min_weight, "right"
            )
            valid = slice(
                first_valid, weight.searchsorted(weight[stop - 1] - min_weight)
            )
            if is_run_end[valid].any():
                is_run_end[valid] = _may_be_hull_vertex(
                    weight[valid], sums.imag[valid], is_run_end[valid]
                )
    ends = np.flatnonzero(is_run_end)
    starts = np.append(0, ends + 1)[:-1]
    sums = sums[ends]
    sums[1:] -= sums[:-1]
    return Runs(
        bounds.searchsorted(ends, "right"),
        value[starts],
        value[ends],
        sums.imag,
        sums.real,
    )


def _may_be_hull_vertex(
    x: np.ndarray, y: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Flag possible convex hull vertices among points sorted by x.

    Relative to the chord between the endpoints, a vertex lies further out than all earlier or all later points.
    """
    slope = (y[-1] - y[0]) / (x[-1] - x[0] or 1.0)
    height = y - slope * x
    keep_mask = np.zeros(len(x), bool)
    height[(~is_candidate).nonzero()] = np.nan
    min_height = np.fmin.reduce(height)
    max_height = np.fmax.reduce(height)
    tolerance = ROUNDING_MARGIN * (
        abs(slope) * x[-1] + abs(min_height) + abs(max_height)
    )
    endpoints = height[[is_candidate.argmax(), -1 - is_candidate[::-1].argmax()]]
    for sign, is_outside in (
        (1, height <= endpoints.max() + tolerance),
        (-1, height >= endpoints.min() - tolerance),
    ):
        outside = is_outside.nonzero()[0]
        signed_height = sign * height[outside]
        extremum = signed_height.argmin()
        for part in (slice(extremum + 1), slice(None, extremum, -1)):
            keep_mask[
                outside[part][
                    signed_height[part]
                    <= np.fmin.accumulate(signed_height[part]) + tolerance
                ]
            ] = True
    return keep_mask


def _prune_thresholds(runs: Runs, min_weight: np.ndarray) -> Runs:
    """Merge adjacent runs unless the best split point could lie between them."""
    (gradient, weight), (_, total_weight) = runs.running_sums()
    is_run_end = np.minimum(weight, total_weight - weight) <= min_weight
    is_run_end[
        _convex_hull_vertices(runs.node, weight, gradient, np.flatnonzero(~is_run_end))
    ] = True
    return runs.fused(np.roll(is_run_end, 1))


def _prune_indicators(runs: Runs, min_weight: np.ndarray) -> Runs:
    """Keep the boundary levels, which may span other blocks, and the complete levels that could be the best split.

    Among levels that meet ``min_weight``, only the one with the largest weight can leave the no branch below it.
    """
    keep_mask = (runs.low == runs.low.min()) | (runs.low == runs.low.max())
    node, x, y = runs.node, runs.weight, runs.gradient
    order = np.flatnonzero(~keep_mask & (x >= min_weight))
    order = order[~_is_enclosed(node[order], x[order], y[order])]
    order = order[np.lexsort((y[order], x[order], node[order]))]
    order = order[is_run_start(node[order], x[order], y[order])]
    is_max_weight = np.roll(is_run_start(node[order]), -1)
    keep_mask[order[is_max_weight]] = keep_mask[
        _convex_hull_vertices(node, x, y, order[~is_max_weight])
    ] = True
    return runs.take(keep_mask)


def _is_enclosed(node: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Flag points with higher and lower points of the same node on both sides, bucketing by x to avoid a sort.

    A node's last bucket is never used as a bound, since it holds the level with the largest weight. The first bucket
    holds only the points with minimum x, the bulk of a long tail, and is bounded by its own highest and lowest points.
    """
    if len(x) <= MANY_CUTS:
        return np.zeros(len(x), bool)
    bucket = np.frexp(x * x)[1] + (x > x.min())
    bucket -= bucket.min()
    shape = node.max() + 1, bucket.max() + 3
    flat_index = node * shape[1] + bucket + 1
    is_enclosed = np.ones(len(x), bool)
    last_bucket = np.zeros(shape[0], np.intp)
    np.maximum.at(last_bucket, node, flat_index)
    for signed_y in (y, -y):
        maxima = np.full(shape, -np.inf)
        np.maximum.at(maxima.ravel(), flat_index, signed_y)
        maxima.ravel()[last_bucket] = -np.inf
        prefix_max = np.maximum.accumulate(maxima, 1)
        suffix_max = np.maximum.accumulate(maxima[:, ::-1], 1)[:, ::-1]
        limits = np.minimum(np.roll(prefix_max, 1, 1), np.roll(suffix_max, -1, 1))
        limits[:, 1] = maxima[:, 1]
        is_enclosed &= signed_y < limits.take(flat_index)
    return is_enclosed


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def _convex_hull_vertices(
    node: np.ndarray, x: np.ndarray, y: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the indices of each node's hull vertices. ``order`` must list distinct points sorted by node, x and y.

    The upper hull is computed as the lower hull of the mirrored points. Points with lower points on both sides are
    dropped first. Each iteration then removes all non-convex vertices at once, until none remain.
    """
    chain = np.concatenate([node[order], node[order] + node[-1] + 1])
    height = np.concatenate([y[order], -y[order]])
    chain_offset = chain * (4 * height.max(initial=0) + 1)
    forward = height - chain_offset
    backward = (height + chain_offset)[::-1]
    keep = (
        (forward <= np.minimum.accumulate(forward))
        | (backward <= np.minimum.accumulate(backward))[::-1]
    ).nonzero()
    chain = chain[keep]
    vertices = np.concatenate([order, order])[keep]
    points = x[vertices] + 1j * height[keep]
    while len(vertices) > 2:
        edges = points[1:] - points[:-1]
        keep_mask = np.ones(len(vertices), bool)
        keep_mask[1:-1] = ((edges[:-1].conj() * edges[1:]).imag > 0) | (
            chain[:-2] != chain[2:]
        )
        if len(keep := keep_mask.nonzero()[0]) == len(vertices):
            break
        chain = chain[keep]
        points = points[keep]
        vertices = vertices[keep]
    return vertices
