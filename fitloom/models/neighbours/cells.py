"""Two spatial partitioners that produce cells with similar row counts, fitted on a bounded sample.

The sample only affects load balancing, never exact results. ``home`` returns each point's cell.
``within`` returns (point, cell) pairs, ordered by point, for all cells that a search ball may intersect.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fitloom.models.blocks import Block, Blocks, add_up, block_count
from fitloom.models.neighbours.tiles import point_matrix

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoxCells:
    """Partitions low-dimensional data into the leaves of a k-d tree.

    The upper levels split at sample medians; node i has children 2i and 2i + 1. If more cells are
    needed than a bounded sample supports, the boxes are already small enough to have roughly uniform
    density, so ``halvings`` additional levels split them at their midpoints.
    """

    axes: np.ndarray
    planes: np.ndarray
    boxes: np.ndarray
    halvings: int

    ROWS_PER_CELL = 5_000
    MIN_CELLS, MAX_SAMPLED_CELLS = 16, 2**16

    @classmethod
    def fit(cls, sample_df: DataFrame, cells: int) -> "BoxCells":
        return cls.of(
            point_matrix(sample_df.toArrow().sort_by("_draw")["point"]), cells
        )

    @classmethod
    def of(cls, sample: np.ndarray, cells: int) -> "BoxCells":
        num_leaves = 2 ** math.ceil(math.log2(min(cells, cls.MAX_SAMPLED_CELLS)))
        axes = np.zeros(num_leaves, int)
        planes = np.full(num_leaves, np.inf)
        points_by_node = {1: sample}
        for node in range(1, num_leaves):
            points = points_by_node.pop(node)
            if len(points):
                p10, median, p90 = np.sort(points, axis=0)[
                    np.array([1, 5, 9]) * len(points) // 10
                ]
                axes[node] = (p90 - p10).argmax()
                planes[node] = median[axes[node]]
            is_right = points[:, axes[node]] >= planes[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        leaf_points = (
            points if len(points) else sample[:1] for points in points_by_node.values()
        )
        boxes = np.array(
            [(points.min(axis=0), points.max(axis=0)) for points in leaf_points]
        )
        return cls(
            axes, planes, boxes, max(0, math.ceil(math.log2(cells / num_leaves)))
        )

    def home(self, points: np.ndarray) -> np.ndarray:
        return self.within(points, np.full(len(points), -1.0))[1]

    def within(self, points: np.ndarray, squared_radii: np.ndarray) -> Pairs:
        def select_branches(
            rows: np.ndarray, axes: np.ndarray, planes: np.ndarray
        ) -> Pairs:
            """Route each row to the left (0) or right (1) child, or to both if its search ball crosses the split."""
            offset = points[rows, axes] - planes
            crosses = offset * offset <= squared_radii[rows]
            return np.nonzero(
                np.column_stack([crosses | (offset < 0), crosses | (offset >= 0)])
            )

        rows, nodes = np.arange(len(points)), np.ones(len(points), int)
        for _ in range(len(self.axes).bit_length() - 1):
            parent, branch = select_branches(rows, self.axes[nodes], self.planes[nodes])
            rows, nodes = rows[parent], 2 * nodes[parent] + branch
        cells = nodes - len(self.axes)
        boxes = self.boxes[cells]
        for _ in range(self.halvings):
            axes = (boxes[:, 1] - boxes[:, 0]).argmax(axis=1)
            planes = (boxes[np.arange(len(rows)), :, axes] / 2).sum(axis=1)
            parent, branch = select_branches(rows, axes, planes)
            rows, cells, boxes = rows[parent], 2 * cells[parent] + branch, boxes[parent]
            boxes[np.arange(len(rows)), 1 - branch, axes[parent]] = planes[parent]
        return rows, cells


@dataclass(frozen=True)
class VoronoiCells:
    """Partitions high-dimensional data by nearest k-means centroid.

    In high dimensions each query is replicated to many cells, so cells are as large as a task allows.
    """

    centres: np.ndarray

    ROWS_PER_CELL = 100_000
    MIN_CELLS, MAX_SAMPLED_CELLS = 16, 2**14
    LLOYD_ROUNDS = 5
    ROUNDING_MARGIN = 1e-9
    CHUNK_ROWS = 256
    CELLS_PER_BLOCK = 1000

    @classmethod
    def fit(cls, sample_df: DataFrame, cells: int) -> "VoronoiCells":
        """Fit centroids with Lloyd's algorithm. Executors keep the sample and return only per-centroid sums."""
        cells = min(cells, cls.MAX_SAMPLED_CELLS)
        partitioner = cls(
            point_matrix(sample_df.orderBy("_draw").limit(cells).toArrow()["point"])
        )
        partitioned_df = sample_df.repartition(
            block_count(sample_df.sparkSession, cells, cls.CELLS_PER_BLOCK), "_draw"
        )
        with Blocks.of(
            partitioned_df.sortWithinPartitions("_draw"),
            lambda rows: {"point": np.stack(rows["point"])},
        ) as blocks:
            for _ in range(cls.LLOYD_ROUNDS):
                counts, *sums = blocks.aggregate(partitioner._sums_per_centre, add_up)
                partitioner = cls(
                    np.column_stack(sums)[counts > 0] / counts[counts > 0, None]
                )
        return partitioner

    def _sums_per_centre(self, block: Block) -> np.ndarray:
        cell_ids = self.home(block["point"])
        return np.array(
            [
                np.bincount(cell_ids, column, len(self.centres))
                for column in (None, *block["point"].T)
            ]
        )

    def _squared_distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return squared point-to-centroid distances and a conservative bound on their rounding errors."""
        norms = (points**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1)
        return norms - 2 * points @ self.centres.T, self.ROUNDING_MARGIN * norms

    def _chunks(self, points: np.ndarray) -> list[slice]:
        return [
            slice(start, start + self.CHUNK_ROWS)
            for start in range(0, len(points), self.CHUNK_ROWS)
        ]

    def home(self, points: np.ndarray) -> np.ndarray:
        nearest = [
            self._squared_distances(points[chunk])[0].argmin(axis=1)
            for chunk in self._chunks(points)
        ]
        return np.concatenate(nearest)

    def closest(self, points: np.ndarray, num_cells: int) -> np.ndarray:
        """Return the ``num_cells`` nearest cells for each point, ordered by centroid distance."""
        ranked = (
            self._squared_distances(points[chunk])[0].argsort(axis=1)
            for chunk in self._chunks(points)
        )
        return np.concatenate(
            [cells[:, :num_cells].astype(np.int32) for cells in ranked]
        )

    def within(self, points: np.ndarray, squared_radii: np.ndarray) -> Pairs:
        """Find candidate cells: a search ball must cross the bisector between its own cell and the candidate."""
        candidate_masks = []
        for chunk in self._chunks(points):
            sq_distances, error = self._squared_distances(points[chunk])
            centroid_sq_distances, centroid_error = self._squared_distances(
                self.centres[sq_distances.argmin(axis=1)]
            )
            with np.errstate(invalid="ignore"):
                threshold = (
                    2
                    * np.sqrt(
                        squared_radii[chunk, None]
                        * (centroid_sq_distances + centroid_error)
                    )
                    + error
                    + centroid_error
                )
            candidate_masks.append(
                ~(sq_distances - sq_distances.min(axis=1, keepdims=True) > threshold)
            )
        return np.nonzero(np.concatenate(candidate_masks))
