"""Training data, prepared once and reused across all passes of one or more fits."""

from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc_nulls_last,
    avg,
    bit_xor,
    col,
    collect_set,
    lit,
    nanvl,
    posexplode,
    rint,
    stddev_pop,
    xxhash64,
)

from fitloom.models.blocks import Block, Blocks, block_count
from fitloom.models.boosting.candidates import is_run_start
from fitloom.models.boosting.objectives import Objective
from fitloom.models.boosting.trees import Ranked, to_feature_values
from fitloom.workspace import materialize_and_measure

# Features with up to about this many distinct values use dense histograms; the rest are aggregated over a sorted
# copy of the rows. Both methods evaluate every value and produce the same trees.
DENSE_VALUES = 1024

# Dense features are aggregated together as long as a block has at most this many combinations of their values.
MAX_PATTERNS = 1024

# Gradients, relative to the label scale, are quantised to multiples of this step, which is finer than single precision.
# Sums of up to a hundred million of them are exact, so models do not depend on partitioning or task order.
QUANTIZATION_STEP = 2.0**-26

# Block entries with one element per row. They are read only to precompute the samples for upcoming rounds.
ROW_ARRAYS = ("row_hashes", "row_groups", "row_targets")


@dataclass(frozen=True)
class Features:
    """A model's input columns.

    ``numeric`` columns may contain nulls, which splits treat as missing. Each ``indicators`` column is a
    compact one-hot encoding: it holds the level index of the active indicator, or null if none is set.
    The dict maps each such column to its number of levels.
    """

    numeric: tuple[str, ...] = ()
    indicators: dict[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.indicators]


@dataclass(frozen=True)
class BlockLayout:
    """Block metadata needed by tasks. Features are identified by index, with numeric features first.

    ``dense`` maps low-cardinality features to their distinct values; ``wide`` lists the high-cardinality features.
    """

    objective: Objective
    numeric_features: int
    dense: dict[int, np.ndarray]
    wide: tuple[int, ...]
    target_grid: float

    def is_numeric(self, feature: int) -> bool:
        return feature < self.numeric_features


class TrainingMatrix:
    """Labelled rows, cached in blocks. Use as a context manager.

    The rows are replicated once per wide feature and sorted by that feature. Each block can then evaluate
    its own value range and return only candidates for the best split, so no pass has to shuffle the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_id: str,
        label: str,
        features: Features,
        objective: Objective,
        fold: str | None = None,
    ):
        self.spark = rows.sparkSession
        self.features = features
        columns = [f"x{index}" for index in range(len(features.names))]
        labelled_df = rows.filter(col(label).isNotNull()).select(
            *(
                nanvl(col(name).cast("double"), lit(None)).alias(x)
                for name, x in zip(features.names, columns)
            ),
            col(label).cast("double").alias("label"),
            (col(fold) if fold else lit(1)).cast("tinyint").alias("fold"),
            xxhash64(row_id).alias("row_hash"),
        )
        rows, (count, mean, stddev, self.fingerprint, *distinct_counts) = (
            materialize_and_measure(
                labelled_df,
                F.count("*"),
                avg("label"),
                stddev_pop("label"),
                bit_xor(xxhash64("*")),
                *map(approx_count_distinct, columns[: len(features.numeric)]),
            )
        )
        if not count:
            raise ValueError("There are no labelled rows to train on.")
        self.base_score, scale = objective.start(mean, stddev)
        dense = _collect_distinct_values(
            rows,
            [index for index, n in enumerate(distinct_counts) if n <= DENSE_VALUES],
        )
        for index, num_levels in enumerate(
            features.indicators.values(), len(features.numeric)
        ):
            if num_levels <= DENSE_VALUES:
                dense[index] = np.arange(1.0, num_levels + 1)
        wide = tuple(index for index in range(len(columns)) if index not in dense)
        self.layout = BlockLayout(
            objective, len(features.numeric), dense, wide, QUANTIZATION_STEP * scale
        )
        self.blocks = Blocks.of(
            self._sorted_copies(rows, columns, count),
            partial(_group_by_cell, self.layout),
            ROW_ARRAYS,
        )
        self.blocks.aggregate(len, sum)

    def _sorted_copies(
        self, rows: DataFrame, columns: list[str], count: int
    ) -> DataFrame:
        """Replicate the rows for each wide feature, then range-partition and sort each copy by its feature.

        Rows with identical features end up adjacent, but a hot value or feature vector spans several blocks.
        """
        step = self.layout.target_grid
        targets = self.layout.objective.targets(col("label"))
        sort_keys = [columns[index] for index in self.layout.wide] or [lit(0.0)]
        exploded_df = rows.select(
            *columns,
            "fold",
            "row_hash",
            *(
                (rint((y - self.base_score) / step) * step).alias(f"y{output}")
                for output, y in enumerate(targets)
            ),
            xxhash64(*columns).alias("cell"),
            posexplode(array(*sort_keys)).alias("copy", "key"),
        )
        order = ["copy", asc_nulls_last("key"), "cell", "row_hash"]
        num_partitions = block_count(self.spark, count * len(sort_keys))
        return (
            exploded_df.repartitionByRange(num_partitions, *order)
            .sortWithinPartitions(*order)
            .drop("key", "cell")
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.blocks.__exit__(*exc_info)


def _collect_distinct_values(
    rows: DataFrame, features: list[int]
) -> dict[int, np.ndarray]:
    value_sets = (
        rows.agg(*(collect_set(f"x{index}") for index in features)).first()
        if features
        else ()
    )
    return {
        index: np.unique(to_feature_values(values))
        for index, values in zip(features, value_sets)
    }


class FeaturePatterns(NamedTuple):
    """Distinct combinations of ``codes`` for a group of dense features. Their histograms share one sum for each."""

    of_cells: np.ndarray
    size: int
    codes: dict[int, np.ndarray]


def _build_feature_patterns(
    codes: dict[int, np.ndarray], cells: int
) -> list[FeaturePatterns]:
    """Group features that largely determine each other, such as statistics for nested geographic areas."""
    groups = [FeaturePatterns(np.zeros(cells, np.uint8), 1, {})]

    def encode_patterns(keys: np.ndarray, features: list[int]) -> FeaturePatterns:
        _, first_indices, pattern_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        pattern_ids = pattern_ids.astype(np.min_scalar_type(len(first_indices)))
        return FeaturePatterns(
            pattern_ids,
            max(len(first_indices), 1),
            {n: codes[n][first_indices] for n in features},
        )

    for feature, feature_codes in codes.items():
        merged = encode_patterns(
            feature_codes * groups[-1].size + groups[-1].of_cells,
            [*groups[-1].codes, feature],
        )
        if merged.size <= MAX_PATTERNS:
            groups[-1] = merged
        else:
            groups.append(encode_patterns(feature_codes, [feature]))
    return groups


def _group_by_cell(layout: BlockLayout, rows: Block) -> Block:
    """Deduplicate rows into cells (distinct feature vectors), the finest grain that routing and histograms need.

    A group holds the rows of one (fold, cell) pair; groups are sorted by fold.
    The ``row_*`` arrays hold each row's hash, group and targets, and are used for sampling.
    Only the first copy's cells (``original_cells``) count towards totals and dense histograms.
    """
    values = to_feature_values(
        [rows[f"x{index}"] for index in range(len(layout.dense) + len(layout.wide))]
    )
    targets = np.array(
        [rows[f"y{output}"] for output in range(layout.objective.outputs)]
    )
    is_cell_start = is_run_start(rows["copy"], *values.view(np.int64))
    values, copy_ids = (
        np.ascontiguousarray(values[:, is_cell_start]),
        rows["copy"][is_cell_start],
    )
    sum_squares = np.bincount(rows["fold"], targets[0] ** 2 * (rows["copy"] == 0))
    group_keys = rows["fold"] * np.int64(len(copy_ids)) + np.cumsum(is_cell_start) - 1
    distinct_keys, group_ids = np.unique(group_keys, return_inverse=True)
    first_copy_size = copy_ids.searchsorted(1)
    codes = {
        n: distinct.searchsorted(values[n, :first_copy_size])
        for n, distinct in layout.dense.items()
    }

    def get_copy_slice(copy_id: int, feature: int) -> slice:
        """Return the slice of the copy's cells where the feature is not missing."""
        start = copy_ids.searchsorted(copy_id)
        return slice(
            start,
            start
            + np.count_nonzero((copy_ids == copy_id) & ~np.isnan(values[feature])),
        )

    return {
        "cells": Ranked.of(values),
        "original_cells": first_copy_size,
        "patterns": _build_feature_patterns(codes, first_copy_size),
        "sorted_copies": [get_copy_slice(*pair) for pair in enumerate(layout.wide)],
        "fold_bounds": distinct_keys.searchsorted(
            np.arange(len(sum_squares) + 1) * len(copy_ids)
        ),
        "group_cells": (distinct_keys % len(copy_ids)).astype(
            np.min_scalar_type(len(copy_ids))
        ),
        "group_sums": np.array(
            [np.bincount(group_ids, column) for column in (None, *targets)]
        ),
        "squares_by_fold": sum_squares,
        "row_hashes": rows["row_hash"].view(np.uint64),
        "row_groups": group_ids.astype(np.min_scalar_type(len(distinct_keys))),
        "row_targets": targets,
    }
