"""Bootstrap sampling. Samples are drawn inside the tasks that read the training rows and are never materialized."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.models.blocks import MIN_BLOCK_ROWS, block_count
from fitloom.models.forest.spec import ForestSpec, bootstrap_weights
from fitloom.models.forest.subtrees import feature_matrix
from fitloom.workspace import materialize


def prepare_training_rows(
    training_df: DataFrame, spec: ForestSpec, row_count: int
) -> DataFrame:
    """Materialize the features, label and ``_key``, sorted so that rows with identical features are adjacent.

    Including ``_key`` in the range partitioning lets a skewed group of duplicates span several partitions.
    """
    keyed_df = training_df.select(
        *spec.features, spec.label, spec.row_key().alias("_key")
    )
    return materialize(sort_by_features(keyed_df, spec, row_count, "_key"))


def sort_by_features(
    rows: DataFrame, spec: ForestSpec, row_count: int, *tiebreakers: str
) -> DataFrame:
    """Range-partition and sort by features, using few partitions because each chunk adds overhead for every tree."""
    num_partitions = block_count(
        rows.sparkSession, row_count, math.ceil(MIN_BLOCK_ROWS / spec.trees)
    )
    return rows.repartitionByRange(
        num_partitions, *spec.features, *tiebreakers
    ).sortWithinPartitions(*spec.features, *tiebreakers)


class CaseBatch:
    """A chunk of ``prepare_training_rows`` output.

    With ``merge_duplicates``, adjacent rows with identical features are merged into one case.
    """

    def __init__(self, spec: ForestSpec, merge_duplicates: bool, rows: pa.Table):
        values = feature_matrix(rows, spec)
        is_first = np.ones(len(rows), bool)
        if merge_duplicates:
            is_first[1:] = (values[:, 1:] != values[:, :-1]).any(axis=0)
        self.features = rows.select(spec.features).filter(is_first)
        self.values = values.compress(is_first, axis=1)
        self._of_rows = np.cumsum(is_first) - 1
        self._keys = rows["_key"].to_numpy()
        self._labels = rows[spec.label].to_numpy()

    def sample(self, tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the tree's in-bag cases, and the total and positive-label weights of every case."""
        row_weights = bootstrap_weights(self._keys, tree)
        weight, positives = (
            np.bincount(self._of_rows, column)
            for column in (row_weights, row_weights * self._labels)
        )
        return np.flatnonzero(weight > 0), weight, positives
