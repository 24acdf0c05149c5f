"""Random forest configuration and deterministic bootstrap sampling."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, sequence

from fitloom.models.draws import keyed_hash, xxhash64

# A node is identified by its tree and its path from the root, such as "LRL".
NODE_COLUMNS = ("tree", "path")

# The Poisson(1) CDF up to double precision, scaled to the range of a signed 64-bit hash.
_POISSON_CDF_THRESHOLDS = [
    int(cdf * 2**64) - 2**63
    for cdf in accumulate(math.exp(-1) / math.factorial(k) for k in range(16))
]


@dataclass(frozen=True)
class ForestSpec:
    """Input columns and hyperparameters of a random forest.

    Features must be numeric and non-null. Those in ``unordered`` are categorical and hold non-negative codes.

    A node with at most ``node_size`` sampled rows is not split. ``task_rows`` only controls where the
    work runs: a node with more rows than that is split by Spark aggregations.

    Distributed and local splits follow the same rules. Candidate features are sampled using the node's key.
    The threshold is the midpoint between two of the node's values. Ties are broken by feature sampling order,
    then by split position. A leaf with tied votes predicts true if its tree number plus its depth is odd.
    """

    row_id: str
    label: str
    features: tuple[str, ...]
    unordered: tuple[str, ...]
    trees: int
    features_per_split: int
    node_size: int = 1
    seed: int = 0
    task_rows: int = 500_000

    def __post_init__(self):
        if self.trees < 1 or not 1 <= self.features_per_split <= len(self.features):
            raise ValueError(
                "A forest needs a tree, and from one to all of its features to try per split."
            )

    @property
    def unordered_numbers(self) -> list[int]:
        return [self.features.index(name) for name in self.unordered]

    def node_key(self, tree: int, path: str) -> np.ndarray:
        """Return a node's random key as a one-element array. The key depends only on the seed, tree and path."""
        key = keyed_hash(np.array([tree]), np.uint64(self.seed))
        for direction in path:
            key = child_keys(key)[["LR".index(direction)]]
        return key

    def tried_features(self, node_keys: np.ndarray) -> np.ndarray:
        """Return the indices of each node's candidate features, in sampling order."""
        hashes = keyed_hash(np.arange(len(self.features)), ~node_keys[:, None])
        return hashes.argsort(axis=1)[:, : self.features_per_split]

    def per_tree(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per tree, adding a 1-based ``tree`` column."""
        return df.withColumn("tree", explode(sequence(lit(1), lit(self.trees))))

    def is_out_of_bag(self, tree: Column) -> Column:
        """Return whether ``times_drawn`` is 0 for the given tree."""
        return (
            F.xxhash64(lit(self.seed), self.row_id, tree) < _POISSON_CDF_THRESHOLDS[0]
        )

    def times_drawn(self) -> Column:
        """Return a row's count in its tree's bootstrap sample, as a deterministic, hash-based Poisson(1) draw."""
        hash_expr = f"xxhash64({self.seed}, `{self.row_id}`, tree)"
        when_clauses = " ".join(
            f"when {hash_expr} < {threshold} then {count}"
            for count, threshold in enumerate(_POISSON_CDF_THRESHOLDS)
        )
        return expr(f"case {when_clauses} else {len(_POISSON_CDF_THRESHOLDS)} end")

    def row_key(self, *salts: str) -> Column:
        """Hash the salts, seed and row ID into a key that tasks combine with a tree number."""
        return F.xxhash64(*map(lit, salts), lit(self.seed), self.row_id)


def bootstrap_weights(row_keys: np.ndarray, tree: int) -> np.ndarray:
    """Compute ``times_drawn`` in NumPy for an array of ``row_key`` values."""
    hashes = xxhash64(row_keys, tree)
    weights = sum(
        (hashes >= threshold).view(np.uint8)
        for threshold in _POISSON_CDF_THRESHOLDS[:4]
    )
    tail_indices = np.flatnonzero(weights == 4)
    weights[tail_indices] = np.searchsorted(
        _POISSON_CDF_THRESHOLDS, hashes[tail_indices], "right"
    )
    return weights


def child_keys(parent_keys: np.ndarray) -> np.ndarray:
    """Return the keys of each node's left and right children, interleaved."""
    return keyed_hash(np.array([1, 2]), parent_keys[:, None]).ravel()


def gini_decrease(left_positives, left_weight, positives, weight):
    """Return a split's decrease in Gini impurity, weighted by row count. Accepts Spark columns or NumPy arrays."""
    right_positives = positives - left_positives
    right_weight = weight - left_weight
    rate_diff = left_positives / left_weight - right_positives / right_weight
    return 2 * rate_diff * rate_diff * (left_weight * right_weight / weight)
