"""Training and scoring of subtrees whose root node is small enough for a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitloom.models.forest.spec import ForestSpec, child_keys, gini_decrease

LEAF = -1

# Each category routed left is packed into one integer: node ID in the high bits, category code in the low bits.
LEVEL_BITS = 40

SUBTREE_SCHEMA = (
    "tree int, path string, feature array<int>, split_point array<double>, left_child array<int>, "
    "vote array<boolean>, gain array<double>, left_levels array<bigint>"
)


class Subtree(NamedTuple):
    """A subtree stored as per-node arrays in breadth-first order, plus one sorted ``left_levels`` array for all nodes.

    A right child directly follows its left sibling. Categorical splits have a NaN split point.
    """

    feature: np.ndarray
    split_point: np.ndarray
    left_child: np.ndarray
    vote: np.ndarray
    gain: np.ndarray
    left_levels: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, row_index: int) -> "Subtree":
        return cls(
            *(
                table[name][row_index].values.to_numpy(zero_copy_only=False)
                for name in cls._fields
            )
        )

    def goes_right(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        thresholds = self.split_point[nodes]
        is_right = values > thresholds
        categorical_indices = np.flatnonzero(np.isnan(thresholds))
        keys = (nodes[categorical_indices] << LEVEL_BITS) + values[
            categorical_indices
        ].astype(np.int64)
        is_right[categorical_indices] = (
            self.left_levels.take(self.left_levels.searchsorted(keys), mode="clip")
            != keys
        )
        return is_right

    def descend(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices that reach each depth, and their nodes. Rows stay grouped by node for cache locality."""
        row_count = values.shape[1]
        flat_values = values.T.ravel()
        rows = np.arange(row_count)
        nodes = np.zeros(row_count, np.int64)
        while len(rows):
            yield rows, nodes
            feature = self.feature[nodes]
            if len(non_leaf := np.flatnonzero(feature != LEAF)) < len(rows):
                rows = rows[non_leaf]
                nodes = nodes[non_leaf]
                feature = feature[non_leaf]
            is_right = self.goes_right(nodes, flat_values[rows * len(values) + feature])
            order = np.concatenate(
                [np.flatnonzero(~is_right), np.flatnonzero(is_right)]
            )
            rows = rows[order]
            nodes = (self.left_child[nodes] + is_right)[order].astype(np.int64)

    def votes(self, values: np.ndarray) -> np.ndarray:
        leaves = np.zeros(values.shape[1], np.int64)
        for rows, nodes in self.descend(values):
            leaves[rows] = nodes
        return self.vote[leaves]


def feature_matrix(table: pa.Table, spec: ForestSpec) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in spec.features], float)


def ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each value's dense rank. Dictionary encoding avoids sorting duplicates."""
    encoded = pa.array(values).dictionary_encode()
    distinct_values, ranks = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return distinct_values, ranks.take(encoded.indices.to_numpy())


def grow_subtree(spec: ForestSpec, tree: int, path: str, sample: pa.Table) -> pa.Table:
    """Grow a subtree level by level from one node's sampled rows. The result does not depend on row order."""
    builder = _SubtreeBuilder(spec, tree, path, sample)
    levels = []
    while len(builder.totals):
        levels.append(builder.split_level())
    arrays = {
        name: np.concatenate(level_arrays)
        for name, level_arrays in zip(Subtree._fields, zip(*levels))
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table(
        {"tree": pa.array([tree], pa.int32()), "path": [path], **list_columns}
    )


class _CandidateCuts(NamedTuple):
    """Candidate splits, with one entry per trial and distinct value. A trial is one candidate feature at one node.

    Entries are ordered so that a split sends a prefix of its trial left. ``left`` is the trial's cumulative sum
    through the entry. The entry's row indices are the ``size`` elements of ``rows`` ending at index ``last``.
    """

    trial: np.ndarray
    left: np.ndarray
    last: np.ndarray
    size: np.ndarray
    rows: np.ndarray


class _SubtreeBuilder:
    """NumPy implementation of the split search in ``trunk``.

    Sums are complex numbers, with weight as the real part and positives as the imaginary part. ``totals`` holds
    the sums of the current level's nodes. ``rows`` holds the row indices of the splittable nodes, grouped by node.
    """

    def __init__(self, spec: ForestSpec, tree: int, path: str, sample: pa.Table):
        self.spec = spec
        self.keys = spec.node_key(tree, path)
        self.tied_vote = (tree + len(path)) % 2
        self.sums = sample["weight"].to_numpy() + 1j * sample["positives"].to_numpy()
        self.values = feature_matrix(sample, spec)
        self.is_unordered = np.isin(spec.features, spec.unordered)
        ranks = np.column_stack([ranked(column)[1] for column in self.values]).ravel()
        self.ranks = ranks.astype(np.min_scalar_type(ranks.max()))
        self.rank_bits = int(ranks.max()).bit_length()
        self.rows = np.arange(len(sample))
        self.sizes = np.array([len(sample)])
        self.totals = self.sums.sum(keepdims=True)
        self.first_id = 0

    def _may_split(self, totals: np.ndarray) -> np.ndarray:
        return (
            (totals.real > self.spec.node_size)
            & (totals.imag > 0)
            & (totals.imag < totals.real)
        )

    def split_level(self) -> Subtree:
        """Split the current level's nodes and advance to their children."""
        num_nodes = len(self.totals)
        vote = 2 * self.totals.imag + self.tied_vote > self.totals.real
        feature = np.full(num_nodes, LEAF, np.int32)
        split_point = np.full(num_nodes, np.nan)
        gain = np.zeros(num_nodes)
        if len(nodes := np.flatnonzero(self._may_split(self.totals))):
            nodes, features, thresholds, gains, left_levels = self._split(nodes)
            feature[nodes], split_point[nodes], gain[nodes] = (
                features,
                thresholds,
                gains,
            )
        else:
            self.totals, left_levels = self.totals[:0], np.zeros(0, np.int64)
        self.first_id, self.tied_vote = self.first_id + num_nodes, 1 - self.tied_vote
        left_child = (self.first_id + 2 * (np.cumsum(feature != LEAF) - 1)).astype(
            np.int32
        )
        return Subtree(feature, split_point, left_child, vote, gain, left_levels)

    def _split(self, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split nodes where possible. Return the split nodes with their features, thresholds, gains and left categories."""
        num_candidates = self.spec.features_per_split
        totals = self.totals[nodes]
        candidate_features = self.spec.tried_features(self.keys[nodes])
        cuts, offsets = self._cuts(candidate_features, self.sizes[nodes], totals)
        best, gain = _best_cuts(cuts.left, offsets[::num_candidates], totals)
        trial = cuts.trial[best]
        nodes = nodes[trial // num_candidates]
        feature = candidate_features.ravel()[trial]
        low, high = (
            self.values[feature, cuts.rows[cuts.last[entry]]]
            for entry in (best, best + 1)
        )
        is_categorical = self.is_unordered[feature]

        # In the best trial, entries up to and including the best one go to the left child; the rest go to the right.
        starts = _interleave(offsets[trial], best + 1)
        counts = _interleave(best + 1, offsets[trial + 1]) - starts
        category_counts = counts[::2] * is_categorical
        codes = self.values[
            feature.repeat(category_counts),
            cuts.rows[cuts.last[_concat_ranges(starts[::2], category_counts)]],
        ]
        left_levels = np.sort(
            ((self.first_id + nodes) << LEVEL_BITS).repeat(category_counts)
            + codes.astype(np.int64)
        )

        self.totals = _interleave(cuts.left[best], self.totals[nodes] - cuts.left[best])
        counts *= self._may_split(self.totals)
        entries = _concat_ranges(starts, counts)
        sizes = cuts.size[entries]
        self.rows, self.keys = cuts.rows[
            _concat_ranges(cuts.last[entries] + 1 - sizes, sizes)
        ], child_keys(self.keys[nodes])
        self.sizes = np.diff(_sizes_to_offsets(sizes)[_sizes_to_offsets(counts)])
        return (
            nodes,
            feature,
            np.where(is_categorical, np.nan, _split_midpoint(low, high)),
            gain,
            left_levels,
        )

    def _cuts(
        self, candidate_features: np.ndarray, sizes: np.ndarray, totals: np.ndarray
    ) -> tuple[_CandidateCuts, np.ndarray]:
        """Aggregate rows by trial and value. Return the candidate splits and the offsets of each trial's entries."""
        trials = np.arange(candidate_features.size).reshape(candidate_features.shape)
        keys = (trials.T << self.rank_bits).repeat(sizes, axis=1)
        keys |= self.ranks[
            candidate_features.T.repeat(sizes, axis=1) + self.rows * len(self.values)
        ]
        keys, rows = _sort_pairs(
            keys, self.rows, candidate_features.size << self.rank_bits, len(self.sums)
        )
        last = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        trial = keys[last] >> self.rank_bits
        prefix_sums = self.sums[rows].cumsum()[last]
        size = _first_differences(last + 1)
        counts = np.bincount(trial)
        preceding_sums = _sizes_to_offsets(totals.repeat(candidate_features.shape[1]))[
            :-1
        ]
        left = prefix_sums - preceding_sums.repeat(counts)

        # Numeric values are already sorted; categories must be reordered by positive rate.
        needs_reorder = self.is_unordered[candidate_features.ravel()] & (counts > 1)
        if len(entries := np.flatnonzero(needs_reorder.repeat(counts))):
            entry_sums = prefix_sums[entries] - prefix_sums[entries - 1] * (entries > 0)
            sort_keys = (
                trial[entries] * len(entries)
                + ranked(entry_sums.imag / entry_sums.real)[1]
            )
            _, order = _sort_pairs(
                sort_keys,
                np.arange(len(entries)),
                candidate_features.size * len(entries),
                len(entries),
            )
            preceding_sums = _sizes_to_offsets(
                totals.repeat(candidate_features.shape[1])[needs_reorder]
            )[:-1]
            left[entries], sorted_entries = (
                entry_sums[order].cumsum()
                - preceding_sums.repeat(counts[needs_reorder]),
                entries[order],
            )
            last[entries], size[entries] = last[sorted_entries], size[sorted_entries]
        return _CandidateCuts(trial, left, last, size, rows), _sizes_to_offsets(counts)


def _best_cuts(
    left: np.ndarray, offsets: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and gain of each node's best split, taking the first on ties.

    Nodes where no split leaves rows on the right are omitted.
    """
    counts = np.diff(offsets)
    left_sums = (left.imag.copy(), left.real.copy())
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = gini_decrease(
            *left_sums, totals.imag.repeat(counts), totals.real.repeat(counts)
        )
    max_gains = np.fmax.reduceat(gains, offsets[:-1])
    best_indices = np.flatnonzero(gains == max_gains.repeat(counts))
    has_split = ~np.isnan(max_gains)
    return (
        best_indices[best_indices.searchsorted(offsets[:-1][has_split])],
        max_gains[has_split],
    )


def _sort_pairs(
    keys: np.ndarray, items: np.ndarray, key_limit: int, item_limit: int
) -> tuple[np.ndarray, ...]:
    """Sort (key, item) pairs of integers below the given limits. May overwrite ``keys``.

    Sorting is much faster when each pair can be packed into a single integer.
    """
    item_bits = item_limit.bit_length()
    if key_limit << item_bits >= 2**63:
        keys, items = (column.ravel() for column in np.broadcast_arrays(keys, items))
        order = np.lexsort((items, keys))
        return keys[order], items[order]
    keys <<= item_bits
    keys |= items
    packed_pairs = keys.ravel()
    packed_pairs.sort()
    return packed_pairs >> item_bits, packed_pairs & (2**item_bits - 1)


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums with a leading 0."""
    return np.concatenate([[0], sizes.cumsum()])


def _first_differences(totals: np.ndarray) -> np.ndarray:
    return np.concatenate([totals[:1], totals[1:] - totals[:-1]])


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = _sizes_to_offsets(sizes)
    return (starts - offsets[:-1]).repeat(sizes) + np.arange(offsets[-1])


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([left, right]).T.ravel()


def _split_midpoint(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    midpoint = low / 2 + high / 2
    return np.where(midpoint < high, midpoint, low)
