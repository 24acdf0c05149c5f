"""Boosting parameters, tree structures and row-to-leaf routing."""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Split point that separates non-missing values from missing ones.
MAX_SPLIT_POINT = sys.float_info.max

# Near the root, evaluating each rule on all rows is faster than looking up the rule for each row.
SCANNED_RULES = 15


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Sampling fractions apply per round (``row_share``) or per tree (``column_share``)."""

    rounds: int
    max_depth: int
    learning_rate: float
    l2_penalty: float = 1.0
    l1_penalty: float = 0.0
    min_child_weight: float = 1.0
    min_gain: float = 0.0
    row_share: float = 1.0
    column_share: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.rounds < 1 or self.max_depth < 1:
            raise ValueError("rounds and max_depth must be at least 1.")
        if not (0 < self.row_share <= 1 and 0 < self.column_share <= 1):
            raise ValueError(
                "row_share and column_share must be above 0 and at most 1."
            )


@dataclass(frozen=True)
class Split:
    """Tests whether a numeric value is below ``split_point``, or whether the indicator ``level_index`` is set."""

    feature: str
    gain: float
    split_point: float | None = None
    level_index: int | None = None
    missing_is_yes: bool = False


@dataclass
class Node:
    """A tree node. ``cover`` is the Hessian sum of its sampled rows. The no child is at ``yes_child + 1``."""

    cover: float = 0.0
    value: float = 0.0
    split: Split | None = None
    yes_child: int | None = None


# Nodes in breadth-first order; a node's id is its index.
Tree = list[Node]


def to_feature_values(columns: Sequence) -> np.ndarray:
    """Convert features to doubles clipped below ``MAX_SPLIT_POINT``. NaN means a missing value or no indicator."""
    return np.clip(
        np.array(columns, float), -MAX_SPLIT_POINT, math.nextafter(MAX_SPLIT_POINT, 0)
    )


class Ranked(NamedTuple):
    """Features encoded as ``ranks`` among their ``distinct`` values, missing last. Narrow integers compare faster."""

    ranks: np.ndarray
    distinct: list[np.ndarray]
    has_missing: list[bool]

    @classmethod
    def of(cls, values: np.ndarray) -> "Ranked":
        distinct = [np.unique(column[~np.isnan(column)]) for column in values]
        ranks = [
            uniques.searchsorted(column) for uniques, column in zip(distinct, values)
        ]
        has_missing = np.isnan(values).any(axis=1).tolist()
        return cls(
            np.array(ranks, np.min_scalar_type(max(map(len, distinct)))),
            distinct,
            has_missing,
        )

    def sides(
        self, feature: int, is_indicator: bool, split_value: float, missing_is_yes: bool
    ) -> tuple[bool, bool]:
        """Return whether the (yes, no) branches receive any rows, using the distinct values instead of a row scan."""
        uniques = self.distinct[feature]
        has_missing = self.has_missing[feature]
        rank = int(uniques.searchsorted(split_value))
        if is_indicator:
            is_present = rank < len(uniques) and bool(uniques[rank] == split_value)
            return is_present, len(uniques) > is_present or has_missing
        return (
            rank > 0 or has_missing and missing_is_yes,
            rank < len(uniques) or has_missing and not missing_is_yes,
        )

    def is_no(
        self, feature: int, is_indicator: bool, split_value: float, missing_is_yes: bool
    ) -> np.ndarray:
        ranks = self.ranks[feature]
        uniques = self.distinct[feature]
        rank = int(uniques.searchsorted(split_value))
        if is_indicator:
            return (
                ranks != rank
                if split_value in uniques[rank : rank + 1]
                else np.ones(len(ranks), bool)
            )
        return (
            (ranks >= rank) & (ranks < len(uniques))
            if missing_is_yes
            else ranks >= rank
        )


class Router(NamedTuple):
    """Flattened tree that tasks evaluate on rank-encoded features.

    Each rule is (node, feature, is_indicator, split point or level, missing_is_yes, yes_child).
    """

    rules: list[tuple[int, int, bool, float, bool, int]]
    values: list[float]

    @classmethod
    def of(cls, tree: Tree, features: Sequence[str]) -> "Router":
        rules = []
        for index, node in enumerate(tree):
            if split := node.split:
                test = (
                    (False, split.split_point)
                    if split.level_index is None
                    else (True, float(split.level_index))
                )
                rules.append(
                    (
                        index,
                        features.index(split.feature),
                        *test,
                        split.missing_is_yes,
                        node.yes_child,
                    )
                )
        return cls(rules, [node.value for node in tree])

    def leaves(self, rows: Ranked) -> np.ndarray:
        """Return the leaf node id of each row."""
        return self._route(rows, *self._shortened(rows))

    def _shortened(self, rows: Ranked) -> tuple[int, list[tuple[int, list, int, int]]]:
        """Return the deepest node all rows share, and (node, test, yes node, no node) for the rules that split them.

        A sorted block covers a narrow range of its sort feature, so most tests send all its rows down one branch.
        """
        scanned_rules = {node: rule for node, *rule in self.rules[:SCANNED_RULES]}
        splits = []

        def skip_trivial_splits(node: int) -> int:
            if node not in scanned_rules:
                return node
            *test, yes_child = scanned_rules[node]
            any_yes, any_no = rows.sides(*test)
            if not (any_yes and any_no):
                return skip_trivial_splits(yes_child + any_no)
            splits.append(
                (
                    node,
                    test,
                    skip_trivial_splits(yes_child),
                    skip_trivial_splits(yes_child + 1),
                )
            )
            return node

        return skip_trivial_splits(0), splits[::-1]

    def _route(
        self, rows: Ranked, start: int, splits: list[tuple[int, list, int, int]]
    ) -> np.ndarray:
        nodes = np.full(rows.ranks.shape[1], start, np.uint8)
        for node, test, yes_id, no_id in splits:
            is_no = rows.is_no(*test)
            offsets = (is_no if no_id > yes_id else ~is_no).view(np.uint8) * abs(
                no_id - yes_id
            ) + (min(yes_id, no_id) - node)
            nodes += (
                offsets if node == start else (nodes == node).view(np.uint8) * offsets
            )
        return (
            self._descend(rows, nodes.astype(np.intp))
            if len(self.rules) > SCANNED_RULES
            else nodes
        )

    def _descend(self, ranked: Ranked, nodes: np.ndarray) -> np.ndarray:
        """Route all rows to their leaves one level at a time, applying the rule of each row's current node."""
        rules = np.full((len(self.values), 5), -1)
        for (
            node,
            feature,
            is_indicator,
            split_value,
            missing_is_yes,
            yes_child,
        ) in self.rules:
            uniques = ranked.distinct[feature]
            split_rank = uniques.searchsorted(split_value)
            yes_ranks = (
                (split_rank, uniques.searchsorted(split_value, "right"))
                if is_indicator
                else (0, split_rank)
            )
            rules[node] = (
                feature,
                *yes_ranks,
                len(uniques) if missing_is_yes else -1,
                yes_child,
            )
        feature, start, stop, missing_rank, yes_child = rules.T
        rows = np.arange(len(nodes))
        while len(rows := rows[feature[nodes[rows]] >= 0]):
            curr = nodes[rows]
            rank = ranked.ranks[feature[curr], rows]
            nodes[rows] = yes_child[curr] + ~(
                (rank >= start[curr]) & (rank < stop[curr])
                | (rank == missing_rank[curr])
            )
        return nodes

    def output(self, rows: Ranked) -> np.ndarray:
        start, splits = self._shortened(rows)
        if not splits and len(self.rules) <= SCANNED_RULES:
            return np.broadcast_to(self.values[start], rows.ranks.shape[1])
        return np.array(self.values).take(
            self._route(rows, start, splits).astype(np.intp, copy=False), mode="clip"
        )
