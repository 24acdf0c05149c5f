"""Best-split search for all open nodes, based on the merged histograms."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fitloom.models.boosting.candidates import Runs, is_run_start
from fitloom.models.boosting.trees import MAX_SPLIT_POINT, BoostingParams, Node, Split

# Gains and weights below this fraction of the node's score or weight are treated as rounding error.
NOISE_TOLERANCE = 1e-12


class SplitCandidate(NamedTuple):
    """A split and the (gradient, weight) sums of its yes branch."""

    split: Split
    yes_sums: np.ndarray


def leaf(sums: np.ndarray, params: BoostingParams) -> Node:
    """Build a leaf whose value is the regularised Newton step, scaled by the learning rate."""
    gradient, weight = map(float, sums)
    thresholded_gradient = np.sign(gradient) * max(
        abs(gradient) - params.l1_penalty, 0.0
    )
    step = -thresholded_gradient / (weight + params.l2_penalty) if weight > 0 else 0.0
    return Node(cover=weight, value=float(params.learning_rate * step))


class SplitSearch:
    """Evaluates candidate splits for all open nodes at once and stores each node's best valid split in ``best``.

    Ties prefer the feature evaluated first, then routing missing values to the no branch, then the lower value.
    """

    def __init__(self, totals: np.ndarray, params: Sequence[BoostingParams]):
        self.totals, self.best = totals, {}
        self._best_gains = np.zeros(len(params))
        self._limits = np.array(
            [
                (p.l1_penalty, p.l2_penalty, p.min_child_weight, p.min_gain)
                for p in params
            ]
        ).T

    def offer_thresholds(self, feature: str, runs: Runs) -> None:
        """Evaluate the midpoints between each node's adjacent values, plus a split that isolates missing values."""
        cumulative, non_missing = runs.running_sums()
        missing = self.totals.take(runs.node, axis=1) - non_missing
        for missing_is_yes, sums in enumerate(
            [cumulative, cumulative + missing] if missing[1].any() else [cumulative]
        ):
            for node, run, gain in self._improvements(runs.node, sums):
                split = Split(
                    feature,
                    gain,
                    _split_point_above(runs, run),
                    missing_is_yes=bool(missing_is_yes),
                )
                self.best[node] = SplitCandidate(split, sums[:, run])

    def offer_indicators(self, feature: str, runs: Runs) -> None:
        yes_sums = np.stack([runs.gradient, runs.weight])
        for node, run, gain in self._improvements(runs.node, yes_sums):
            self.best[node] = SplitCandidate(
                Split(feature, gain, level_index=int(runs.low[run])), yes_sums[:, run]
            )

    def _improvements(
        self, nodes: np.ndarray, yes_sums: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Update the best gains and return (node, run, gain) for the first best split of each node that improved."""
        gains = self._gains(nodes, yes_sums)
        improved_idx = np.flatnonzero(gains > self._best_gains[nodes])
        np.maximum.at(self._best_gains, nodes[improved_idx], gains[improved_idx])
        best_idx = improved_idx[
            gains[improved_idx] == self._best_gains[nodes[improved_idx]]
        ]
        best_idx = best_idx[is_run_start(nodes[best_idx])]
        return zip(
            nodes[best_idx].tolist(), best_idx.tolist(), gains[best_idx].tolist()
        )

    def _gains(self, nodes: np.ndarray, yes_sums: np.ndarray) -> np.ndarray:
        """Return the loss reduction of each split, or 0 if it violates the gain or child weight constraints."""
        total, (l1, l2, min_weight, min_gain) = self.totals.take(
            nodes, axis=1
        ), self._limits.take(nodes, axis=1)

        def score(sums: np.ndarray) -> np.ndarray:
            return np.maximum(np.abs(sums[0]) - l1, 0) ** 2 / (sums[1] + l2)

        no_sums = total - yes_sums
        child_weight = np.minimum(yes_sums[1], no_sums[1])
        with np.errstate(divide="ignore", invalid="ignore"):
            parent_score = score(total)
            gain = score(yes_sums) + score(no_sums) - parent_score
            has_gain = gain > min_gain + NOISE_TOLERANCE * parent_score
        return np.where(
            has_gain
            & (child_weight >= min_weight)
            & (child_weight > NOISE_TOLERANCE * total[1]),
            gain,
            0,
        )


def _split_point_above(runs: Runs, run: int) -> float:
    if run + 1 == len(runs.node) or runs.node[run + 1] != runs.node[run]:
        return MAX_SPLIT_POINT
    low = float(runs.high[run])
    high = float(runs.low[run + 1])
    midpoint = low / 2 + high / 2
    return midpoint if midpoint > low else high
