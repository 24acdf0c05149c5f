"""Gradient histograms for the open nodes of all trees being grown, computed in one pass over the training blocks."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from fitloom.models.blocks import Block, add_up
from fitloom.models.boosting.candidates import Candidates, Runs, threshold_runs
from fitloom.models.boosting.matrix import QUANTIZATION_STEP, BlockLayout
from fitloom.models.boosting.objectives import Objective
from fitloom.models.boosting.trees import Router
from fitloom.models.draws import is_sampled, keyed_hash, unsampled_indices


class FinishedTree(NamedTuple):
    """A completed tree that is not yet included in its fit's cached margins."""

    fit: int
    output: int
    router: Router


class OpenTree(NamedTuple):
    """A tree being grown. Nodes from ``first_open`` onwards have yet to be split."""

    fit: int
    output: int
    router: Router
    first_open: int
    held_out: int
    row_key: np.uint64
    row_share: float
    column_key: np.uint64
    column_share: float
    min_child_weight: float
    wants_loss: bool

    @property
    def open_nodes(self) -> int:
        return len(self.router.values) - self.first_open


class Histograms(NamedTuple):
    """Sums over sampled rows. Axis 0 is (gradient, weight); axis 1 covers all open nodes in order.

    ``losses`` holds the training and held-out (loss, row count) for each tree with ``wants_loss`` set.
    """

    totals: np.ndarray
    dense: list[np.ndarray]
    losses: np.ndarray
    wide: list[Candidates]

    @classmethod
    def merge(cls, parts: list["Histograms"]) -> "Histograms":
        wide = [
            Candidates.merge(candidates)
            for candidates in zip(*(part.wide for part in parts))
        ]
        return cls(
            *add_up([(part.totals, part.dense, part.losses) for part in parts]), wide
        )

    def runs(self, layout: BlockLayout) -> dict[int, Runs]:
        """Return the split candidates of both dense and wide features as runs, keyed by feature index."""
        by_feature = {
            feature: candidates.runs
            for feature, candidates in zip(layout.wide, self.wide)
        }
        for (feature, values), (gradient, weight) in zip(
            layout.dense.items(), self.dense
        ):
            node, code = np.nonzero(weight[:, : len(values)])
            by_feature[feature] = Runs(
                node,
                values[code],
                values[code],
                gradient[node, code],
                weight[node, code],
            )
        return dict(sorted(by_feature.items()))


def filter_by_column_sample(
    layout: BlockLayout, trees: Sequence[OpenTree], feature: int, runs: Runs
) -> Runs:
    """Keep the runs in their tree's column sample. Each numeric column and each indicator is sampled separately."""
    if all(tree.column_share == 1 for tree in trees):
        return runs
    keys, fractions = (
        _repeat_per_open_node(trees, name)[runs.node]
        for name in ("column_key", "column_share")
    )
    column = np.zeros(1) if layout.is_numeric(feature) else runs.low
    return runs.take(
        is_sampled(column, keyed_hash(np.array([feature]), keys), fractions)
    )


def _repeat_per_open_node(trees: Sequence[OpenTree], attr_name: str) -> np.ndarray:
    return np.repeat(
        [getattr(tree, attr_name) for tree in trees],
        [tree.open_nodes for tree in trees],
    )


def current_margins(
    layout: BlockLayout,
    fits: Iterable[int],
    finished: Sequence[FinishedTree],
    block: Block,
) -> Block:
    """Return the block's ``margins`` for the given fits only, updated with the ``finished`` trees."""
    cells = block["cells"]
    cached = block.get("margins", {})
    shape = layout.objective.outputs, cells.ranks.shape[1]
    margins = {
        fit: cached[fit].copy() if fit in cached else np.zeros(shape) for fit in fits
    }
    for tree in finished:
        if tree.fit in margins:
            margins[tree.fit][tree.output] += tree.router.output(cells)
    return {"margins": margins}


def prepare_rounds(
    layout: BlockLayout,
    fits: Iterable[int],
    finished: Sequence[FinishedTree],
    samples: Iterable[tuple[np.uint64, float]],
    block: Block,
) -> Block:
    """Return the block state for upcoming rounds: ``current_margins`` plus a ``left_out`` entry.

    ``left_out`` maps each sample's (key, fraction) to the groups and targets of its unsampled rows.
    """
    unsampled = {}
    for key, fraction in samples:
        indices = unsampled_indices(block["row_hashes"], key, fraction)
        unsampled[key, fraction] = block["row_groups"].take(indices), block[
            "row_targets"
        ].take(indices, axis=1)
    return current_margins(layout, fits, finished, block) | {"left_out": unsampled}


def summarize(
    layout: BlockLayout,
    trees: Sequence[OpenTree],
    finished: Sequence[FinishedTree],
    block: Block,
) -> Histograms:
    """Compute one block's histograms, aggregating each tree's per-cell values before starting the next tree."""
    objective = layout.objective
    labels = _LabelAggregator(block)
    cells = block["cells"]
    first_copy = slice(block["original_cells"])

    pattern_sums, wide = [], []
    losses = np.zeros((len(trees), 2, 2))
    node_offset, fit = 0, None
    for index, tree in enumerate(trees):
        if tree.fit != fit:
            fit, margins = current_margins(layout, [tree.fit], finished, block)[
                "margins"
            ].popitem()
            means = objective.mean(margins)
        count, *targets = labels.sampled(tree.row_key, tree.row_share, tree.held_out)
        mean = _quantize(means[tree.output], layout.target_grid)
        gradient = count * mean - targets[tree.output]
        weight = count * np.maximum(
            _quantize(objective.curvature(mean), QUANTIZATION_STEP), QUANTIZATION_STEP
        )

        # Open nodes use slots 1 and up; slot 0 holds cells that reached a final leaf or have no sampled rows.
        nodes = tree.router.leaves(cells)
        slots = (nodes + 1 - tree.first_open) * (
            (nodes >= tree.first_open) & (count > 0)
        ).view(np.uint8)
        slots = slots.astype(np.min_scalar_type(tree.open_nodes), copy=False)

        def sum_by_code(
            span: slice, codes: np.ndarray, size: int
        ) -> tuple[np.ndarray, ...]:
            """Return (node, code, gradient, weight) for each code present in an open node."""
            keys = (
                slots[span].astype(np.min_scalar_type((tree.open_nodes + 1) * size))
                * size
                + codes
            )
            keys, sums = _sparse_sum_by_key(
                keys.astype(np.intp), gradient[span], weight[span]
            )
            open_slice = slice(keys.searchsorted(size), None)
            slot = keys[open_slice] // size
            return (
                slot + (node_offset - 1),
                keys[open_slice] - slot * size,
                *sums[:, open_slice],
            )

        def build_runs(feature: int, span: slice) -> Runs:
            values = cells.distinct[feature]
            ranks = cells.ranks[feature, span]
            if layout.is_numeric(feature):
                runs = threshold_runs(
                    slots[span],
                    ranks,
                    gradient[span],
                    weight[span],
                    tree.min_child_weight,
                )
                return Runs(
                    runs.node + (node_offset - 1),
                    values[runs.low],
                    values[runs.high],
                    *runs[3:],
                )
            node, rank, *sums = sum_by_code(span, ranks, len(values) + 1)
            return Runs(node, values[rank], values[rank], *sums)

        pattern_sums.append(
            [
                sum_by_code(first_copy, group.of_cells, group.size)
                for group in block["patterns"]
            ]
        )
        wide.append(list(map(build_runs, layout.wide, block["sorted_copies"])))
        if tree.wants_loss:
            losses[index] = labels.losses(objective, margins, tree.held_out)
        node_offset += tree.open_nodes

    dense = {}
    for group, per_tree in zip(block["patterns"], zip(*pattern_sums)):
        node, pattern, *sums = map(np.concatenate, zip(*per_tree))
        totals = _sum_by_key(node, node_offset, *sums)
        for feature, codes in group.codes.items():
            size = len(layout.dense[feature]) + 1
            dense[feature] = _sum_by_key(
                node * size + codes[pattern], node_offset * size, *sums
            ).reshape(2, -1, size)

    def get_candidates(feature: int, per_tree: Sequence[Runs]) -> Candidates:
        runs = filter_by_column_sample(
            layout, trees, feature, Runs(*map(np.concatenate, zip(*per_tree)))
        )
        return Candidates(
            runs,
            layout.is_numeric(feature),
            _repeat_per_open_node(trees, "min_child_weight"),
        ).pruned()

    return Histograms(
        totals,
        [dense[n] for n in layout.dense],
        losses,
        list(map(get_candidates, layout.wide, zip(*wide))),
    )


class _LabelAggregator:
    """Aggregates a block's rows into (count, targets...) per cell, caching the sums for fits with the same sample."""

    def __init__(self, block: Block):
        self.block, self._by_sample = block, {}
        self.folds = np.arange(len(block["squares_by_fold"]))
        self._cells = block["group_cells"].astype(np.intp)

    def _per_cell(
        self, group_sums: np.ndarray, groups: slice = slice(None)
    ) -> np.ndarray:
        return _sum_by_key(
            self._cells[groups],
            self.block["cells"].ranks.shape[1],
            *group_sums[:, groups],
        )

    def _drawn(self, key: np.uint64, fraction: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the sample's per-group and per-cell sums by subtracting the few unsampled rows from the totals."""
        block = self.block
        sample = (key, fraction) if fraction < 1 else None
        if sample not in self._by_sample:
            sums = block["group_sums"]
            if sample:
                groups, targets = block["left_out"][sample]
                sums = sums - _sum_by_key(
                    groups.astype(np.intp), sums.shape[1], None, *targets
                )
            self._by_sample[sample] = sums, self._per_cell(sums)
        return self._by_sample[sample]

    def sampled(self, key: np.uint64, fraction: float, held_out: int) -> np.ndarray:
        """Return per-cell sums over the sampled rows, excluding the held-out fold."""
        group_sums, cell_sums = self._drawn(key, fraction)
        bounds = self.block["fold_bounds"]
        if (
            not 0 <= held_out < len(self.folds)
            or bounds[held_out] == bounds[held_out + 1]
        ):
            return cell_sums
        return cell_sums - self._per_cell(
            group_sums, slice(bounds[held_out], bounds[held_out + 1])
        )

    def losses(
        self, objective: Objective, margins: np.ndarray, held_out: int
    ) -> list[tuple[float, float]]:
        """Return (loss, row count) for all training rows and for all held-out rows."""
        first_copy = slice(self.block["original_cells"])
        results = []
        train_sums = self.sampled(np.uint64(0), 1.0, held_out)[:, first_copy]
        total_sums = self._drawn(np.uint64(0), 1.0)[1][:, first_copy]
        for fold_mask, sums in (self.folds != held_out, train_sums), (
            self.folds == held_out,
            total_sums - train_sums,
        ):
            sum_squares = fold_mask @ self.block["squares_by_fold"]
            results.append(
                (
                    objective.loss(
                        margins[:, first_copy], sums[0], sums[1:], sum_squares
                    ),
                    sums[0].sum(),
                )
            )
        return results


def _quantize(values: np.ndarray, step: float) -> np.ndarray:
    scaled = values * (1 / step)
    return np.multiply(np.rint(scaled, out=scaled), step, out=scaled)


def _sum_by_key(keys: np.ndarray, size: int, *columns: np.ndarray | None) -> np.ndarray:
    return np.array([np.bincount(keys, column, size) for column in columns], float)


def _sparse_sum_by_key(
    keys: np.ndarray, gradient: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys with positive weight, ascending, and their sums. A sort is only worthwhile for sparse keys."""
    size = keys.max(initial=0) + 1
    distinct, keys = (
        np.unique(keys, return_inverse=True)
        if size > 16 * len(keys)
        else (np.arange(size), keys)
    )
    sums = _sum_by_key(keys, len(distinct), gradient, weight)
    nonempty = np.flatnonzero(sums[1] > 0)
    return distinct[nonempty], sums.take(nonempty, axis=1)
