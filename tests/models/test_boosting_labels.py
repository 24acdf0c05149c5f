"""Test label sums for samples and folds against direct row-level aggregation."""

import tracemalloc

import numpy as np

from fitloom.models.boosting import SquaredError
from fitloom.models.boosting.histograms import _LabelAggregator, prepare_rounds
from fitloom.models.boosting.matrix import (
    QUANTIZATION_STEP,
    BlockLayout,
    _group_by_cell,
)
from fitloom.models.draws import make_random_key, is_sampled


def test_excluding_a_fold_does_not_allocate_fold_by_cell_matrix():
    rng = np.random.default_rng(0)
    n_cells = 5000
    n_folds = 100
    cell = np.arange(n_cells).repeat(2)
    fold = rng.integers(1, n_folds, 2 * n_cells)
    y = rng.integers(-9, 9, 2 * n_cells)
    rows = {
        "x0": cell,
        "y0": y / 4,
        "fold": fold.astype(np.int8),
        "copy": 0 * cell,
        "row_hash": np.arange(2 * n_cells),
    }
    block = _group_by_cell(
        BlockLayout(SquaredError(), 1, {}, (0,), QUANTIZATION_STEP), rows
    )
    tracemalloc.start()
    try:
        aggregator = _LabelAggregator(block)
        for held_out in (0, 1, 50, n_folds - 1, n_folds):
            expected = [
                np.bincount(cell, column * (fold != held_out)) for column in (1, y / 4)
            ]
            assert np.array_equal(
                aggregator.sampled(np.uint64(0), 1.0, held_out), expected
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * n_folds * n_cells


def test_precomputed_samples_are_aggregated_without_row_level_data():
    ids = np.arange(30_000)
    cell = ids // 7
    fold = (ids % 5 + 1).astype(np.int8)
    y = ids % 11 / 4
    layout = BlockLayout(SquaredError(), 1, {}, (0,), QUANTIZATION_STEP)
    samples = [(make_random_key(1), 0.9), (make_random_key(2), 0.3)]
    block = _group_by_cell(
        layout, {"x0": cell, "y0": y, "fold": fold, "copy": 0 * ids, "row_hash": ids}
    )
    block |= prepare_rounds(layout, [0], [], samples, block)
    aggregator = _LabelAggregator(
        {name: value for name, value in block.items() if not name.startswith("row_")}
    )
    for key, fraction in samples:
        expected = [
            np.bincount(cell, column * (is_sampled(ids, key, fraction) & (fold != 2)))
            for column in (1, y)
        ]
        assert np.array_equal(aggregator.sampled(key, fraction, 2), expected)
