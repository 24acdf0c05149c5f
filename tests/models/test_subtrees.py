"""Tests for the pair sort used by the task-local split search."""

import numpy as np
import pytest

from fitloom.models.forest.subtrees import _sort_pairs


@pytest.mark.parametrize("step", [1, 2**60])
def test_sorts_pairs_even_when_packed_key_would_overflow(step):
    keys, items = _sort_pairs(
        np.array([[2, 0, 2], [1, 1, 0]]) * step, np.array([9, 5, 7]), 3 * step, 10
    )
    assert list(zip(keys // step, items)) == [
        (0, 5),
        (0, 7),
        (1, 5),
        (1, 9),
        (2, 7),
        (2, 9),
    ]
