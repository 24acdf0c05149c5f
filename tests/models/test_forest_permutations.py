"""Test deduplicated out-of-bag permutations against a row-by-row cyclic shift within each group."""

from collections import Counter

import numpy as np
import pyarrow as pa

from fitloom.models.draws import xxhash64
from fitloom.models.forest import ForestSpec
from fitloom.models.forest.diagnostics import _iter_permuted_variants
from fitloom.models.forest.spec import bootstrap_weights


def test_permuted_variants_are_deduplicated_with_correct_counts():
    spec = ForestSpec("id", "y", ("a", "b"), (), trees=2, features_per_split=1)
    rng = np.random.default_rng(0)
    (keys, sort_keys), (a, b, y) = rng.integers(
        -(2**62), 2**62, (2, 900)
    ), rng.integers(0, 3, (3, 900))
    members = pa.table({"_place": sort_keys, "_key": keys, "y": y > 0, "a": a, "b": b})
    offsets = [0, 1, 400, 900]
    groups = pa.table(
        {
            "members": pa.ListArray.from_arrays(
                offsets, members.to_struct_array().combine_chunks()
            )
        }
    )
    for tree, table, _, _ in _iter_permuted_variants(spec, groups):
        expected, is_oob, order = (
            Counter(),
            bootstrap_weights(keys, tree) == 0,
            xxhash64(sort_keys, tree),
        )
        for group in map(range, offsets, offsets[1:]):
            oob_rows = sorted((row for row in group if is_oob[row]), key=order.item)
            for row, next_row in zip(oob_rows, oob_rows[1:] + oob_rows[:1]):
                variants = (
                    (-1, a[row], b[row]),
                    (0, a[next_row], b[row]),
                    (1, a[row], b[next_row]),
                )
                expected.update((*variant, y[row] > 0) for variant in variants)
        assert len(table) == len(expected)
        assert {
            (row["variant"], row["a"], row["b"], row["y"]): row["_rows"]
            for row in table.to_pylist()
        } == expected
