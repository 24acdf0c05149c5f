"""Arithmetic on short arrays of scores and coordinates."""

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    exp,
    forall,
    from_json,
    get,
    lit,
    sqrt,
    when,
)


def array_literal(values: Iterable, data_type: str) -> Column:
    """Build a typed array literal, possibly nested or empty, that is sent to the JVM as a single JSON string."""
    return from_json(lit(json.dumps(list(values))), data_type)


def bin_index(value: Column, bin_edges: Sequence[float]) -> Column:
    """Count the ascending bin edges at or below the value using binary search. Null and NaN give null."""
    edge_array = array_literal([None, *bin_edges], "array<double>")
    steps = array_literal(
        [2**power for power in reversed(range(len(bin_edges).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return when(get(edge_array, next_index) <= value, next_index).otherwise(index)

    return aggregate(steps, when(value <= math.inf, 0), advance)


def euclidean_norm(*coordinates: Column) -> Column:
    return sqrt(sum(coordinate * coordinate for coordinate in coordinates))


def is_finite_vector(vector: Column, size: int) -> Column:
    """Check that the array has exactly ``size`` elements and none is null, NaN or infinite."""
    return coalesce(
        (F.size(vector) == size) & forall(vector, lambda x: F.abs(x) < math.inf),
        lit(False),
    )


def argmax_label(scores: Column, labels: Sequence[str]) -> Column:
    """Return the label with the highest score, taking the first on ties."""
    return get(
        array_literal(labels, "array<string>"),
        array_position(scores, array_max(scores)).cast("int") - 1,
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
