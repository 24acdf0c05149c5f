"""Nearest-neighbour majority voting, computed for every neighbour count in one pass."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from fitloom.workspace import ship_package


def tally(neighbours: Column, k: int) -> Column:
    """Count the votes of the nearest 1, 2, ... ``k`` neighbours, using all neighbours if there are fewer.

    The label with the most votes wins, and ties go to the label with the nearest neighbour. Returns a struct:
    for each neighbour count, ``winners`` holds the index of the nearest neighbour with the winning label
    and ``votes`` holds that label's vote count. ``lead`` is the final winner's margin over the runner-up.
    """
    ship_package(SparkSession.active())

    @arrow_udf("winners array<int>, votes array<int>, lead int")
    def count_votes(labels: pa.Array) -> pa.Array:
        num_rows = len(labels)
        row_idx = np.arange(len(labels))
        has_neighbour = (
            np.arange(k) < pc.list_value_length(labels).fill_null(0).to_numpy()[:, None]
        )
        codes = np.full((num_rows, k), -1)
        codes[has_neighbour] = (
            pc.list_flatten(labels).dictionary_encode().indices.to_numpy()
        )
        counts = np.zeros((num_rows, k + 1), np.int32)
        winners, votes = np.zeros((2, num_rows, k), np.int32)
        for rank in range(k):
            counts[
                row_idx, (codes == codes[:, [rank]]).argmax(axis=1)
            ] += has_neighbour[:, rank]
            winners[:, rank] = counts.argmax(axis=1)
            votes[:, rank] = counts[row_idx, winners[:, rank]]
        lists = [
            pa.ListArray.from_arrays(np.arange(num_rows + 1) * k, matrix.ravel())
            for matrix in (winners, votes)
        ]
        lead = votes[:, -1] - np.sort(counts, axis=1)[:, -2]
        return pa.StructArray.from_arrays([*lists, lead], ["winners", "votes", "lead"])

    return count_votes(F.slice(neighbours["label"], 1, k))
