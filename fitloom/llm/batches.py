"""Helpers for processing Arrow batches of text in size-bounded chunks within Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from fitloom.workspace import ship_package

# Intermediate arrays take about 10x the size of the input text, so Spark's batches are split into smaller chunks.
PIECE_BYTES = 6 * 1024 * 1024

# Sending a batch to Python holds several off-heap copies of it, and Spark's default allows 64 MB per batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 3 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices of similar total size. A slice exceeds ``limit`` by at most its last item."""
    if not len(sizes):
        return []
    offsets = lengths_to_offsets(sizes)
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // limit + 1, endpoint=False
    )
    split_points = np.unique(
        [*np.searchsorted(offsets, target_offsets), len(sizes)]
    ).tolist()
    return [slice(*endpoints) for endpoints in pairwise(split_points)]


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in order, in chunks of a few megabytes. Nulls become empty strings."""
    slices = slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), PIECE_BYTES)
    return (
        texts[chunk_slice].cast(pa.string()).fill_null("") for chunk_slice in slices
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, data_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, once per chunk from ``iter_text_chunks``."""
    _prepare_session(SparkSession.active())

    @arrow_udf(data_type)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_chunks(texts))
        _release_memory()

    return process_texts(text)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` on text rows, with the same batch size limit and memory cleanup as ``map_texts``."""
    _prepare_session(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size unless one is already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not hold their peak allocation in later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the list offsets into the flattened values, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def joined(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.flatten(), list_offsets(lists)[offsets])


def concat_strings(strings: pa.Array) -> str:
    return pc.binary_join(to_list_array(strings, np.array([0, len(strings)])), "")[
        0
    ].as_py()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def null_if_empty(texts: pa.Array) -> pa.Array:
    """Replace empty strings with null.

    Uses ``take`` because Arrow's ``if_else`` reads the wrong bytes of a slice when the other branch is null.
    """
    return texts.take(
        pa.array(np.arange(len(texts)), mask=pc.binary_length(texts).to_numpy() == 0)
    )


def find_sorted(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in the ascending ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(query_keys.shape, -1)
    indices = sorted_keys.searchsorted(query_keys)
    return np.where(sorted_keys.take(indices, mode="clip") == query_keys, indices, -1)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed only once.

    ``codes[bounds[i]:bounds[i + 1]]`` holds the words of text i as indices into ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.from_lists(
            pc.ascii_split_whitespace(null_if_empty(pc.ascii_trim_whitespace(texts)))
        )

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        encoded = lists.flatten().dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), list_offsets(lists))

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one integer per distinct word) over the words of each text."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.bounds])
