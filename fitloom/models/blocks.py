"""Iterative aggregation over a training table cached as NumPy arrays.

This is the library's only use of RDDs. A fit makes up to hundreds of passes that differ only in
the current model; with a DataFrame, each pass would re-plan the query and convert every row to Arrow
again. As in Spark ML's own optimisers, the passes run as tree aggregations over cached blocks.
"""

import gc
import math
import pickle
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from operator import itemgetter
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.packing import iter_chunks
from fitloom.workspace import shared_folder, ship_package

Block = dict[str, np.ndarray]
Summary = TypeVar("Summary")

MIN_BLOCK_ROWS = 32_000
MAX_BLOCK_ROWS = 500_000
MAX_BLOCK_BYTES = 16 * 1024 * 1024
FULL_BLOCKS_PER_TASK = 32
MERGE_FAN_IN = 64
MAX_PENDING_SUMMARIES = 8
UPDATES_PER_CHECKPOINT = 5


def block_count(spark: SparkSession, rows: int, min_rows: int = MIN_BLOCK_ROWS) -> int:
    """Return the number of partitions to use: one per core given enough rows, each holding one or more blocks.

    Each partition adds a task and a summary to every pass, so a core gets several only to avoid very large partitions.
    """
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(rows / (cores * FULL_BLOCKS_PER_TASK * MAX_BLOCK_ROWS))
    return max(2, min(cores * waves, math.ceil(rows / min(min_rows, MAX_BLOCK_ROWS))))


class Blocks:
    """Each partition's rows, cached in order as size-limited blocks of column arrays. Use as a context manager."""

    def __init__(self, rdd: RDD, for_updates: RDD | None = None, owned: bool = True):
        self._fixed = self._rdd = rdd
        self._for_updates = for_updates or rdd
        self._state = None
        self._partitions = rdd.getNumPartitions()
        self._owned = {rdd, self._for_updates} if owned else set()
        self._cached = []
        self._updates = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        prepare: Callable[[Block], Block] = dict,
        for_updates: Sequence[str] = (),
        max_bytes: int = MAX_BLOCK_BYTES,
    ) -> "Blocks":
        """Cache numeric columns as blocks, with nulls as NaN. The caller partitions ``df`` using ``block_count``.

        Entries named in ``for_updates`` are available only to updates, so aggregation passes avoid reading them.
        """
        shared_folder(df.sparkSession)
        ship_package(df.sparkSession)
        packed_df = df.mapInArrow(
            partial(_pack_blocks, prepare, MAX_BLOCK_ROWS, max_bytes), "block binary"
        )
        rdd = _cached(packed_df.rdd.map(lambda row: pickle.loads(row.block)))
        rdd.checkpoint()
        if not for_updates:
            return cls(rdd)
        agg_rdd = rdd.map(
            lambda block: {
                name: entry for name, entry in block.items() if name not in for_updates
            }
        )
        return cls(_cached(agg_rdd), rdd)

    def fork(self) -> "Blocks":
        """Return a view of the original blocks, before any updates, that can be updated independently."""
        return Blocks(self._fixed, self._for_updates, owned=False)

    def update(self, update_fn: Callable[[Block], Block]) -> None:
        """Replace each block's state from the previous update with the entries returned by ``update_fn``.

        The state is computed lazily in the next pass, and is cached and checkpointed separately from static entries.
        """
        self._state = _cached(self._with_state(self._for_updates).map(update_fn))
        self._rdd = self._with_state(self._fixed)
        self._cached.append(self._state)
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._state.checkpoint()

    def _with_state(self, blocks: RDD) -> RDD:
        return (
            blocks.zip(self._state).map(lambda pair: pair[0] | pair[1])
            if self._state
            else blocks
        )

    def aggregate(
        self,
        summarize: Callable[[Block], Summary],
        merge: Callable[[list[Summary]], Summary],
    ) -> Summary:
        """Run one aggregation pass. ``merge`` always receives summaries of adjacent blocks, in partition order."""

        def summarize_partition(
            index: int, blocks: Iterator[Block]
        ) -> list[tuple[int, bytes]]:
            _freeze_imported_objects()
            pending = []
            for block in blocks:
                pending.append(summarize(block))
                if len(pending) > MAX_PENDING_SUMMARIES:
                    pending = [merge(pending)]
            return (
                [
                    (
                        index,
                        _compress_summary(
                            merge(pending) if len(pending) > 1 else pending[0]
                        ),
                    )
                ]
                if pending
                else []
            )

        def merge_in_order(pairs) -> Summary:
            return merge(
                [
                    pickle.loads(zlib.decompress(summary))
                    for _, summary in sorted(pairs, key=itemgetter(0))
                ]
            )

        summaries = self._rdd.mapPartitionsWithIndex(summarize_partition)
        num_partitions = self._partitions
        while num_partitions > MERGE_FAN_IN:
            num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
            grouped = summaries.groupBy(
                lambda pair, fan_in=MERGE_FAN_IN: pair[0] // fan_in, num_partitions
            )
            summaries = grouped.mapValues(merge_in_order).mapValues(_compress_summary)
        result = merge_in_order(summaries.collect())
        self._release(keep=1)
        return result

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)
        for rdd in self._owned:
            rdd.unpersist()


def add_up(summaries: list):
    """Sum summaries element-wise. They must be arrays, or identically shaped lists or tuples of arrays."""
    if isinstance(summaries[0], list | tuple):
        return [add_up(list(parts)) for parts in zip(*summaries)]
    return sum(summaries[1:], summaries[0])


def _cached(blocks: RDD) -> RDD:
    """Persist blocks unbatched, so they can be zipped without being reserialised in every pass."""
    return blocks._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _compress_summary(summary: Summary) -> bytes:
    """Pickle and compress a summary. Histograms are mostly zeros, as a node holds only some of a feature's values."""
    return zlib.compress(pickle.dumps(summary), level=1)


def _pack_blocks(
    prepare: Callable[[Block], Block],
    max_rows: int,
    max_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Prepare and pickle one block at a time, so no worker holds a whole partition of raw rows in memory."""
    for table in iter_chunks(batches, max_rows, max_bytes):
        block = prepare({name: table[name].to_numpy() for name in table.column_names})
        yield pa.record_batch({"block": [pickle.dumps(block)]})
        pa.default_memory_pool().release_unused()


@cache
def _freeze_imported_objects() -> None:
    """Freeze existing objects so the full garbage collection a worker runs after each task skips imported modules."""
    gc.freeze()
