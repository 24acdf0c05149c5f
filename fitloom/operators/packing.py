"""Pack many narrow rows into a few compressed columnar batches to reduce shuffle cost.

Rows replicated across many trees are nearly identical, so the copies compress to almost nothing.
Spark also sorts and shuffles one record per batch and key instead of one per row.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fitloom.operators.salting import task_rows
from fitloom.workspace import ship_package


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: float = math.inf
) -> Iterator[pa.Table]:
    """Yield all rows in order, as tables that end at ``max_rows`` or with the batch that reaches ``max_bytes``."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            head = batch[: max_rows - num_rows]
            batch = batch[max_rows - num_rows :]
            buffer.append(head)
            num_rows = num_rows + len(head)
            num_bytes = num_bytes + head.nbytes
            if num_rows == max_rows or num_bytes >= max_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the non-key columns into compressed batches per key, without a shuffle.

    The result has the ``keys``, which must not contain nulls, a ``rows`` count and the serialized ``batch``.
    """
    ship_package(rows.sparkSession)
    keys, rows_per_task = list(keys), task_rows(rows.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= rows_per_task:
                yield _pack_by_key(pa.concat_batches(buffer), keys)
                buffer = []
        if buffer:
            yield _pack_by_key(pa.concat_batches(buffer), keys)

    return rows.mapInArrow(
        pack_partition,
        rows.select(keys)
        .schema.toNullable()
        .add("rows", "long")
        .add("batch", "binary"),
    )


def downcast_integers(rows: pa.Table) -> pa.Table:
    """Downcast each signed integer column to the smallest type that fits, to speed up copying and packing."""

    def downcast(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if not pa.types.is_signed_integer(column.type):
            return column
        low, high = (bound or 0 for bound in pc.min_max(column).as_py().values())
        return column.cast(pa.from_numpy_dtype(np.min_scalar_type(min(low, ~high))))

    return pa.table(
        list(map(downcast, rows.columns)), rows.column_names
    ).combine_chunks()


def as_batch(rows: pa.Table) -> bytes:
    """Serialize the rows to a compressed Arrow IPC stream, for use as one ``batch`` value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def unpack_batches(batches: pa.Table) -> pa.Table:
    """Deserialize packed batches into one table, without their key columns."""
    tables = (
        pa.ipc.open_stream(batch.as_buffer()).read_all() for batch in batches["batch"]
    )
    return pa.concat_tables(tables, promote_options="permissive").combine_chunks()


def group_by_key(
    rows: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield each distinct key tuple with its rows in their original order. Keys must not contain nulls."""
    codes = np.zeros(len(rows), np.int64)
    for key in keys:
        encoded = rows[key].combine_chunks().dictionary_encode()
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
    order = np.argsort(
        codes.astype(np.min_scalar_type(codes.max(initial=0))), kind="stable"
    )
    rows, starts = rows.take(order), np.flatnonzero(np.diff(codes[order], prepend=-1))
    for start, end in pairwise([*starts, len(rows)]):
        yield tuple(rows[key][start].as_py() for key in keys), rows[start:end]


def _pack_by_key(rows: pa.RecordBatch, keys: list[str]) -> pa.RecordBatch:
    records = [
        (*key, len(group), as_batch(group.drop_columns(keys)))
        for key, group in group_by_key(pa.table(rows), keys)
    ]
    fields = [
        *((key, rows[key].type) for key in keys),
        ("rows", pa.int64()),
        ("batch", pa.binary()),
    ]
    return pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(fields)))
