"""Distributed row numbers and running totals for data too large to sort in one task.

An unpartitioned window, or a window over a skewed group, sorts everything in a single task. These
functions range-partition the rows instead, then apply offsets computed from the other partitions.
Only one or two summary rows per partition are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from fitloom.functions.vectors import array_literal
from fitloom.operators.lookup import Lookup, join_lookup
from fitloom.workspace import materialize_and_measure, create_small_dataframe

Order = Sequence[Column | str]


def _freeze_slices(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the rows with their partition id as ``_slice``, and return them with the partition count.

    Range boundaries come from a sample; the checkpoint ensures that all later steps see the same ones.
    """
    sliced_df, (max_id,) = materialize_and_measure(
        df.withColumn("_slice", spark_partition_id()), F.max("_slice")
    )
    return sliced_df, (max_id or 0) + 1


def with_position(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Sort the rows and add consecutive row numbers starting at 1.

    End ``order_by`` with a unique key: it breaks ties and lets a long run of equal values span partitions.
    """
    sliced_df, num_slices = _freeze_slices(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    offsets, position = [1] * num_slices, 1
    if num_slices > 1:
        for index, size, first_id in sorted(
            sliced_df.groupBy("_slice").agg(count("*"), F.min(output_col)).collect()
        ):
            offsets[index] = position - first_id
            position += size
    offset = get(array_literal(offsets, "array<bigint>"), "_slice")
    return sliced_df.withColumn(output_col, col(output_col) + offset).drop("_slice")


def with_position_in_group(
    df: DataFrame, by: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1 within each group, for groups of any size."""
    numbered_df = with_position(df, [*by, *order_by], output_col)
    starts_df = numbered_df.groupBy(*by).agg(F.min(output_col).alias("_start"))
    return (
        join_lookup(numbered_df, starts_df, by)
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start")
    )


def with_running_totals(
    df: DataFrame, order_by: Order, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add each column's running total within its group, ``<column>_so_far``, and group total, ``<column>_total``.

    ``columns`` must not contain nulls, and ``order_by`` must be unique within a group.
    """
    sliced_df, num_slices = _freeze_slices(df.repartitionByRange(*by, *order_by))
    window = Window.partitionBy("_slice", *by).orderBy(*order_by)
    frame_ends = {"so_far": Window.currentRow, "total": Window.unboundedFollowing}
    frames = {
        suffix: window.rowsBetween(Window.unboundedPreceding, end)
        for suffix, end in frame_ends.items()
    }
    sums = {
        f"{column}_{suffix}": F.sum(column).over(frame)
        for suffix, frame in frames.items()
        for column in columns
    }
    if num_slices > 1:
        offsets_df = _get_cross_slice_sums(sliced_df, columns, by).toDF(
            "_slice", *by, *sums
        )
        sliced_df = Lookup(offsets_df, is_small=True).attach(sliced_df, ["_slice", *by])
        sums = {
            name: local_sum + coalesce(name, lit(0)) for name, local_sum in sums.items()
        }
    return sliced_df.withColumns(sums).drop("_slice")


def _get_cross_slice_sums(
    sliced_df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the sums over preceding partitions and over all other partitions for each boundary group.

    Only a partition's first and last group can span multiple partitions.
    """
    sums_df = sliced_df.groupBy("_slice", *by).agg(
        *(F.sum(column).alias(column) for column in columns)
    )
    summary = struct(*by, *columns)
    sums_by_group = defaultdict(dict)
    for index, *boundaries in sorted(
        sums_df.groupBy("_slice").agg(F.min(summary), F.max(summary)).collect()
    ):
        for boundary in boundaries:
            sums_by_group[boundary[: len(by)]][index] = boundary[len(by) :]

    rows = []
    for group, slice_sums in sums_by_group.items():
        running = list(
            accumulate(
                slice_sums.values(),
                lambda left, right: [a + b for a, b in zip(left, right)],
            )
        )
        for (index, local), prefix in zip(slice_sums.items(), running):
            rows.append(
                (
                    index,
                    *group,
                    *(
                        a - b
                        for totals in (prefix, running[-1])
                        for a, b in zip(totals, local)
                    ),
                )
            )
    schema = sums_df.select(
        "*", *(col(column).alias(f"_other_{column}") for column in columns)
    ).schema
    return create_small_dataframe(sliced_df.sparkSession, rows, schema)
