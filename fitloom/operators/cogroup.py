"""Cogroup rows with a side table that is bounded per key, and apply an Arrow function to each group."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.operators.salting import salt_skewed_keys, salt_keys, task_rows
from fitloom.workspace import materialize, ship_package

# Up to this many salt buckets, replicating the whole side table is cheaper than recomputing the rows to count them.
UNCOUNTED_PARTS = 4


def spread(
    df: DataFrame, keys: Sequence[str], work_rows: int, tasks_per_core: int = 1
) -> DataFrame:
    """Hash-partition before a compute-heavy step, where Spark would otherwise coalesce partitions by size.

    ``work_rows`` estimates the rows that the next step processes; there is always at least one partition per core.
    A small number of expensive keys hashes unevenly, so raise ``tasks_per_core`` to compensate.
    """
    spark = df.sparkSession
    num_partitions = min(
        math.ceil(work_rows / task_rows(spark)),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(
        max(num_partitions, tasks_per_core * spark.sparkContext.defaultParallelism),
        *keys
    )


def cogroup_in_parts(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    rows_per_key: int,
    work_rows: int,
    row_size: str = "1",
    is_costly: bool = False,
) -> DataFrame:
    """Call ``func`` on each bucket of a key's ``rows``, together with all of that key's ``side`` rows.

    Keys present in only one input are skipped. The caller must keep ``side`` small per key. ``rows`` may
    be skewed, with up to ``rows_per_key`` rows per key. If that is too many for one task, keys are salted
    and ``side`` is replicated to each bucket: all keys if a few buckets are enough, otherwise only those
    measured as skewed. See ``spread`` for ``work_rows`` and ``salt_skewed_keys`` for ``row_size``.
    Set ``is_costly`` to materialize ``rows`` before counting them, so that they are not computed twice.
    """
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(schema)
    max_buckets = math.ceil(rows_per_key / task_rows(rows.sparkSession))
    if max_buckets > UNCOUNTED_PARTS:
        rows, side, keys = salt_skewed_keys(
            materialize(rows) if is_costly else rows, side, keys, row_size
        )
    elif max_buckets > 1:
        rows, side, keys = salt_keys(rows, side, keys, lit(max_buckets))

    def apply_to_bucket(bucket_rows: pa.Table, side_rows: pa.Table) -> pa.Table:
        if not len(bucket_rows) or not len(side_rows):
            return arrow_schema.empty_table()
        return func(bucket_rows, side_rows).cast(arrow_schema)

    # Re-alias the columns: those that both inputs inherit from one table are otherwise ambiguous to Spark.
    grouped_rows, grouped_side = (
        spread(df.toDF(*df.columns), keys, work_rows).groupBy(*keys)
        for df in (rows, side)
    )
    return grouped_rows.cogroup(grouped_side).applyInArrow(apply_to_bucket, schema)
