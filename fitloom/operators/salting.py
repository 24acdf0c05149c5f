"""Salt skewed keys that have too many rows for one task."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from fitloom.workspace import materialize_and_measure

TASK_ROWS_SETTING = "spark.fitloom.taskRows"
DEFAULT_TASK_ROWS = 200_000

# Caps the size of the skewed-key broadcast. Any key outside the most frequent ones has
# less than 1 / MAX_SALTED_KEYS of the rows, and is joined without being split.
MAX_SALTED_KEYS = 500_000


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single key."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so rows that contain them are cast to string first."""
    is_hashable = not re.search(r"\bmap<|\bvariant\b(?!:)", df.schema.simpleString())
    return F.hash("*" if is_hashable else struct("*").cast("string"))


def salt_skewed_keys(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], row_size: str = "1"
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split each skewed key's ``rows`` into task-sized salt buckets, and replicate its ``side`` rows to each bucket.

    Returns both DataFrames and their join keys, which end with ``_salt`` if any key is skewed.
    The salt is a hash of the row, so it is deterministic across task retries.
    ``row_size`` is a SQL expression for the number of logical rows that each record in ``rows`` represents.
    """
    limit = task_rows(rows.sparkSession)
    key_hash = xxhash64(*(col(key).try_cast(dict(side.dtypes)[key]) for key in keys))
    buckets_df = rows.groupBy(key_hash.alias("_key")).agg(
        expr(f"int(ceil(sum({row_size}) / {limit})) as _parts")
    )
    most_skewed_df = (
        buckets_df.filter("_parts > 1").orderBy(desc("_parts")).limit(MAX_SALTED_KEYS)
    )
    skewed_df, (num_skewed,) = materialize_and_measure(most_skewed_df, count("*"))
    if num_skewed == 0:
        return rows, side, list(keys)

    joined_dfs = (
        df.join(broadcast(skewed_df), key_hash == col("_key"), "left")
        for df in (rows, side)
    )
    rows, side, keys = salt_keys(*joined_dfs, keys, coalesce("_parts", lit(1)))
    return rows.drop("_key", "_parts"), side.drop("_key", "_parts"), keys


def salt_keys(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], num_buckets: Column
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt keys as in ``salt_skewed_keys``, using the given number of salt buckets for each key."""
    row_salt = pmod(row_hash(rows), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        rows.withColumn("_salt", row_salt),
        side.withColumn("_salt", all_salts),
        [*keys, "_salt"],
    )
