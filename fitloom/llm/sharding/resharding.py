"""Change the number or size of shards while minimizing data movement and file rewrites."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from fitloom.llm.sharding.corpus import (
    DEFAULT_BLOCKS,
    ShardedCorpus,
    hash_to_block,
    file_key,
    stored_size,
    write_shard_files,
)
from fitloom.llm.sharding.flow import assign_blocks_to_shards
from fitloom.operators.lookup import Lookup
from fitloom.workspace import materialize_and_measure, create_small_dataframe

# A block larger than half a shard is hash-partitioned by document ID into this many parts.
PARTS_PER_BLOCK = 256

_UNIT_KEYS = ["shard", "block", "part"]


@dataclass(frozen=True)
class Resharding:
    """The resharded corpus and the ``bytes`` moved from each ``shard`` to each different ``new_shard``."""

    corpus: ShardedCorpus
    transfers: DataFrame


def reshard(
    corpus: ShardedCorpus,
    capacities: int | Sequence[int],
    output_dir: str,
    cost_fn: Callable[[int, int], int] = lambda src, dst: int(src != dst),
    num_blocks: int = DEFAULT_BLOCKS,
) -> Resharding:
    """Reshard the corpus to the given byte capacities, or into that many equal shards if given an integer.

    Transfers are planned as a minimum-cost flow. ``cost_fn`` gives the cost per byte; the default minimizes
    bytes moved. Only files with an outgoing block are rewritten, to ``output_dir`` and without a shuffle. The
    original corpus stays readable. The plan has about ``num_blocks`` entries per source shard at any data size.

    Identical texts in a source shard stay co-located unless they would fill more than half a shard. Null and
    empty texts count as one byte, duplicate rows are preserved, and an empty corpus stays empty.
    """
    spark = corpus.spark
    per_file_df = (
        _scan_with_blocks(corpus, num_blocks)
        .groupBy("file", *_UNIT_KEYS)
        .agg(F.sum(stored_size("row.text")).alias("bytes"))
    )
    per_file_df, (total_bytes,) = materialize_and_measure(per_file_df, F.sum("bytes"))
    if isinstance(capacities, int):
        capacities = [math.ceil((total_bytes or 1) / capacities)] * capacities
    part = _part_if_oversized(per_file_df, limit=min(filter(None, capacities)) / 2)
    per_file_df = per_file_df.withColumn("part", part)

    units_df = per_file_df.groupBy(*_UNIT_KEYS).agg(
        F.sum("bytes").alias("bytes"), F.min("file").alias("file")
    )
    plan = _plan_moves(units_df, np.array(capacities, np.int64), cost_fn)
    moves = Lookup.of(
        create_small_dataframe(
            spark,
            plan,
            "shard int, block bigint, part bigint, bytes bigint, new_shard int",
        )
    )
    outgoing_df = moves.attach(per_file_df.drop("bytes"), _UNIT_KEYS).filter(
        "new_shard is not null"
    )
    affected_files = {
        row.file for row in outgoing_df.select("file").distinct().collect()
    }

    affected_corpus = replace(
        corpus,
        paths=[path for path in corpus.paths if file_key(path) in affected_files],
    )
    affected_df = moves.attach(
        _scan_with_blocks(affected_corpus, num_blocks).withColumn("part", part),
        _UNIT_KEYS,
    )
    reassigned_df = affected_df.select(
        "row.*", coalesce("new_shard", "shard").alias("shard")
    )
    paths = [path for path in corpus.paths if file_key(path) not in affected_files]
    paths += write_shard_files(reassigned_df, f"{output_dir}/files")
    transfers_df = moves.table.groupBy("shard", "new_shard").agg(
        F.sum("bytes").alias("bytes")
    )
    return Resharding(replace(corpus, paths=paths).save(output_dir), transfers_df)


def _scan_with_blocks(corpus: ShardedCorpus, num_blocks: int) -> DataFrame:
    part = pmod(xxhash64("row.doc_id"), lit(PARTS_PER_BLOCK))
    return corpus.scan().withColumns(
        {"block": hash_to_block("row.text", num_blocks), "part": part}
    )


def _part_if_oversized(per_file_df: DataFrame, limit: float) -> Column:
    """Return ``part`` for blocks larger than ``limit`` bytes, and 0 otherwise."""
    block_sizes_df = per_file_df.groupBy("shard", "block").agg(
        F.sum("bytes").alias("bytes")
    )
    oversized_blocks = [
        row.block for row in block_sizes_df.filter(col("bytes") > limit).collect()
    ]
    return when(col("block").isin(oversized_blocks), col("part")).otherwise(0)


def _plan_moves(
    units_df: DataFrame, capacities: np.ndarray, cost_fn: Callable[[int, int], int]
) -> list[tuple]:
    """Return the units to move, with their size and new shard. Assigning in file order leaves most files untouched."""
    sorted_units = sorted(
        units_df.collect(), key=lambda unit: (unit.file, unit.block, unit.part)
    )
    if not sorted_units:
        return []
    src_shards, sizes = np.array([(unit.shard, unit.bytes) for unit in sorted_units]).T
    costs = np.array(
        [
            [cost_fn(src, dst) for dst in range(len(capacities))]
            for src in range(src_shards.max() + 1)
        ]
    )
    assignments = assign_blocks_to_shards(src_shards, sizes, capacities, costs).tolist()
    return [
        (*unit[:-1], dst)
        for unit, dst in zip(sorted_units, assignments)
        if dst != unit.shard
    ]
