"""Test the data each task loads when aggregating cached blocks, and the partial results it returns to the driver."""

import numpy as np

from fitloom.models import blocks
from fitloom.models.blocks import Blocks, block_count


def test_partial_aggregate_count_does_not_grow_with_row_count(spark):
    n_cores = spark.sparkContext.defaultParallelism
    n_rows = n_cores * blocks.MAX_BLOCK_ROWS
    assert (
        block_count(spark, 20 * n_rows) == block_count(spark, n_rows) == max(n_cores, 2)
    )


def test_task_merges_size_limited_blocks_in_order(spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 40)
    driver_merge_sizes = []

    def merge(partials: list) -> list:
        driver_merge_sizes.append(len(partials))
        return [ids for partial in partials for ids in partial]

    with Blocks.of(spark.range(1000, numPartitions=2)) as cached:
        ids_per_block = cached.aggregate(lambda block: [block["id"]], merge)
    assert driver_merge_sizes == [2] and max(map(len, ids_per_block)) == 40
    assert np.concatenate(ids_per_block).tolist() == list(range(1000))


def test_block_byte_size_is_bounded_for_wide_rows(spark):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        *(f"id + {i} as x{i}" for i in range(40))
    )
    with Blocks.of(df) as cached:
        max_block_bytes = cached.aggregate(
            lambda block: sum(column.nbytes for column in block.values()), max
        )
        assert cached.aggregate(lambda block: len(block["x0"]), sum) == 100_000
    assert max_block_bytes < 20_000_000


def test_aggregate_excludes_update_only_columns(spark):
    def add_bulk(block):
        return {"total": block.get("total", 0) + block["bulk"].sum()}

    df = spark.range(100, numPartitions=2).selectExpr("id", "2 * id as bulk")
    with Blocks.of(df, for_updates=["bulk"]) as cached, cached.fork() as forked:
        for iteration in (1, 2):
            forked.update(add_bulk)
            assert forked.aggregate(set, lambda names: set.union(*names)) == {
                "id",
                "total",
            }
            assert (
                forked.aggregate(lambda block: block["total"], sum) == iteration * 9900
            )
