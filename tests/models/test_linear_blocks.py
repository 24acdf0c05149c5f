"""Test how much training data a worker holds in memory at once during a linear fit."""

from fitloom.models.blocks import Blocks
from fitloom.models.linear import LinearGrid, Setting


def test_fit_processes_all_rows_in_bounded_size_blocks(spark, monkeypatch):
    n_rows = 60_000 * spark.sparkContext.defaultParallelism
    features = [f"x{i}" for i in range(8)]
    columns = (f"sin(id * {i + 1}) as {name}" for i, name in enumerate(features))
    df = spark.range(n_rows).selectExpr(*columns, "string(id % 3 = 0) as label")
    original_aggregate = Blocks.aggregate
    block_sizes = []

    def aggregate_spy(blocks, summarize, merge):
        def measure_block(block):
            return [
                (block["count"].sum(), sum(column.nbytes for column in block.values()))
            ]

        if not block_sizes:
            block_sizes.extend(
                original_aggregate(blocks, measure_block, lambda parts: sum(parts, []))
            )
        return original_aggregate(blocks, summarize, merge)

    monkeypatch.setattr(Blocks, "aggregate", aggregate_spy)
    LinearGrid.fit(df, features, "label", [Setting("squared_hinge", "l2", 1.0)])
    block_rows, block_bytes = zip(*block_sizes)
    assert sum(block_rows) == n_rows and max(block_bytes) < 2_000_000
