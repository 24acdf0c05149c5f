import pyarrow as pa

from fitloom.operators.packing import (
    as_batch,
    group_by_key,
    downcast_integers,
    pack_rows,
    unpack_batches,
)


def test_pack_unpack_round_trip_preserves_rows_per_key(spark):
    df = spark.range(5000, numPartitions=3).selectExpr(
        "int(id % 4) as tree", "repeat('L', id % 3) as path", "id"
    )
    batches = pack_rows(df, ["tree", "path"]).toArrow()
    assert len(batches) == 3 * 12 and sum(batches["rows"].to_pylist()) == 5000
    for (tree, path), key_batches in group_by_key(batches, ["tree", "path"]):
        expected = [
            row_id
            for row_id in range(5000)
            if (row_id % 4, row_id % 3) == (tree, len(path))
        ]
        assert sorted(unpack_batches(key_batches)["id"].to_pylist()) == expected


def test_empty_input_produces_no_batches(spark):
    assert pack_rows(spark.range(0).selectExpr("id", "1 as key"), ["key"]).count() == 0


def test_unpack_preserves_values_of_batches_downcast_to_different_types():
    chunks = [
        [-128, 127],
        [128],
        [-129, None],
        [None],
        [],
        [2**31],
        [-(2**63), 2**63 - 1],
    ]
    tables = [
        downcast_integers(pa.table({"x": pa.array(chunk, pa.int64())}))
        for chunk in chunks
    ]
    assert [table["x"].type.bit_width for table in tables] == [8, 16, 16, 8, 8, 64, 64]
    assert unpack_batches(pa.table({"batch": list(map(as_batch, tables))}))[
        "x"
    ].to_pylist() == sum(chunks, [])
