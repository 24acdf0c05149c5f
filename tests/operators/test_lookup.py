import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id
from pyspark.sql.types import StructType

from fitloom.operators.cogroup import cogroup_in_parts
from fitloom.operators.lookup import BROADCAST_SETTING, Lookup, join_lookup
from fitloom.operators.salting import TASK_ROWS_SETTING


def _rows_with_hot_key(spark):
    return spark.range(6000).selectExpr(
        "id", "case when id % 10 < 8 then 7 when id % 10 = 8 then id end as key"
    )


def test_both_join_strategies_are_null_safe_and_preserve_all_rows(
    spark, spark_at_scale
):
    lookup_rows = [(7, "hot"), (None, "null"), (18, "rare"), (5, "unused")]
    for session in (spark, spark_at_scale):
        lookup_df = session.createDataFrame(lookup_rows, "key int, name string")
        joined_df = join_lookup(_rows_with_hot_key(session), lookup_df, ["key"])
        assert joined_df.columns == ["id", "key", "name"]
        assert dict(joined_df.groupBy("name").count().collect()) == {
            "hot": 4800,
            "null": 600,
            "rare": 1,
            None: 599,
        }


def test_hot_key_is_salted_across_partitions_when_lookup_is_large(spark_at_scale):
    lookup_df = spark_at_scale.range(100).selectExpr("id as key", "id as value")
    joined_df = join_lookup(_rows_with_hot_key(spark_at_scale), lookup_df, ["key"])
    partition_counts = (
        joined_df.groupBy(spark_partition_id())
        .agg(count_if(col("value") == 7))
        .collect()
    )
    assert max(count for _, count in partition_counts) < 0.6 * 4800


@pytest.mark.parametrize(
    "extra", ["map('id', id)", "array(struct(map('id', id)))", "parse_json(string(id))"]
)
def test_rows_with_unhashable_columns_are_salted(spark_at_scale, extra):
    df = (
        _rows_with_hot_key(spark_at_scale)
        .filter("key = 7")
        .selectExpr("key", f"{extra} as extra")
    )
    joined_df = join_lookup(
        df, spark_at_scale.range(100).selectExpr("id as key", "id as value"), ["key"]
    )
    partition_counts = [
        count
        for _, count in joined_df.groupBy(spark_partition_id())
        .agg(F.count("value"))
        .collect()
    ]
    assert sum(partition_counts) == 4800 and max(partition_counts) < 0.6 * 4800


@pytest.mark.parametrize("nested", ["array(struct({}))", "map('note', {})"])
def test_size_is_measured_in_bytes_including_nested_values(spark, nested):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "10000")
    for expr, is_small in (("'short'", True), ("repeat('x', 5000)", False)):
        assert (
            Lookup.of(
                session.range(3).selectExpr("id", f"{nested.format(expr)} as nested")
            ).is_small
            == is_small
        )


def test_size_is_recomputed_for_subset_of_large_lookup(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "1000")
    lookup = Lookup.of(session.range(1000))
    assert not lookup.is_small
    assert lookup.part(lambda df: df.filter("id < 5")).is_small


@pytest.mark.parametrize(
    "task_rows", [pytest.param(1000, id="counted"), pytest.param(2000, id="uncounted")]
)
def test_cogroup_splits_hot_key_and_replicates_side_rows(spark, task_rows):
    spark = spark.newSession()
    spark.conf.set(TASK_ROWS_SETTING, str(task_rows))
    side_df = spark.createDataFrame(
        [(7, 1), (7, 2), (18, 3), (5, 4)], "key bigint, value int"
    )

    def count_rows(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
        return pa.table(
            {"key": rows["key"][:1], "rows": [len(rows)], "side": [len(side_rows)]}
        )

    schema = StructType.fromDDL("key bigint, rows bigint, side bigint")
    calls = cogroup_in_parts(
        _rows_with_hot_key(spark), side_df, ["key"], count_rows, schema, 6000, 6000
    ).collect()
    hot_key_calls = [call for call in calls if call.key == 7]
    assert sum(call.rows for call in hot_key_calls) == 4800
    assert all(call.rows < task_rows + 100 and call.side == 2 for call in hot_key_calls)
    assert [tuple(call) for call in calls if call.key != 7] == [(18, 1, 1)]
