"""Test min-cost flow against exhaustive search, and resharded output against the input rows."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod

from fitloom.llm.sharding import ShardedCorpus, reshard, stored_size
from fitloom.llm.sharding.flow import min_cost_flow, assign_blocks_to_shards
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import fetch


def _int_arrays(size: int, max_value: int):
    return st.lists(st.integers(0, max_value), min_size=size, max_size=size).map(
        np.array
    )


@settings(deadline=None)
@given(_int_arrays(3, 2), _int_arrays(3, 3), _int_arrays(9, 9))
def test_min_cost_flow_matches_exhaustive_search(supplies, capacities, costs):
    capacities[0] += max(supplies.sum() - capacities.sum(), 0)
    costs, sources = costs.reshape(3, 3), np.repeat(np.arange(3), supplies)
    assignments = (
        np.array(assignment, int)
        for assignment in product(range(3), repeat=len(sources))
    )
    min_cost = min(
        costs[sources, dst].sum()
        for dst in assignments
        if (np.bincount(dst, minlength=3) <= capacities).all()
    )
    flow = min_cost_flow(supplies, capacities, costs)
    assert (
        (flow >= 0).all()
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min_cost


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.integers(1, 500)), min_size=1, max_size=80
    ),
    st.integers(1, 6),
)
def test_shard_overflow_is_less_than_largest_block(blocks, shard_count):
    shards, sizes = np.array(blocks).T
    capacities = np.full(shard_count, -(-sizes.sum() // shard_count))
    assignments = assign_blocks_to_shards(
        shards, sizes, capacities, 1 - np.eye(5, shard_count, dtype=int)
    )
    assert (
        np.bincount(assignments, sizes, shard_count) < capacities + sizes.max()
    ).all()


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="hold 4 bytes"):
        min_cost_flow(np.array([5]), np.array([2, 2]), np.zeros((1, 2), int))


def _fetch_shard_assignments(corpus: ShardedCorpus):
    return fetch(
        corpus.read().select(
            "doc_id", "text", "shard", "slot", stored_size("text").alias("bytes")
        )
    )


def test_reshard_moves_only_excess_data_and_reuses_unchanged_files(spark, tmp_path):
    docs = documents(spark, [generate_text(i % 500, 5 + i % 20) for i in range(600)])
    old_shard = array(*map(lit, [0] * 6 + [1, 1, 2, 5]))[pmod(F.hash("text"), lit(10))]
    corpus = ShardedCorpus.write(docs, old_shard, str(tmp_path / "old"))
    result = reshard(corpus, 4, str(tmp_path / "new"))
    before = _fetch_shard_assignments(corpus)
    after = _fetch_shard_assignments(ShardedCorpus.load(spark, str(tmp_path / "new")))

    old_sizes = before.groupby("shard").bytes.sum()
    target_size = before.bytes.sum() / 4
    moved_bytes = (
        before.merge(after, on=["doc_id", "text", "bytes"])
        .query("shard_x != shard_y")
        .bytes.sum()
    )
    assert sorted(after.doc_id) == list(range(600))
    assert after.groupby("shard").bytes.sum().tolist() == pytest.approx(
        [target_size] * 4, rel=0.02
    )
    assert (
        moved_bytes
        == fetch(result.transfers).bytes.sum()
        == pytest.approx(old_sizes[0] - target_size + old_sizes[5], rel=0.02)
    )
    assert {
        path.split("/")[-2] for path in set(corpus.paths) & set(result.corpus.paths)
    } == {"shard=1", "shard=2"}
    assert (after.groupby("text").shard.nunique() == 1).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in after.groupby("shard").slot
    )


def test_file_count_is_bounded_by_shards_plus_tasks(spark_at_scale, tmp_path):
    docs = documents(spark_at_scale, [generate_text(i, 5) for i in range(400)])
    n_tasks = int(spark_at_scale.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(ShardedCorpus.write(docs, col("doc_id") % 10, str(tmp_path)).paths)
        < 10 + n_tasks
    )


def test_splits_duplicate_groups_that_exceed_shard_capacity(spark_at_scale, tmp_path):
    docs = documents(
        spark_at_scale, [generate_text(i * (i % 3 > 0), 10) for i in range(900)]
    )
    corpus = ShardedCorpus.write(docs, lit(None), str(tmp_path / "old"))
    sizes = (
        _fetch_shard_assignments(reshard(corpus, 8, str(tmp_path / "new")).corpus)
        .groupby("shard")
        .bytes.sum()
    )
    assert sizes.tolist() == pytest.approx([sizes.mean()] * 8, rel=0.03)


@pytest.mark.parametrize("condition", ["true", "false"])
def test_edge_case_rows_and_empty_input_are_unchanged(spark, tmp_path, condition):
    docs = make_edge_case_documents(spark).filter(condition)
    corpus = ShardedCorpus.write(
        docs.withColumn("shard", lit("stale")), lit(1), str(tmp_path / "old")
    )
    resharded_df = reshard(
        corpus, [10**6, 0, 10**6], str(tmp_path / "new")
    ).corpus.read()
    assert Counter(resharded_df.select(docs.columns).collect()) == Counter(
        docs.collect()
    )
    assert resharded_df.filter("shard = 1").count() == 0
