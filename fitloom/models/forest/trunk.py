"""The trunk: the upper levels of all trees, split by Spark aggregations. Its split rules are broadcast to executors."""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from fitloom.models.draws import keyed_hash
from fitloom.models.forest.samples import CaseBatch
from fitloom.models.forest.spec import NODE_COLUMNS, ForestSpec, gini_decrease
from fitloom.models.forest.subtrees import ranked
from fitloom.operators.cogroup import spread
from fitloom.operators.lookup import Lookup
from fitloom.operators.ordering import with_running_totals
from fitloom.operators.packing import iter_chunks
from fitloom.operators.salting import task_rows
from fitloom.workspace import materialize, ship_package

_SUM_COLUMNS = ("weight", "positives", "rows")
_TRIAL_COLUMNS = (*NODE_COLUMNS, "_trial", "feature")
_PER_VALUE_SCHEMA = "tree int, path string, _trial int, feature int, value double, weight double, positives double, rows long"
_PACKED_SCHEMA = (
    "tree long, path string, _trial long, feature long, part long, entries binary"
)

# A histogram entry: one chunk's partial sums for one feature value.
_ENTRY_DTYPE = np.dtype(
    [("value", float), *((name, np.uint32) for name in _SUM_COLUMNS)]
)

# A node's values are hash-partitioned so that each partition covers at most about this many task-sized nodes.
NODES_PER_PART = 4


class SplitRule(NamedTuple):
    """The split condition of a trunk node. A leaf has no ``feature``; ``left_levels`` is delta-encoded and compressed."""

    feature: int | None
    split_point: float | None
    left_levels: bytes | None
    rows: int
    left_rows: int | None

    def goes_left(self, values: np.ndarray) -> np.ndarray:
        if self.left_levels is None:
            return values <= self.split_point
        return np.isin(
            values.astype(np.int64),
            np.frombuffer(zlib.decompress(self.left_levels), np.int64).cumsum(),
        )


@dataclass(frozen=True)
class TrunkLevel:
    """The trunk nodes at one depth.

    ``nodes`` holds each node's ``weight``, ``positives`` and ``rows`` and, for non-leaf nodes, the
    ``feature`` index, ``split_point``, ``gain`` and ``left_rows``. Categorical splits have no split
    point; instead, ``left_levels`` holds one row per category ``value`` routed left.
    ``rules`` is a compact broadcast of both tables that maps each (tree, path) to a ``SplitRule``.
    """

    nodes: Lookup
    left_levels: Lookup
    rules: Broadcast

    @classmethod
    def of(cls, nodes: Lookup, left_levels: Lookup) -> "TrunkLevel":
        spark = nodes.table.sparkSession
        ship_package(spark)

        def compress(categories: pa.Table) -> pa.Table:
            deltas = np.diff(
                np.sort(categories["value"].to_numpy().astype(np.int64)), prepend=0
            )
            return categories.select(NODE_COLUMNS)[:1].append_column(
                "left_levels", [[zlib.compress(deltas.tobytes())]]
            )

        compressed_df = left_levels.table.groupBy(*NODE_COLUMNS).applyInArrow(
            compress, "tree int, path string, left_levels binary"
        )
        rows = (
            nodes.table.join(compressed_df, list(NODE_COLUMNS), "left")
            .select(*NODE_COLUMNS, *SplitRule._fields)
            .collect()
        )
        return cls(
            nodes,
            left_levels,
            spark.sparkContext.broadcast(
                {row[:2]: SplitRule(*row[2:]) for row in rows}
            ),
        )


def descend_trunk(
    rules: Sequence[Broadcast],
    tree: int,
    values: np.ndarray,
    rows: np.ndarray,
    drop_leaves: bool = False,
) -> Iterator[tuple[str, np.ndarray]]:
    """Route the given ``rows`` of a feature matrix through a tree's trunk, yielding each exit path and its row indices."""
    stack = [("", rows)]
    while stack:
        path, rows = stack.pop()
        if not len(rows):
            continue
        rule = (
            rules[len(path)].value.get((tree, path)) if len(path) < len(rules) else None
        )
        if rule and rule.feature is not None:
            goes_left = rule.goes_left(values[rule.feature][rows])
            stack += [
                (path + "R", rows.compress(~goes_left)),
                (path + "L", rows.compress(goes_left)),
            ]
        elif not (rule and drop_leaves):
            yield path, rows


def grow_trunk(
    rows: DataFrame,
    make_case_batch: Callable[[pa.Table], CaseBatch],
    spec: ForestSpec,
    case_count: int,
) -> list[TrunkLevel]:
    """Split level by level until every node is a leaf or fits in a task."""
    trunk = []
    node_sizes = {(tree, ""): case_count for tree in range(1, spec.trees + 1)}
    while node_sizes:
        trunk.append(
            _split(
                _aggregate_by_value(rows, make_case_batch, trunk, node_sizes, spec),
                spec,
            )
        )
        node_sizes = {
            (tree, path + direction): size
            for (tree, path), rule in trunk[-1].rules.value.items()
            if rule.feature is not None
            for direction, size in zip(
                "LR", (rule.left_rows, rule.rows - rule.left_rows)
            )
            if size > spec.task_rows
        }
    return trunk


def _aggregate_by_value(
    rows: DataFrame,
    make_case_batch: Callable[[pa.Table], CaseBatch],
    trunk: Sequence[TrunkLevel],
    node_sizes: dict[tuple[int, str], int],
    spec: ForestSpec,
) -> DataFrame:
    """Sum weight, positives and rows by candidate feature and value for each node in ``node_sizes``.

    Tasks pre-aggregate their rows one tree at a time, and the partial sums are shuffled as packed binary. When
    one task receives all of a node's values for a numeric feature, it emits only the two sides of the best split.
    """
    ship_package(rows.sparkSession)
    rules = [level.rules for level in trunk]
    chunk_size = task_rows(rows.sparkSession)
    candidate_features = {
        node: spec.tried_features(spec.node_key(*node))[0].tolist()
        for node in node_sizes
    }
    partition_counts = {
        node: math.ceil(size / (NODES_PER_PART * spec.task_rows))
        for node, size in node_sizes.items()
    }

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cases in map(make_case_batch, iter_chunks(batches, chunk_size)):
            distinct_values, ranks = zip(*map(ranked, cases.values))
            for tree in sorted({tree for tree, _ in candidate_features}):
                (sampled_indices, weight, positives), records = cases.sample(tree), []
                for path, node_rows in descend_trunk(
                    rules, tree, cases.values, sampled_indices
                ):
                    if (tree, path) not in candidate_features:
                        continue
                    columns = weight[node_rows], positives[node_rows], None
                    for trial, feature in enumerate(candidate_features[tree, path]):
                        entries = _build_histogram_entries(
                            distinct_values[feature], ranks[feature][node_rows], columns
                        )
                        records += [
                            (tree, path, trial, feature, *part)
                            for part in _hash_partition_entries(
                                entries, partition_counts[tree, path]
                            )
                        ]
                if records:
                    yield pa.record_batch(
                        list(map(list, zip(*records))),
                        [*_TRIAL_COLUMNS, "part", "entries"],
                    )

    def merge_histograms(packed: pa.Table) -> pa.Table:
        tree, path, _, feature = trial_keys = [
            packed[name][0].as_py() for name in _TRIAL_COLUMNS
        ]
        entries = np.frombuffer(b"".join(packed["entries"].to_pylist()), _ENTRY_DTYPE)
        values, ranks = ranked(entries["value"])
        sums = np.array([np.bincount(ranks, entries[name]) for name in _SUM_COLUMNS])
        if (
            partition_counts[tree, path] == 1
            and feature not in spec.unordered_numbers
            and len(values) > 2
        ):
            values, sums = _sides_of_best_cut(values, sums)
        key_columns = (
            pa.repeat(key if key is path else np.int32(key), len(values))
            for key in trial_keys
        )
        return pa.table(
            [*key_columns, values, *sums[:2], sums[2].astype(np.int64)],
            [*_TRIAL_COLUMNS, "value", *_SUM_COLUMNS],
        )

    partitioned_df = spread(
        rows.mapInArrow(build_histograms, _PACKED_SCHEMA),
        [*_TRIAL_COLUMNS, "part"],
        sum(node_sizes.values()) // spec.trees,
    )
    return materialize(
        partitioned_df.groupBy(*_TRIAL_COLUMNS, "part").applyInArrow(
            merge_histograms, _PER_VALUE_SCHEMA
        )
    )


def _build_histogram_entries(
    values: np.ndarray, ranks: np.ndarray, columns: Sequence[np.ndarray | None]
) -> np.ndarray:
    """Sum the columns for each observed value. Adding zero normalizes -0.0 to 0.0."""
    sums = [np.bincount(ranks, column) for column in columns]
    observed = np.flatnonzero(sums[-1])
    return np.rec.fromarrays(
        [values[observed] + 0.0, *(column[observed] for column in sums)], _ENTRY_DTYPE
    ).view(np.ndarray)


def _hash_partition_entries(entries: np.ndarray, parts: int) -> list[tuple[int, bytes]]:
    """Hash-partition entries by value and return (partition ID, packed entries) for each non-empty partition."""
    if parts == 1:
        return [(0, entries.tobytes())]
    partition_ids = keyed_hash(entries["value"].view(np.uint64), np.uint64(0)) % parts
    order = np.argsort(partition_ids.astype(np.min_scalar_type(parts)), kind="stable")
    distinct_ids, starts = np.unique(partition_ids[order], return_index=True)
    return [
        (int(partition_id), group.tobytes())
        for partition_id, group in zip(
            distinct_ids, np.split(entries.take(order), starts[1:])
        )
    ]


def _sides_of_best_cut(
    values: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two values adjacent to the best split, each with the totals for its side.

    ``values`` must be sorted in ascending order. Ties go to the first split.
    """
    prefix_sums = sums.cumsum(axis=1)
    weight, positives, _ = prefix_sums
    best = gini_decrease(
        positives[:-1], weight[:-1], positives[-1], weight[-1]
    ).argmax()
    return values[best : best + 2], np.column_stack(
        [prefix_sums[:, best], prefix_sums[:, -1] - prefix_sums[:, best]]
    )


def _best_cut(spec: ForestSpec, left_positives: Column, left_weight: Column) -> Column:
    """Build an aggregate expression that selects the best valid split, given each candidate's left-side sums."""
    positives = col("positives_total")
    weight = col("weight_total")
    is_splittable = (weight > spec.node_size) & (positives > 0) & (positives < weight)
    tiebreaker = struct(-col("_trial"), -col("place"), -col("value"))
    gain = gini_decrease(left_positives, left_weight, positives, weight).alias("gain")
    candidate = struct(
        gain,
        tiebreaker,
        "feature",
        "place",
        "value",
        col("rows_so_far").alias("left_rows"),
    )
    return F.max(
        when(is_splittable & (left_weight > 0) & (left_weight < weight), candidate)
    )


def _split(per_value: DataFrame, spec: ForestSpec) -> TrunkLevel:
    """Find the exact best split for each node in ``per_value``.

    With two classes, the best subset of categories is a prefix of the categories sorted by positive
    rate (Breiman et al., 1984), so both numeric and categorical features need only running totals.
    """
    is_categorical = col("feature").isin(spec.unordered_numbers)
    sortable_df = per_value.withColumn(
        "place",
        when(is_categorical, expr("positives / weight")).otherwise(col("value")),
    )
    cumulative_df = with_running_totals(
        sortable_df, ["place", "value"], _SUM_COLUMNS, by=[*NODE_COLUMNS, "feature"]
    )

    # Inclusive running totals give the last value left of the best split; exclusive totals give the first on its right.
    last_on_left = _best_cut(spec, col("positives_so_far"), col("weight_so_far"))
    first_on_right = _best_cut(
        spec, expr("positives_so_far - positives"), expr("weight_so_far - weight")
    )
    midpoint = expr(
        "if(value / 2 + next_value / 2 < next_value, value / 2 + next_value / 2, value)"
    )
    nodes = Lookup.of(
        cumulative_df.groupBy(
            *NODE_COLUMNS, *(expr(f"{name}_total as {name}") for name in _SUM_COLUMNS)
        )
        .agg(last_on_left.alias("best"), first_on_right["value"].alias("next_value"))
        .withColumns(
            {
                name: col("best")[name]
                for name in ("gain", "feature", "place", "value", "left_rows")
            }
        )
        .withColumn("split_point", when(~is_categorical, midpoint))
        .drop("best", "next_value")
    )
    split_boundaries = nodes.part(
        lambda df: df.selectExpr(
            *NODE_COLUMNS, "feature as chosen", "(place, value) as last_left"
        )
    )
    left_levels_df = split_boundaries.attach(
        cumulative_df.filter(is_categorical), NODE_COLUMNS
    )
    left_levels_df = left_levels_df.filter(
        "feature = chosen and (place, value) <= last_left"
    ).select(*NODE_COLUMNS, "value")
    return TrunkLevel.of(nodes, Lookup.of(left_levels_df))
