"""Random forest training, scoring and persistence."""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from fitloom.models.forest.samples import (
    CaseBatch,
    prepare_training_rows,
    sort_by_features,
)
from fitloom.models.forest.spec import NODE_COLUMNS, ForestSpec
from fitloom.models.forest.subtrees import (
    LEAF,
    SUBTREE_SCHEMA,
    Subtree,
    feature_matrix,
    grow_subtree,
)
from fitloom.models.forest.trunk import TrunkLevel, descend_trunk, grow_trunk
from fitloom.operators.cogroup import cogroup_in_parts, spread
from fitloom.operators.lookup import Lookup, join_lookup
from fitloom.operators.packing import (
    as_batch,
    group_by_key,
    iter_chunks,
    downcast_integers,
    unpack_batches,
)
from fitloom.operators.salting import task_rows
from fitloom.workspace import (
    run_concurrently,
    materialize,
    materialize_and_measure,
    ship_package,
)

# Merge rows with identical features when the fraction of distinct rows is below this. Merging does not change the trees.
WORTH_MERGING = 0.8

# A bundle holds the subtrees of consecutive trees at one path. Rows are shuffled once per bundle, not once per tree.
BUNDLE_KEYS = ("tree_group", "path")

# Target number of task-sized nodes per shuffle partition in each batch of trees.
NODES_PER_PARTITION = 4

# Votes are counted in buckets of this many consecutive case IDs, so that an offset within a bucket fits in two bytes.
CASES_PER_TALLY = 2**16

# Maps a table chunk to (tree, rows, feature matrix, selected row indices) tuples, ordered by tree.
PerTreeFn = Callable[[pa.Table], Iterator[tuple[int, pa.Table, np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Forest:
    """A fitted random forest: the trunk levels, plus one row in ``subtrees`` for each path that exits the trunk.

    A loaded forest can score rows, but has no ``training`` data for out-of-bag diagnostics.
    """

    spec: ForestSpec
    trunk: list[TrunkLevel]
    subtrees: DataFrame
    training: DataFrame | None
    training_rows: int

    @classmethod
    def fit(cls, rows: DataFrame, spec: ForestSpec) -> "Forest":
        """Train the forest on the rows with a non-null label."""
        labelled_df = rows.filter(col(spec.label).isNotNull()).select(
            spec.row_id, spec.label, *spec.features
        )
        training_df, (row_count, distinct_count) = materialize_and_measure(
            labelled_df, count("*"), approx_count_distinct(xxhash64(*spec.features))
        )
        if not row_count:
            raise ValueError("There are no labelled rows to train on.")
        merge_duplicates = distinct_count < WORTH_MERGING * row_count
        sorted_df = prepare_training_rows(training_df, spec, row_count)
        cases_of = partial(CaseBatch, spec, merge_duplicates)
        case_count = distinct_count if merge_duplicates else row_count
        trunk = grow_trunk(sorted_df, cases_of, spec, case_count)
        subtree_dfs = _grow_subtrees_in_batches(
            sorted_df, cases_of, trunk, spec, row_count, case_count
        )
        subtrees_df = reduce(
            DataFrame.unionByName, [*subtree_dfs, *map(_leaves_to_subtrees, trunk)]
        )
        return cls(spec, trunk, subtrees_df, training_df, row_count)

    def save(self, folder: str) -> None:
        """Write the trunk and subtrees to Parquet, storing the settings as metadata on the subtrees' ``tree`` column."""
        settings = {
            "spec": asdict(self.spec),
            "trunk_depth": len(self.trunk),
            "training_rows": self.training_rows,
        }
        tables = {
            "subtrees": self.subtrees.withMetadata(
                "tree", {"forest": json.dumps(settings)}
            )
        }
        for depth, level in enumerate(self.trunk):
            tables |= {
                f"nodes/{depth}": level.nodes.table,
                f"left_levels/{depth}": level.left_levels.table,
            }
        writes = (
            partial(df.write.parquet, f"{folder}/{name}") for name, df in tables.items()
        )
        run_concurrently(self.subtrees.sparkSession, *writes)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        subtrees_df = spark.read.parquet(f"{folder}/subtrees")
        settings = json.loads(subtrees_df.schema["tree"].metadata["forest"])
        spec_kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings["spec"].items()
        }

        def load_levels(name: str) -> list[Lookup]:
            return [
                Lookup.of(spark.read.parquet(f"{folder}/{name}/{depth}"))
                for depth in range(settings["trunk_depth"])
            ]

        trunk = list(
            map(TrunkLevel.of, load_levels("nodes"), load_levels("left_levels"))
        )
        return cls(
            ForestSpec(**spec_kwargs),
            trunk,
            subtrees_df,
            None,
            settings["training_rows"],
        )

    def in_subtrees(
        self,
        rows: DataFrame,
        subtree_fn: Callable[[pa.Table, Subtree, str], pa.Table],
        schema: StructType,
        rows_per_tree: int,
        per_tree_fn: PerTreeFn | None = None,
        row_size: int = 1,
    ) -> DataFrame:
        """Route rows through the trunk of their ``tree`` and call ``subtree_fn`` with the subtree reached and its path.

        If ``per_tree_fn`` is given, tasks use it to derive each tree's rows from the input. Each input row
        then counts as ``row_size`` rows.
        """

        def apply_to_bundle(batches: pa.Table, subtrees: pa.Table) -> pa.Table:
            index_by_tree = {
                tree: index for index, tree in enumerate(subtrees["tree"].to_pylist())
            }
            return pa.concat_tables(
                subtree_fn(
                    tree_rows,
                    Subtree.of(subtrees, index_by_tree[tree]),
                    batches["path"][0].as_py(),
                )
                for (tree,), tree_rows in group_by_key(
                    unpack_batches(batches), ["tree"]
                )
            )

        spec = self.spec
        trees_per_bundle = _trees_per_bundle(
            rows.sparkSession, self.spec, self.training_rows
        )
        bundle_columns = {
            "gain": F.slice("gain", 1, 0),
            "tree_group": expr(f"int((tree - 1) div {trees_per_bundle})"),
        }
        return cogroup_in_parts(
            _pack_bundles(
                rows,
                per_tree_fn or partial(_iter_rows_for_named_trees, spec),
                self.trunk,
                trees_per_bundle,
                row_size,
            ),
            self.subtrees.withColumns(bundle_columns),
            BUNDLE_KEYS,
            apply_to_bundle,
            schema,
            rows_per_key=rows_per_tree * trees_per_bundle,
            work_rows=rows_per_tree * spec.trees,
            row_size="rows",
            is_costly=True,
        )

    def votes(
        self,
        rows: DataFrame,
        keep: list[str],
        rows_per_tree: int,
        per_tree_fn: PerTreeFn | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns and the ``vote`` of each row's tree, set by its ``tree`` column or ``per_tree_fn``."""
        spec = self.spec

        def predict(table: pa.Table, subtree: Subtree, path: str) -> pa.Table:
            return table.select(keep).append_column(
                "vote", pa.array(subtree.votes(feature_matrix(table, spec)))
            )

        schema = (
            rows.withColumn("tree", lit(0))
            .select(keep)
            .schema.toNullable()
            .add("vote", "boolean")
        )
        return self.in_subtrees(rows, predict, schema, rows_per_tree, per_tree_fn)

    def with_vote_share(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the fraction of trees that vote true, or null if any feature is null."""
        spec, (cases_df, case_count) = self.spec, self._cases(rows)
        schema = StructType.fromDDL("tally bigint, places binary")
        votes_df = self.in_subtrees(
            cases_df,
            partial(_positive_votes, spec),
            schema,
            case_count,
            partial(_iter_rows_for_all_trees, spec),
        )
        counts_df = (
            spread(votes_df, ["tally"], case_count)
            .groupBy("tally")
            .applyInArrow(_count_votes, "_case long, _votes long")
        )
        vote_share = coalesce("_votes", lit(0)) / spec.trees
        shares_df = cases_df.join(counts_df, "_case", "left").select(
            *spec.features, vote_share.alias(output_col)
        )
        return join_lookup(rows, shares_df, spec.features)

    def with_tally(self, rows: DataFrame, agg_expr: str, output_col: str) -> DataFrame:
        """Add a column computed by a SQL aggregate over each ``tree`` and its ``vote`` for the row."""
        cases_df, case_count = self._cases(rows)
        votes_df = self.votes(
            cases_df,
            ["_case", "tree"],
            case_count,
            partial(_iter_rows_for_all_trees, self.spec),
        )
        aggregated_df = votes_df.groupBy("_case").agg(expr(agg_expr).alias(output_col))
        return join_lookup(
            rows,
            cases_df.join(aggregated_df, "_case").drop("_case"),
            self.spec.features,
        )

    def _cases(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return the distinct feature rows with a ``_case`` ID, and their count, so duplicates are scored only once."""
        distinct_df, (case_count,) = materialize_and_measure(
            rows.select(*self.spec.features).dropna().distinct(), count("*")
        )
        sorted_df = sort_by_features(distinct_df, self.spec, case_count)
        return (
            materialize(sorted_df.withColumn("_case", monotonically_increasing_id())),
            case_count,
        )


def _positive_votes(
    spec: ForestSpec, cases: pa.Table, subtree: Subtree, path: str
) -> pa.Table:
    """Return the cases the subtree predicts as positive, as packed offsets (``places``) per bucket (``tally``)."""
    positive_ids = np.sort(
        cases["_case"].to_numpy()[subtree.votes(feature_matrix(cases, spec))]
    ).astype(np.int64)
    buckets, starts = np.unique(positive_ids // CASES_PER_TALLY, return_index=True)
    bucket_offsets = np.split(
        (positive_ids % CASES_PER_TALLY).astype(np.uint16), starts
    )[1:]
    return pa.table(
        {
            "tally": buckets,
            "places": pa.array(
                [offsets.tobytes() for offsets in bucket_offsets], pa.binary()
            ),
        }
    )


def _count_votes(tally: pa.Table) -> pa.Table:
    vote_counts = np.zeros(CASES_PER_TALLY, np.int64)
    for packed_offsets in tally["places"]:
        vote_counts[np.frombuffer(packed_offsets.as_buffer(), np.uint16)] += 1
    offsets = np.flatnonzero(vote_counts)
    return pa.table(
        {
            "_case": tally["tally"][0].as_py() * CASES_PER_TALLY + offsets,
            "_votes": vote_counts[offsets],
        }
    )


def _trees_per_bundle(spark: SparkSession, spec: ForestSpec, training_rows: int) -> int:
    """Return the number of trees that fit in one task, capped so that each core still gets several bundles."""
    max_trees = math.ceil(spec.trees / (3 * spark.sparkContext.defaultParallelism))
    return max(min(spec.task_rows // training_rows, max_trees), 1)


def _iter_rows_for_named_trees(spec: ForestSpec, rows: pa.Table) -> Iterator[tuple]:
    for (tree,), tree_rows in group_by_key(rows.sort_by("tree"), ["tree"]):
        yield tree, tree_rows.drop_columns("tree"), feature_matrix(
            tree_rows, spec
        ), np.arange(len(tree_rows))


def _iter_rows_for_all_trees(spec: ForestSpec, rows: pa.Table) -> Iterator[tuple]:
    shared_inputs = (
        downcast_integers(rows),
        feature_matrix(rows, spec),
        np.arange(len(rows)),
    )
    return ((tree, *shared_inputs) for tree in range(1, spec.trees + 1))


def _iter_bootstrap_samples(
    cases_of: Callable[[pa.Table], CaseBatch], trees: Sequence[int], rows: pa.Table
) -> Iterator[tuple]:
    """Yield each tree's bootstrap sample as feature rows with ``weight`` and ``positives`` columns."""
    cases = cases_of(rows)
    features = downcast_integers(cases.features)
    for tree in trees:
        sampled_indices, *sums = cases.sample(tree)
        weight, positives = (
            column.astype(np.min_scalar_type(int(column.max()))) for column in sums
        )
        weighted_table = features.append_column("weight", [weight]).append_column(
            "positives", [positives]
        )
        yield tree, weighted_table, cases.values, sampled_indices


def _pack_bundles(
    rows: DataFrame,
    per_tree_fn: PerTreeFn,
    trunk: Sequence[TrunkLevel],
    trees_per_bundle: int,
    row_size: int = 1,
    drop_leaves: bool = False,
) -> DataFrame:
    """Pack each tree's rows into binary batches by destination bundle, so Spark never handles individual per-tree rows."""
    ship_package(rows.sparkSession)
    rules = [level.rules for level in trunk]
    chunk_size = math.ceil(task_rows(rows.sparkSession) / row_size)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_size):
            for tree_group, tree_inputs in groupby(
                per_tree_fn(chunk), lambda item: (item[0] - 1) // trees_per_bundle
            ):
                tables_by_path = {}
                for tree, table, values, row_indices in tree_inputs:
                    for path, node_rows in descend_trunk(
                        rules, tree, values, row_indices, drop_leaves
                    ):
                        path_table = table.take(node_rows).append_column(
                            "tree", [np.full(len(node_rows), tree, np.int32)]
                        )
                        tables_by_path.setdefault(path, []).append(path_table)
                for path, tree_tables in tables_by_path.items():
                    path_table = pa.concat_tables(
                        tree_tables, promote_options="permissive"
                    )
                    bundle_key = {
                        "tree_group": pa.array([tree_group], pa.int32()),
                        "path": [path],
                    }
                    yield pa.record_batch(
                        {
                            **bundle_key,
                            "rows": [len(path_table)],
                            "batch": [as_batch(path_table)],
                        }
                    )

    return rows.mapInArrow(
        pack_partition, "tree_group int, path string, rows long, batch binary"
    )


def _grow_subtrees_in_batches(
    rows: DataFrame,
    cases_of: Callable[[pa.Table], CaseBatch],
    trunk: Sequence[TrunkLevel],
    spec: ForestSpec,
    training_rows: int,
    rows_per_tree: int,
) -> Iterator[DataFrame]:
    """Grow and materialize subtrees one batch of trees at a time, to avoid shuffling every tree's sample at once."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_rows = rows_per_tree * spec.trees
    trees_per_bundle = _trees_per_bundle(rows.sparkSession, spec, training_rows)
    num_batches = math.ceil(
        work_rows / (NODES_PER_PARTITION * num_partitions * spec.task_rows)
    )
    num_batches = min(num_batches, math.ceil(spec.trees / trees_per_bundle))

    def grow_bundle(batches: pa.Table) -> pa.Table:
        path = batches["path"][0].as_py()
        tree_samples = group_by_key(unpack_batches(batches), ["tree"])
        return pa.concat_tables(
            grow_subtree(spec, tree, path, sample) for (tree,), sample in tree_samples
        )

    for batch_index in range(num_batches):
        trees = [
            tree
            for tree in range(1, spec.trees + 1)
            if (tree - 1) // trees_per_bundle % num_batches == batch_index
        ]
        bundles_df = _pack_bundles(
            rows,
            partial(_iter_bootstrap_samples, cases_of, trees),
            trunk,
            trees_per_bundle,
            drop_leaves=True,
        )
        partitioned_df = spread(bundles_df, BUNDLE_KEYS, work_rows, tasks_per_core=4)
        yield materialize(
            partitioned_df.groupBy(*BUNDLE_KEYS).applyInArrow(
                grow_bundle, SUBTREE_SCHEMA
            )
        )


def _leaves_to_subtrees(level: TrunkLevel) -> DataFrame:
    return level.nodes.table.filter("feature is null").selectExpr(
        *NODE_COLUMNS,
        f"array({LEAF}) as feature",
        "array(double('NaN')) as split_point",
        "array(0) as left_child",
        "array(2 * positives + (tree + length(path)) % 2 > weight) as vote",
        "array(0D) as gain",
        "cast(array() as array<bigint>) as left_levels",
    )
