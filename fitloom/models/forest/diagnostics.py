"""Random forest diagnostics: out-of-bag error, feature importance and tree inspection."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    get,
    inline,
    left,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from fitloom.functions.vectors import array_literal
from fitloom.models.draws import xxhash64
from fitloom.models.forest.model import Forest
from fitloom.models.forest.spec import ForestSpec, bootstrap_weights
from fitloom.models.forest.subtrees import (
    LEAF,
    LEVEL_BITS,
    Subtree,
    feature_matrix,
    ranked,
)
from fitloom.operators.cogroup import spread
from fitloom.operators.lookup import join_lookup
from fitloom.operators.metrics import hit_ratio
from fitloom.operators.ordering import with_position
from fitloom.operators.packing import downcast_integers
from fitloom.workspace import materialize

# Features are permuted cyclically within random groups (rings) of about this many training rows.
ROWS_PER_RING = 1000

_UNSHUFFLED = -1


def _feature_name(spec: ForestSpec, feature_idx: Column) -> Column:
    return get(array_literal(spec.features, "array<string>"), feature_idx)


def out_of_bag_confusion(forest: Forest) -> DataFrame:
    """Return a four-row confusion matrix: ``truth``, ``predicted``, ``rows``, ``class_rows`` and ``class_error``.

    A training row is predicted true if a majority of the trees for which it is out-of-bag vote true.
    """
    spec, label = forest.spec, forest.spec.label
    votes_df = forest.with_tally(
        forest.training, "collect_list(if(vote, tree, null))", "_true_trees"
    )
    all_trees = sequence(lit(1), lit(spec.trees))
    true_votes, total_votes = (
        size(F.filter(trees, spec.is_out_of_bag))
        for trees in ("_true_trees", all_trees)
    )
    predictions_df = votes_df.select(
        label, (2 * true_votes > total_votes).alias("predicted")
    )

    def build_cell(truth: bool, predicted: bool) -> Column:
        in_class = col(label) == truth
        is_misclassified = when(in_class, col("predicted") != truth)
        return struct(
            lit(truth).alias("truth"),
            lit(predicted).alias("predicted"),
            count_if(in_class & (col("predicted") == predicted)).alias("rows"),
            count_if(in_class).alias("class_rows"),
            hit_ratio(is_misclassified).alias("class_error"),
        )

    cells = [
        build_cell(truth, predicted)
        for truth in (False, True)
        for predicted in (False, True)
    ]
    return predictions_df.agg(array(*cells).alias("cells")).select(inline("cells"))


def gini_importance(forest: Forest) -> DataFrame:
    """Return the ``gini_decrease`` of each ``feature``, summed over its splits and averaged over trees."""
    splits_df = reduce(
        DataFrame.unionByName,
        (level.nodes.table.select("feature", "gain") for level in forest.trunk),
        forest.subtrees.select(inline(arrays_zip("feature", "gain"))),
    )
    spec = forest.spec
    mean_gains = [
        (
            F.sum(when(col("feature") == feature_idx, col("gain")).otherwise(0.0))
            / spec.trees
        ).alias(name)
        for feature_idx, name in enumerate(spec.features)
    ]
    return splits_df.agg(*mean_gains).unpivot(
        [], list(spec.features), "feature", "gini_decrease"
    )


def permutation_importance(forest: Forest) -> DataFrame:
    """Return the drop in out-of-bag accuracy when each ``feature`` is permuted among a tree's out-of-bag rows.

    ``accuracy_decrease`` is the mean over trees; ``scaled_decrease`` divides it by its standard
    error, unless that is 0.
    """
    spec = forest.spec

    def count_correct(batch: pa.Table, subtree: Subtree, path: str) -> pa.Table:
        correct = (
            subtree.votes(feature_matrix(batch, spec)) == batch[spec.label].to_numpy()
        )
        counts = batch.select(["tree", "variant", "_rows"]).append_column(
            "hits", [correct * batch["_rows"].to_numpy()]
        )
        sums = counts.group_by(["tree", "variant"], False).aggregate(
            [("hits", "sum"), ("_rows", "sum")]
        )
        return sums.rename_columns(schema.names)

    schema = StructType.fromDDL("tree int, variant int, hits bigint, rows bigint")
    rows_per_tree = math.ceil(forest.training_rows / math.e) * (len(spec.features) + 1)
    variants = partial(_iter_permuted_variants, spec)
    hits_df = forest.in_subtrees(
        _build_permutation_rings(forest),
        count_correct,
        schema,
        rows_per_tree,
        variants,
        ROWS_PER_RING,
    )
    accuracy_df = hits_df.groupBy("tree", "variant").agg(
        (F.sum("hits") / F.sum("rows")).alias("accuracy")
    )
    baseline_accuracy = first("accuracy").over(
        Window.partitionBy("tree").orderBy("variant")
    )
    mean = avg("decrease")
    standard_error = stddev_pop("decrease") / sqrt(count("*"))
    return (
        accuracy_df.withColumn("decrease", baseline_accuracy - col("accuracy"))
        .filter(col("variant") != _UNSHUFFLED)
        .groupBy(_feature_name(spec, col("variant")).alias("feature"))
        .agg(
            mean.alias("accuracy_decrease"),
            coalesce(try_divide(mean, standard_error), mean).alias("scaled_decrease"),
        )
    )


def _build_permutation_rings(forest: Forest) -> DataFrame:
    """Group the training rows into random rings, collecting each ring's rows in a ``members`` array."""
    spec, num_rows = forest.spec, forest.training_rows
    ring_id = pmod(spec.row_key("ring"), lit(math.ceil(num_rows / ROWS_PER_RING)))
    member = struct(
        spec.row_key("place").alias("_place"),
        spec.row_key().alias("_key"),
        spec.label,
        *spec.features,
    )
    partitioned_df = spread(
        forest.training.withColumn("_ring", ring_id), ["_ring"], num_rows
    )
    return partitioned_df.groupBy("_ring").agg(
        sort_array(collect_list(member)).alias("members")
    )


def _iter_permuted_variants(spec: ForestSpec, rings: pa.Table) -> Iterator[tuple]:
    """Yield each tree's out-of-bag rows: an unchanged baseline plus one variant per permuted feature.

    Each tree sorts its rows within a ring by a tree-specific hash, and each row takes the next row's value. This
    permutes the data without collecting it in one task. Identical results are deduplicated and counted in ``_rows``.
    """
    members = rings["members"].combine_chunks()
    rows = pa.Table.from_struct_array(members.flatten())
    ring = members.value_parent_indices().to_numpy()
    ring = ring.astype(np.min_scalar_type(len(rings)))
    keys = rows["_key"].to_numpy()
    seeds = rows["_place"].to_numpy()
    values = np.array(
        [
            column.to_numpy()
            for column in downcast_integers(rows.select(spec.features)).columns
        ]
    )
    features = list(map(ranked, feature_matrix(rows, spec)))
    labels = rows[spec.label].to_numpy()

    def group_rows_excluding(excluded_feature: int) -> tuple[np.ndarray, np.ndarray]:
        """Group by label and all other features; return each group's first row index and each row's group id."""
        _, first_idx, group = np.unique(labels, return_index=True, return_inverse=True)
        for feature_idx, (distinct, ranks) in enumerate(features):
            if feature_idx != excluded_feature:
                _, first_idx, group = np.unique(
                    group * len(distinct) + ranks,
                    return_index=True,
                    return_inverse=True,
                )
        return first_idx, group

    groups_by_variant = {
        variant: group_rows_excluding(variant)
        for variant in range(_UNSHUFFLED, len(features))
    }
    for tree in range(1, spec.trees + 1):
        oob_idx = np.flatnonzero(bootstrap_weights(keys, tree) == 0)
        oob_idx = oob_idx[np.argsort(xxhash64(seeds[oob_idx], tree), kind="stable")]
        oob_idx = oob_idx[np.argsort(ring[oob_idx], kind="stable")]
        ring_starts = np.flatnonzero(np.diff(ring[oob_idx], prepend=-1))
        next_idx = np.roll(oob_idx, -1)
        next_idx[np.roll(ring_starts, -1) - 1] = oob_idx[ring_starts]
        first_idx, group = groups_by_variant[_UNSHUFFLED]
        groups, counts = np.unique(group[oob_idx], return_counts=True)
        parts = [
            (
                np.full(len(groups), _UNSHUFFLED),
                first_idx[groups],
                counts,
                values[:, first_idx[groups]],
            )
        ]
        for feature_idx, (distinct, ranks) in enumerate(features):
            first_idx, group = groups_by_variant[feature_idx]
            pairs, counts = np.unique(
                group[oob_idx] * len(distinct) + ranks[next_idx], return_counts=True
            )
            source_idx = first_idx[pairs // len(distinct)]
            permuted = values.take(source_idx, axis=1)
            permuted[feature_idx] = distinct[pairs % len(distinct)]
            parts.append(
                (np.full(len(pairs), feature_idx), source_idx, counts, permuted)
            )
        variant, source_idx, counts, permuted = (
            np.concatenate(part, axis=-1) for part in zip(*parts)
        )
        columns = {"variant": variant, "_rows": counts, spec.label: labels[source_idx]}
        table = downcast_integers(
            pa.table(columns | dict(zip(spec.features, permuted)))
        )
        yield tree, table, permuted.astype(float), np.arange(len(variant))


def tree_table(forest: Forest, tree: int) -> DataFrame:
    """Return one row per node of a tree, numbered from 1 at the root.

    Internal nodes have children, a ``feature`` and either a ``split_point`` (values at or below it go
    left) or the category codes in ``left_levels``; leaves have a ``vote``. ``rows`` and ``positives``
    count all training rows that reach a node, including out-of-bag rows.
    """
    node_keys = ["path", "place"]
    nodes_df = materialize(
        _tree_nodes(forest, tree).join(_count_node_visits(forest, tree), node_keys)
    )
    nodes_df = with_position(nodes_df, [length("path"), *node_keys], "node_id")
    for child_col in ("left_child", "right_child"):
        lookup_df = nodes_df.select(
            struct(*node_keys).alias(child_col), col("node_id").alias("_id")
        )
        nodes_df = (
            join_lookup(nodes_df, lookup_df, [child_col])
            .withColumn(child_col, col("_id"))
            .drop("_id")
        )
    nodes_df = nodes_df.withColumn(
        "feature", _feature_name(forest.spec, col("feature"))
    )
    return nodes_df.select(
        "node_id",
        "left_child",
        "right_child",
        "feature",
        "split_point",
        "left_levels",
        "vote",
        "rows",
        "positives",
    )


def _tree_nodes(forest: Forest, tree: int) -> DataFrame:
    """Return a tree's trunk and subtree nodes, keyed by ``path`` and ``place`` (the index within a subtree)."""
    in_tree = col("tree") == tree
    subtrees_df = forest.subtrees.filter(in_tree)
    nodes_df = subtrees_df.selectExpr(
        "path",
        "posexplode(arrays_zip(feature, split_point, left_child, vote)) as (place, node)",
    ).selectExpr(
        "path",
        "place",
        f"nullif(node.feature, {LEAF}) as feature",
        "nanvl(node.split_point, null) as split_point",
        f"if(node.feature = {LEAF}, null, struct(path, node.left_child as place)) as left_child",
        f"if(node.feature = {LEAF}, null, struct(path, node.left_child + 1 as place)) as right_child",
        f"if(node.feature = {LEAF}, node.vote, null) as vote",
    )
    levels_df = subtrees_df.selectExpr(
        "path", "explode(left_levels) as entry"
    ).selectExpr(
        "path",
        f"int(shiftright(entry, {LEVEL_BITS})) as place",
        f"entry % {2**LEVEL_BITS} as code",
    )
    for level in forest.trunk:
        splits_df = level.nodes.table.filter(
            in_tree & col("feature").isNotNull()
        ).selectExpr(
            "path",
            "0 as place",
            "feature",
            "split_point",
            "struct(path || 'L' as path, 0 as place) as left_child",
            "struct(path || 'R' as path, 0 as place) as right_child",
        )
        nodes_df = nodes_df.unionByName(splits_df, allowMissingColumns=True)
        levels_df = levels_df.union(
            level.left_levels.table.filter(in_tree).selectExpr(
                "path", "0", "bigint(value)"
            )
        )
    left_levels_df = levels_df.groupBy("path", "place").agg(
        sort_array(collect_list("code")).alias("left_levels")
    )
    return nodes_df.join(left_levels_df, ["path", "place"], "left")


def _count_node_visits(forest: Forest, tree: int) -> DataFrame:
    """Count the training ``rows`` and ``positives`` that reach each node."""
    spec = forest.spec

    def count_visits(batch: pa.Table, subtree: Subtree, path: str) -> pa.Table:
        rows, nodes = map(
            np.concatenate, zip(*subtree.descend(feature_matrix(batch, spec)))
        )
        sums = {
            name: np.bincount(nodes, batch[name].to_numpy()[rows])
            for name in ("rows", "positives")
        }
        node_idx = np.arange(nodes.max() + 1)
        return pa.table(
            {"path": pa.repeat(path, len(node_idx)), "place": node_idx, **sums}
        )

    grouped_df = forest.training.groupBy(*spec.features).agg(
        lit(tree).alias("tree"),
        count("*").alias("rows"),
        count_if(spec.label).alias("positives"),
    )
    schema = StructType.fromDDL("path string, place int, rows bigint, positives bigint")
    visits_df = forest.in_subtrees(
        materialize(grouped_df), count_visits, schema, forest.training_rows
    )

    # Rows that reach a subtree root also count towards every trunk node on its path.
    depths = expr("sequence(if(place = 0, 0, length(path)), length(path))")
    return (
        visits_df.withColumn("depth", explode(depths))
        .groupBy(left("path", "depth").alias("path"), "place")
        .agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    )
