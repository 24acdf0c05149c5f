"""A fitted boosted model: scoring, inspection, saving and loading."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit

from fitloom.models.boosting.matrix import Features
from fitloom.models.boosting.objectives import OBJECTIVES, Objective
from fitloom.models.boosting.trees import (
    Node,
    Ranked,
    Router,
    Split,
    Tree,
    to_feature_values,
)
from fitloom.workspace import ship_package, create_small_dataframe

NODE_SCHEMA = (
    "tree int, node_id int, feature string, level_index bigint, split_point double, yes_child int, "
    "no_child int, missing_child int, gain double, leaf_value double, cover double"
)


@dataclass(frozen=True)
class BoostedModel:
    """Trees in training order, one per output and round. ``origin`` identifies the training data and parameters."""

    objective: Objective
    features: Features
    base_score: float
    trees: list[Tree]
    origin: str = ""

    def first_rounds(self, num_rounds: int) -> "BoostedModel":
        return replace(self, trees=self.trees[: num_rounds * self.objective.outputs])

    def predict(self) -> Column:
        """Return the predicted value or probability, or an array of probabilities for multiclass models."""
        return predict_by_fold({0: self}, lit(0))

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. ``leaf_value`` is null for internal nodes; split fields are null for leaves."""
        rows = [
            (tree_id, node_id, *_node_to_fields(node))
            for tree_id, tree in enumerate(self.trees)
            for node_id, node in enumerate(tree)
        ]
        return create_small_dataframe(spark, rows, NODE_SCHEMA)

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return the split count and normalised gain, cover and frequency of each numeric column or indicator used."""
        split_nodes = [node for tree in self.trees for node in tree if node.split]
        by_feature = (
            self.node_table(spark)
            .where("feature is not null")
            .groupBy("feature", "level_index")
        )
        return by_feature.agg(
            count("*").cast("int").alias("splits"),
            (F.sum("gain") / sum(node.split.gain for node in split_nodes)).alias(
                "gain"
            ),
            (F.sum("cover") / sum(node.cover for node in split_nodes)).alias("cover"),
            (count("*") / len(split_nodes)).alias("frequency"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the node table to Parquet, storing the remaining settings as metadata on its ``tree`` column."""
        settings = {
            "objective": [type(self.objective).__name__, asdict(self.objective)],
            "features": asdict(self.features),
            "base_score": self.base_score,
            "origin": self.origin,
        }
        self.node_table(spark).withMetadata(
            "tree", {"model": json.dumps(settings)}
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        nodes_df = spark.read.parquet(path)
        settings = json.loads(nodes_df.schema["tree"].metadata["model"])
        objective_name, objective_kwargs = settings["objective"]
        rows = sorted(nodes_df.collect(), key=lambda row: (row.tree, row.node_id))
        return cls(
            OBJECTIVES[objective_name](**objective_kwargs),
            Features(
                tuple(settings["features"]["numeric"]),
                settings["features"]["indicators"],
            ),
            settings["base_score"],
            [
                list(map(_node_from_row, tree_rows))
                for _, tree_rows in groupby(rows, key=lambda row: row.tree)
            ],
            settings["origin"],
        )


def _node_to_fields(node: Node) -> tuple:
    if (split := node.split) is None:
        return None, None, None, None, None, None, None, node.value, node.cover
    yes_id, no_id = node.yes_child, node.yes_child + 1
    missing_id = yes_id if split.missing_is_yes else no_id
    return (
        split.feature,
        split.level_index,
        split.split_point,
        yes_id,
        no_id,
        missing_id,
        split.gain,
        None,
        node.cover,
    )


def _node_from_row(row: Row) -> Node:
    if row.feature is None:
        return Node(row.cover, row.leaf_value)
    split = Split(
        row.feature,
        row.gain,
        row.split_point,
        row.level_index,
        row.missing_child == row.yes_child,
    )
    return Node(row.cover, split=split, yes_child=row.yes_child)


class _Scorer:
    """Applies a model to batches of Arrow columns on the executors."""

    def __init__(self, model: BoostedModel):
        self.routers = [Router.of(tree, model.features.names) for tree in model.trees]
        self.objective = model.objective
        self.base_score = model.base_score

    def __call__(self, columns: Sequence[pa.Array]) -> np.ndarray:
        values = to_feature_values(
            [
                column.cast(pa.float64(), safe=False).fill_null(np.nan)
                for column in columns
            ]
        )
        margins = np.full((self.objective.outputs, values.shape[1]), self.base_score)
        ranked = Ranked.of(values)
        for index, router in enumerate(self.routers):
            margins[index % len(margins)] += router.output(ranked)
        return self.objective.mean(margins).T


def predict_by_fold(models: Mapping[int, BoostedModel], fold: Column) -> Column:
    """Score each row with the model for its fold. All models must use the same features."""
    ship_package(SparkSession.active())
    scorers = {fold_id: _Scorer(model) for fold_id, model in models.items()}
    model = next(iter(models.values()))
    num_outputs = model.objective.outputs

    @arrow_udf("array<double>" if num_outputs > 1 else "double")
    def boosted_prediction(folds: pa.Array, *columns: pa.Array) -> pa.Array:
        predictions = np.full((len(folds), num_outputs), np.nan)
        for fold_id, scorer in scorers.items():
            row_indices = np.flatnonzero(folds.to_numpy() == fold_id)
            predictions[row_indices] = scorer(
                [column.take(row_indices) for column in columns]
            )
        values = pa.array(predictions.ravel(), from_pandas=True)
        return (
            pa.ListArray.from_arrays(np.arange(len(folds) + 1) * num_outputs, values)
            if num_outputs > 1
            else values
        )

    return boosted_prediction(fold, *model.features.names)
