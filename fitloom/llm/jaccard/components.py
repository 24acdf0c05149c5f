"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from fitloom.operators.lookup import join_lookup
from fitloom.workspace import materialize, materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Input edges must point from a ``node`` to a smaller ``root``. Even long chains converge in a roughly
    logarithmic number of iterations. Neighbours are aggregated rather than collected, so there is
    no limit on node degree.
    """
    edges = materialize(edges.select("node", "root").filter("root < node").distinct())
    while not _is_star_forest(edges):
        edges = materialize_as_table(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbour."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) as (node, other)"
    )
    node_stats = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("least"), count("*").alias("degree")
    )
    return node_stats.filter("least < node and degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return join_lookup(edges, min_roots, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    source = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        join_lookup(edges, min_roots, ["node"])
        .select(source.alias("node"), col("least").alias("root"))
        .distinct()
    )
