"""Distributed k-nearest-neighbour join.

Examples are partitioned into cells, and oversized cells into tiles of bounded size. A query first
searches one tile of its own cell (its home tile), which bounds the distance to its k-th neighbour. It
then probes only the other tiles within that distance; in low dimensions most queries need none.
"""

import logging
import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from fitloom.models.neighbours.cells import BoxCells, VoronoiCells
from fitloom.models.neighbours.tiles import (
    BOXED_DIMENSIONS,
    group_into_lists,
    point_matrix,
    search_tile,
)
from fitloom.operators.cogroup import cogroup_in_parts
from fitloom.operators.lookup import Lookup
from fitloom.operators.salting import task_rows
from fitloom.workspace import (
    run_concurrently,
    materialize,
    materialize_and_measure,
    ship_package,
)

log = logging.getLogger(__name__)

TILE_ROWS = 125_000
SAMPLE_ROWS_PER_CELL = 24
CALIBRATION_QUERIES = 200

# High-dimensional tiles are searched by brute force, so their queries are split into parts of this many comparisons.
PAIRS_PER_PART = 200_000_000


class NeighbourSearch:
    """Finds the ``k`` nearest examples from other folds by Euclidean distance, breaking ties by lowest id.

    Queries and examples have ``id``, ``point`` (equal-length arrays of finite doubles) and ``fold``
    columns; examples also have a ``label``. Queries are deduplicated, so results have one row per
    distinct ``point`` and ``fold``, with a ``neighbours`` array of (``squared_distance``,
    ``id``, ``label``, ``cell``) structs sorted nearest first.
    """

    def __init__(
        self,
        queries_df: DataFrame,
        examples_df: DataFrame,
        k: int,
        cells: type[BoxCells | VoronoiCells] = BoxCells,
        tile_rows: int = TILE_ROWS,
    ):
        spark, self.k = examples_df.sparkSession, k
        ship_package(spark)
        size_metrics = F.count("*"), F.max(F.size("point"))
        examples_df, (num_examples, num_dims) = materialize_and_measure(
            _limit_duplicate_points(examples_df, k), *size_metrics
        )
        self.cells = partitioner = _fit_cells(cells, examples_df, num_examples)

        @arrow_udf("int")
        def home_cell(points: pa.Array) -> pa.Array:
            with np.errstate(over="ignore"):
                return pa.array(partitioner.home(point_matrix(points)), pa.int32())

        def assign_cells(rows: DataFrame) -> tuple[DataFrame, list]:
            return materialize_and_measure(
                rows.withColumn("cell", home_cell("point")), F.count("*")
            )

        distinct_queries_df = queries_df.groupBy("point", "fold").agg(
            F.min("id").alias("query")
        )
        (examples_df, _), (queries_df, (self._query_count,)) = run_concurrently(
            spark,
            partial(assign_cells, examples_df),
            partial(assign_cells, distinct_queries_df),
        )
        tile_counts_df = examples_df.groupBy("cell").agg(
            expr(f"int(ceil(count(*) / {tile_rows})) as tiles")
        )
        self._crowded_cells = (
            Lookup.of(tile_counts_df.filter("tiles > 1"))
            if num_examples > tile_rows
            else None
        )
        self._query_weight = 1
        if num_examples and num_dims > BOXED_DIMENSIONS:
            max_tile_size = min(
                examples_df.groupBy("cell").count().agg(F.max("count")).first()[0],
                tile_rows,
            )
            self._query_weight = math.ceil(
                task_rows(spark) * max_tile_size / PAIRS_PER_PART
            )
        self._examples = self._with_tile(examples_df, "pmod(hash(id), tiles)")
        self._queries = self._with_tile(queries_df, "pmod(hash(query), tiles)")

    def exact(self) -> DataFrame:
        return self._look_further(self._at_home(self._queries), self._cells_in_reach())

    def exact_where(self, needs_exact: Callable[[Column], Column]) -> DataFrame:
        """Run an exact search only where the home-tile neighbours are fewer than ``k`` or satisfy ``needs_exact``."""
        neighbours = col("neighbours")
        should_expand = (F.size(neighbours) < self.k) | needs_exact(neighbours)
        return self._look_further(
            self._at_home(self._queries), when(should_expand, self._cells_in_reach())
        )

    def with_recall(self, recall: float) -> DataFrame:
        """Run an approximate search, probing enough of each query's nearest Voronoi cells to reach ``recall``.

        The number of probes is calibrated by an exact search on a sample of queries. Box cells always
        use exact search, since the extra cost is small.
        """
        if not isinstance(self.cells, VoronoiCells):
            return self.exact()
        partitioner = self.cells
        home_results_df = self._at_home(self._queries)
        sample_df = _sample_by_hash(
            home_results_df, "query", self._query_count, CALIBRATION_QUERIES
        )
        ground_truth_df = self._look_further(
            materialize(sample_df), self._cells_in_reach()
        ).select("point", "neighbours.cell")
        cell_ranks = [
            rank
            for point, true_cells in ground_truth_df.collect()
            for rank in partitioner.closest(
                np.array([point]), len(partitioner.centres)
            )[0].argsort()[true_cells]
        ]
        num_probes = int(np.quantile(cell_ranks or [0], recall, method="higher")) + 1
        log.info(
            "each query visits %d of %d cells for a recall of %.2f",
            num_probes,
            len(partitioner.centres),
            recall,
        )

        @arrow_udf("array<int>")
        def closest_cells(points: pa.Array) -> pa.Array:
            cell_ids = partitioner.closest(point_matrix(points), num_probes)
            return pa.ListArray.from_arrays(
                np.arange(len(points) + 1) * num_probes, cell_ids.ravel()
            )

        has_no_neighbours = F.size("neighbours") == 0
        return self._look_further(
            home_results_df,
            when(has_no_neighbours, self._cells_in_reach()).otherwise(
                closest_cells("point")
            ),
        )

    def _with_tile(self, rows: DataFrame, tile_expr: str) -> DataFrame:
        """Add a ``tile`` column from a SQL expression over ``tiles``, the number of tiles in the row's cell."""
        if self._crowded_cells is None:
            return rows.withColumn("tile", lit(0))
        joined_df = self._crowded_cells.attach(rows, ["cell"]).fillna({"tiles": 1})
        return joined_df.withColumn("tile", expr(tile_expr)).drop("tiles")

    def _search(self, probes_df: DataFrame) -> DataFrame:
        neighbour_schema = self._examples.selectExpr(
            "0D as squared_distance", "id", "label", "cell"
        ).schema.toNullable()
        schema = probes_df.select("query").schema.add(
            "neighbours", ArrayType(neighbour_schema)
        )
        search_fn = partial(search_tile, self.k)
        num_queries = self._query_count
        weight = self._query_weight
        size_hints = {
            "rows_per_key": num_queries * weight,
            "work_rows": num_queries * weight * self.k,
            "row_size": str(weight),
        }
        return cogroup_in_parts(
            probes_df, self._examples, ["cell", "tile"], search_fn, schema, **size_hints
        )

    def _at_home(self, queries_df: DataFrame) -> DataFrame:
        """Add each query's home-tile ``neighbours`` and the ``squared_radius`` that bounds the remaining search."""
        results_df = self._search(
            queries_df.withColumn("squared_radius", lit(math.inf))
        )
        results_df = queries_df.join(results_df, "query", "left").withColumn(
            "neighbours", coalesce("neighbours", array())
        )
        squared_radius = coalesce(
            get("neighbours", self.k - 1)["squared_distance"], lit(math.inf)
        )
        return materialize(results_df.withColumn("squared_radius", squared_radius))

    def _cells_in_reach(self) -> Column:
        partitioner = self.cells

        @arrow_udf("array<int>")
        def cells_within_radius(points: pa.Array, squared_radii: pa.Array) -> pa.Array:
            with np.errstate(over="ignore"):
                point_indices, cell_ids = partitioner.within(
                    point_matrix(points), squared_radii.to_numpy()
                )
            return group_into_lists(
                point_indices, cell_ids.astype(np.int32), len(points)
            )

        return cells_within_radius("point", "squared_radius")

    def _look_further(self, at_home: DataFrame, cells: Column) -> DataFrame:
        """Search the remaining tiles of the given cells and merge their candidates into the top ``k`` neighbours."""
        home_tile = struct("cell", "tile").alias("home")
        query_cells_df = at_home.select(
            "query",
            "point",
            "fold",
            "squared_radius",
            home_tile,
            explode(cells).alias("cell"),
        )
        probes_df = (
            self._with_tile(query_cells_df, "explode(sequence(0, tiles - 1))")
            .filter("(cell, tile) != home")
            .drop("home")
        )
        candidates_df = self._search(probes_df).select("query", inline("neighbours"))
        rank = row_number().over(
            Window.partitionBy("query").orderBy("squared_distance", "id")
        )
        top_k_df = (
            candidates_df.withColumn("place", rank)
            .filter(col("place") <= self.k)
            .groupBy("query")
            .agg(collect_list(struct(*candidates_df.columns[1:])).alias("closer"))
        )
        merged = F.slice(sort_array(concat("neighbours", "closer")), 1, self.k)
        return at_home.join(top_k_df, "query", "left").select(
            "point", "fold", coalesce(merged, "neighbours").alias("neighbours")
        )


def _limit_duplicate_points(examples_df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per (point, fold), since the other duplicates can never be neighbours.

    Spark also applies the limit before the shuffle, so a hot key never sends all its rows to one task.
    """
    row_num = row_number().over(Window.partitionBy("point", "fold").orderBy("id"))
    return (
        examples_df.select("id", "point", "fold", "label", row_num.alias("copy"))
        .filter(f"copy <= {k}")
        .drop("copy")
    )


def _fit_cells(
    kind: type[BoxCells | VoronoiCells], examples_df: DataFrame, count: int
) -> BoxCells | VoronoiCells:
    if count == 0:
        return BoxCells.of(np.zeros((1, 1)), cells=1)
    num_cells = max(math.ceil(count / kind.ROWS_PER_CELL), kind.MIN_CELLS)
    sample_df = _sample_by_hash(
        examples_df,
        "id",
        count,
        min(num_cells, kind.MAX_SAMPLED_CELLS) * SAMPLE_ROWS_PER_CELL,
    )
    return kind.fit(sample_df.select("_draw", "point"), num_cells)


def _sample_by_hash(df: DataFrame, id_col: str, count: int, size: int) -> DataFrame:
    """Sample about ``size`` of the ``count`` rows, keeping those whose unique id has the lowest hash (``_draw``)."""
    hashed_df = df.withColumn("_draw", xxhash64(id_col) / 2.0**64 + 0.5)
    return hashed_df.filter(col("_draw") * count <= size)
