"""Approximate nearest neighbour search using collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

Each hash function is a single random projection, stored as a sorted array. A vector collides with
a query when it falls in a window centred on the query's projection. Widening the windows is
equivalent to rehashing at a larger radius (virtual rehashing) and reads only the newly covered
entries. Vectors with enough collisions become candidates and are scored exactly.

Vectors are hash-partitioned by ID into shards of bounded size, so duplicate vectors do not cause
skew, and each query block is searched against every shard. A shard's arrays are sorted in the task
that uses them, which is faster than shuffling them.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from fitloom.operators.cogroup import spread
from fitloom.workspace import materialize_and_measure, ship_package

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search parameters. Radii are distances between unit vectors; windows span ``half_width`` radii per side.

    ``miss_chance`` is an approximate upper bound on the false negative rate. More ``projections`` separate near
    and far vectors better, so fewer candidates are scored. A task holds about ``tile_vectors`` rows from each input.
    """

    projections: int = 128
    miss_chance: float = 0.05
    half_width: float = 0.8
    first_radius: float = 0.25
    radius_growth: float = 2.0
    tile_vectors: int = 8192
    seed: int = 0

    def directions(self, dimensions: int) -> np.ndarray:
        """Generate Gaussian directions, orthogonalized in batches to reduce the variance of collision counts."""
        samples = np.random.default_rng(self.seed).standard_normal(
            (self.projections, dimensions)
        )
        batches = [
            np.linalg.qr(samples[start : start + dimensions].T).Q.T
            for start in range(0, len(samples), dimensions)
        ]
        return np.concatenate(batches) * np.linalg.norm(samples, axis=1)[:, None]

    @cached_property
    def collision_threshold(self) -> int:
        """The collision count that a vector within the radius reaches with probability at least ``1 - miss_chance``."""
        n = self.projections
        p = math.erf(self.half_width / math.sqrt(2))
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))


class CollisionIndex:
    """An index of one shard's sorted projections, concatenated so that a single binary search covers them all."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: CollisionSearch):
        self.ids = ids
        self.vectors = vectors
        self.search = config
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = config.directions(vectors.shape[1])
        projected = self.directions @ (vectors / self.norms[:, None]).T
        self.array_starts = np.arange(config.projections) * len(ids)
        self.shifts = (
            np.arange(config.projections)
            * 4
            * np.linalg.norm(self.directions, axis=1).max()
        )
        self.members = (
            projected.argsort(axis=1).astype(np.min_scalar_type(len(ids))).ravel()
        )
        self.values = (np.sort(projected, axis=1) + self.shifts[:, None]).ravel()

    def verified(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the radius until it contains k candidates; return all scored IDs and their cosine similarities."""
        norm = np.sqrt((query * query).sum())
        centres = self.directions @ query / norm + self.shifts
        lows = highs = self._positions(centres)
        collisions = np.zeros(len(self.ids), np.int64)
        is_pending = self.ids != query_id
        scored_ids = self.ids[:0]
        cosines = np.zeros(0)
        radius = self.search.first_radius
        while is_pending.any():
            half_window = self.search.half_width * radius
            new_lows = self._positions(centres - half_window)
            new_highs = self._positions(centres + half_window)
            new_ranges = np.concatenate(
                [[new_lows, lows], [highs, new_highs]], axis=1
            ).T.tolist()
            new_members = np.concatenate(
                [self.members[start:end] for start, end in new_ranges]
            )
            collisions += np.bincount(new_members, minlength=len(collisions))
            lows, highs = new_lows, new_highs

            candidates = np.flatnonzero(
                is_pending & (collisions >= self.search.collision_threshold)
            )
            is_pending[candidates] = False
            scored_ids = np.append(scored_ids, self.ids[candidates])
            cosines = np.append(
                cosines,
                (self.vectors[candidates] * query).sum(axis=1)
                / (self.norms[candidates] * norm),
            )
            kth_distance = (
                math.sqrt(max(2 - 2 * np.partition(cosines, -k)[-k], 0))
                if len(scored_ids) >= k
                else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * self.search.radius_growth, kth_distance)
        return scored_ids, cosines

    def _positions(self, values: np.ndarray) -> np.ndarray:
        return self.values.searchsorted(values).clip(
            self.array_starts, self.array_starts + len(self.ids)
        )


def find_nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    config: CollisionSearch = CollisionSearch(),
) -> DataFrame:
    """Return the approximate top k neighbours per ``query_id``, with ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. A query can match any vector with the same dimension
    and a different ID; if there are at most k, all are returned. Ties are broken by the smaller ID. Rows
    with a null ID are dropped, as are vectors that are null, zero, or contain a null or non-finite value.
    Rows are deduplicated by ID, keeping the lexicographically smallest vector.
    """
    ship_package(vectors_df.sparkSession)
    (queries_df, query_count), (vectors_df, vector_count) = _prepare_vectors(
        queries_df
    ), _prepare_vectors(vectors_df)
    num_blocks, num_shards = (
        max(math.ceil(count / config.tile_vectors), 1)
        for count in (query_count, vector_count)
    )
    partition_counts = {"block": num_blocks, "shard": num_shards}
    tile_keys = ["block", "shard", "dimensions"]

    def group_by_tile(
        df: DataFrame, partition_key: str, replication_key: str
    ) -> GroupedData:
        tiled_df = df.select(
            "*",
            size("embedding").alias("dimensions"),
            pmod(xxhash64("vec_id"), lit(partition_counts[partition_key]))
            .cast("int")
            .alias(partition_key),
            explode(sequence(lit(0), lit(partition_counts[replication_key] - 1))).alias(
                replication_key
            ),
        )
        return spread(
            tiled_df, tile_keys, work_rows=vector_count * query_count
        ).groupBy(*tile_keys)

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return _MATCH_SCHEMA.empty_table()
        index = CollisionIndex(*_to_numpy_arrays(shard), config)
        matches = []
        for query_id, query in zip(*_to_numpy_arrays(query_block)):
            ids, cosines = index.verified(query_id, query, k)
            top_k = np.lexsort((ids, -cosines))[:k]
            matches.append((np.full(len(top_k), query_id), ids[top_k], cosines[top_k]))
        return pa.table(
            [np.concatenate(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
        )

    tiles = group_by_tile(queries_df, "block", "shard").cogroup(
        group_by_tile(vectors_df, "shard", "block")
    )
    matches_df = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(vectors_df: DataFrame) -> tuple[DataFrame, int]:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = vectors_df.filter(
        col("vec_id").isNotNull() & (log(squared_norm) < math.inf)
    )
    deduped_df = valid_df.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    materialized_df, (count,) = materialize_and_measure(deduped_df, F.count("*"))
    return materialized_df, count or 0


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat_embeddings = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), flat_embeddings.astype(np.float64).reshape(
        len(table), -1
    )
