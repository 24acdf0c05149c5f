"""Executor-side tile processing. Text pairs exist only here, in bounded batches, and never become DataFrame rows.

A tile consists of two blocks of texts, ``low`` and ``high``, and represents all pairs across them, or all
pairs within the block if the two are equal. Each row carries its tile key and its own ``block``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fitloom.llm.batches import PIECE_BYTES, slice_by_size, map_batches, concat_ranges
from fitloom.llm.jaccard.sketches import Shingles, Similarity

PAIRS_PER_BATCH = 200_000
BITSET_WORDS_PER_BATCH = 1_000_000

CANDIDATE_SCHEMA = "low bigint, high bigint, block bigint, text_id bigint"
LINK_SCHEMA = "text_id bigint, root bigint, links bigint"


def map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles. Most tiles have two or three texts, so each call gets many tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            if last_tile_start := _run_offsets(batch, "low", "high")[-2]:
                yield func(batch[:last_tile_start])
            pending = [batch[last_tile_start:]]
        yield from map(func, pending)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartition(num_partitions, "low", "high").sortWithinPartitions(
        "low", "high", "block"
    )
    return map_batches(sorted_df, process_partition, schema)


def screen(similarity: Similarity, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Prune pairs that share an LSH ``band`` and return the ``home``-block tiles in which to verify each text."""
    signatures = np.frombuffer(
        b"".join(tiles["signature"].to_pylist()), np.uint16
    ).reshape(len(tiles), -1)
    band_hashes = similarity.band_hashes(signatures)
    bands = tiles["band"].to_numpy()
    text_ids = tiles["text_id"].to_numpy()
    blocks, home_indices = np.unique(tiles["home"].to_numpy(), return_inverse=True)
    row_block_keys = [np.zeros(0, np.int64)]
    for pairs in _pairs(tiles):
        pairs = similarity.prune(
            signatures, _in_first_shared_band(pairs, bands, band_hashes)
        )
        row_block_keys.append(
            np.unique(pairs * len(blocks) + home_indices[pairs[::-1]])
        )
    row_indices, other_block_indices = np.divmod(
        np.unique(np.concatenate(row_block_keys)), len(blocks)
    )
    own_blocks = blocks[home_indices[row_indices]]
    other_blocks = blocks[other_block_indices]
    return pa.record_batch(
        {
            "low": np.minimum(own_blocks, other_blocks),
            "high": np.maximum(own_blocks, other_blocks),
            "block": own_blocks,
            "text_id": text_ids[row_indices],
        }
    )


def verify(similarity: Similarity, tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Count each text's ``links`` to other documents and find its connected component's minimum text id, per tile."""
    tile_offsets = _run_offsets(tiles, "low", "high")
    tile_bytes = np.add.reduceat(
        pc.binary_length(tiles["text"]).to_numpy(), tile_offsets[:-1]
    )
    chunks = (
        tiles[tile_offsets[span.start] : tile_offsets[span.stop]]
        for span in slice_by_size(tile_bytes, PIECE_BYTES)
    )
    return pa.concat_batches([_verify_chunk(similarity, chunk) for chunk in chunks])


def _verify_chunk(similarity: Similarity, tiles: pa.RecordBatch) -> pa.RecordBatch:
    text_ids = tiles["text_id"].to_numpy()
    copies = tiles["copies"].to_numpy()
    shingles = similarity.shingles(tiles["text"].cast(pa.string()))
    tile_offsets = _run_offsets(tiles, "low", "high")
    signatures = similarity.signatures(shingles)
    link_counts = np.zeros(len(tiles), np.int64)
    groups = np.arange(len(tiles))
    for pairs in _pairs(tiles):
        pairs = similarity.prune(signatures, pairs)
        tile_pair_ranges = pairwise(np.unique(pairs[0].searchsorted(tile_offsets)))
        exact_scores = [
            _jaccard(shingles, pairs[:, start:end]) for start, end in tile_pair_ranges
        ]
        pairs = pairs.compress(
            np.concatenate([[], *exact_scores]) >= similarity.threshold, axis=1
        )
        np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
        groups = _union_groups(groups, pairs)
    roots = text_ids.copy()
    np.minimum.at(roots, groups, text_ids)
    return pa.record_batch(
        {"text_id": text_ids, "root": roots[groups], "links": link_counts}
    ).filter(link_counts > 0)


def _run_offsets(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    key_changed = np.logical_or.reduce(
        [np.diff(batch[key].to_numpy()) != 0 for key in keys]
    )
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))


def _pairs(tiles: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the pairs in sorted tiles as (2, n) arrays of row indices, ordered by the first index."""
    tile_ends, block_ends = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (
            _run_offsets(tiles, "low", "high"),
            _run_offsets(tiles, "low", "high", "block"),
        )
    )
    row_indices = np.arange(len(tiles))
    right_starts = np.where(
        tiles["low"].to_numpy() == tiles["high"].to_numpy(), row_indices + 1, block_ends
    )
    pair_counts = tile_ends - right_starts
    for chunk in slice_by_size(pair_counts, PAIRS_PER_BATCH):
        yield np.stack(
            [
                np.repeat(row_indices[chunk], pair_counts[chunk]),
                concat_ranges(right_starts[chunk], pair_counts[chunk]),
            ]
        )


def _in_first_shared_band(
    pairs: np.ndarray, bands: np.ndarray, band_hashes: np.ndarray
) -> np.ndarray:
    """Deduplicate pairs by keeping only their first matching band, since similar texts collide in many bands."""
    for band, hashes in enumerate(band_hashes[: bands[pairs[0]].max(initial=0)]):
        pairs = pairs.compress(
            (hashes[pairs[0]] != hashes[pairs[1]]) | (bands[pairs[0]] <= band), axis=1
        )
    return pairs


def _jaccard(shingles: Shingles, pairs: np.ndarray) -> np.ndarray:
    """Compute exact Jaccard similarities within a tile, using bitsets of the shingles shared by two or more texts."""
    text_indices, (left, right) = np.unique(pairs, return_inverse=True)
    shingle_sets = [shingles.of_text(text_index) for text_index in text_indices]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    bitset_words = np.count_nonzero(doc_freqs > 1) // 64 + 1
    bit_indices = (
        np.repeat(np.arange(len(text_indices)) * bitset_words * 64, sizes)
        + np.cumsum(doc_freqs > 1)[shingle_ids]
    )[is_shared]
    bitsets = np.zeros((len(text_indices), bitset_words), np.uint64)
    np.add.at(
        bitsets.ravel(),
        bit_indices // 64,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    chunks = slice_by_size(np.full(len(left), bitset_words), BITSET_WORDS_PER_BATCH)
    intersection = np.concatenate(
        [
            np.bitwise_count(bitsets[left[chunk]] & bitsets[right[chunk]]).sum(axis=1)
            for chunk in chunks
        ]
    )
    return intersection / (sizes[left] + sizes[right] - intersection)


def _union_groups(groups: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge linked groups with vectorised union-find. ``groups`` and the result map each row to its group's first row."""
    while not np.array_equal(*(pair_roots := groups[pairs])):
        np.minimum.at(groups, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while not np.array_equal(groups[groups], groups):
            groups = groups[groups]
    return groups
