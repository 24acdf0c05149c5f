"""Exact BPE merging: merge each word's lowest-rank adjacent pair, leftmost first, until no merge applies."""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from fitloom.llm.batches import to_list_array, lengths_to_offsets, find_sorted

# Vectorised merging is quadratic in word length, so words longer than this use a heap.
LONG_WORD_THRESHOLD = 48

_ID_BITS = 31
_REMOVED = _STALE = -1


class MergeTable:
    """BPE merge rules as (left, right, merged) token ids, ordered by rank."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = left << _ID_BITS | right
        self._never = len(pairs)
        self._pairs, self._ranks = np.sort(pairs), np.append(
            np.argsort(pairs), self._never
        )

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the token ids of non-empty words, given their concatenated symbol ids and their lengths."""
        tokens = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > LONG_WORD_THRESHOLD
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            tokens[start:end] = self._merge_by_heap(tokens[start:end].tolist())
        self._merge_in_step(
            tokens, np.flatnonzero(np.repeat(~is_long, lengths)), lengths[~is_long]
        )
        keep_mask = tokens != _REMOVED
        return to_list_array(
            tokens[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[find_sorted(self._pairs, left << _ID_BITS | right)]

    def _merge_in_step(
        self, tokens: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, one pair per unfinished word per iteration. ``positions`` indexes their remaining tokens."""
        ranks = np.full(len(positions), _STALE)
        while len(positions):
            offsets = lengths_to_offsets(lengths)
            stale_idx = np.flatnonzero(ranks == _STALE)
            ranks[stale_idx] = self._rank(
                tokens[positions[stale_idx]],
                tokens[positions.take(stale_idx + 1, mode="clip")],
            )
            ranks[offsets[1:] - 1] = self._never
            min_keys = np.minimum.reduceat(
                ranks * len(positions) + np.arange(len(positions)), offsets[:-1]
            )
            can_merge = min_keys < self._never * len(positions)
            rank, merge_idx = np.divmod(min_keys[can_merge], len(positions))
            tokens[positions[merge_idx]], tokens[positions[merge_idx + 1]] = (
                self._merged[rank],
                _REMOVED,
            )
            ranks[merge_idx] = ranks[merge_idx - 1] = _STALE
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[can_merge] - 1

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        size, heap = len(tokens), []
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def rank_at(pos: int) -> int | None:
            if pos < 0 or tokens[pos] == _REMOVED or next_pos[pos] == size:
                return None
            return self._rank_by_pair.get(
                tokens[pos] << _ID_BITS | tokens[next_pos[pos]]
            )

        def push_candidate(pos: int) -> None:
            if (rank := rank_at(pos)) is not None:
                heapq.heappush(heap, rank * size + pos)

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if rank_at(pos) == rank:
                right = next_pos[pos]
                tokens[pos], tokens[right] = int(self._merged[rank]), _REMOVED
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return tokens
