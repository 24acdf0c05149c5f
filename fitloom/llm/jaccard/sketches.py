"""Shingling, MinHash signatures, and Bayesian pruning on partial signatures (Satuluri and Parthasarathy, 2012)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fitloom.llm.batches import Words, slice_by_size, lengths_to_offsets, concat_ranges

# Odd constant for multiplicative hashing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Shingles per chunk, sized to stay in the CPU cache while all permutations are applied.
_CACHED_SHINGLES = 60_000


class Shingles(NamedTuple):
    """64-bit hashes of word n-grams. The hashes for text i are ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of one text."""
        sorted_hashes = np.sort(
            self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]
        )
        return np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH model linking texts whose ``shingle_words``-gram sets have Jaccard similarity >= ``threshold``.

    Two texts are a candidate pair if their signatures match in any of ``bands`` bands of ``band_size`` values.
    Candidates are compared ``step`` values at a time and pruned once the posterior probability of
    reaching the threshold falls below ``tolerance``. With the defaults, the false negative rate is
    below 1 in 100,000 at the threshold and below 1 in 10 million at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    ignore_case: bool = True
    bands: int = 32
    band_size: int = 5
    step: int = 32
    tolerance: float = 1e-6
    seed: int = 0

    @property
    def signature_size(self) -> int:
        return self.bands * self.band_size

    def shingles(self, texts: pa.Array) -> Shingles:
        """Hash each text's word n-grams. Texts with fewer than n words get one shingle, or none if they have no words."""
        words = Words.of(texts)
        padding = self.shingle_words - 1
        vocabulary = (
            pc.utf8_lower(words.distinct) if self.ignore_case else words.distinct
        )
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        text_offsets = lengths_to_offsets(words.per_text + padding)
        padded_hashes = np.zeros(text_offsets[-1] + padding, np.uint64)
        padded_hashes[concat_ranges(text_offsets[:-1], words.per_text)] = word_hashes[
            words.codes
        ]
        hashes = np.zeros(text_offsets[-1], np.uint64)
        for offset in range(self.shingle_words):
            hashes += padded_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        shingle_counts = np.maximum(words.per_text - padding, words.per_text > 0)
        return Shingles(
            hashes[concat_ranges(text_offsets[:-1], shingle_counts)],
            lengths_to_offsets(shingle_counts),
        )

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Compute each text's MinHash signature, using 16 bits per permutation. Texts without shingles get zeros."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.signature_size, dtype=np.uint32
            )
            | 1
        )
        hashes = (shingles.hashes >> 32).astype(np.uint32)
        counts = np.diff(shingles.bounds)
        min_hashes = np.zeros((len(counts), self.signature_size), np.uint32)
        nonempty = np.flatnonzero(counts)
        for chunk in slice_by_size(counts[nonempty], _CACHED_SHINGLES):
            starts = shingles.bounds[nonempty[chunk]]
            end = shingles.bounds[nonempty[chunk][-1] + 1]
            chunk_hashes, offsets = hashes[starts[0] : end], starts - starts[0]
            min_hashes[nonempty[chunk]] = np.transpose(
                [
                    np.minimum.reduceat(chunk_hashes * factor, offsets)
                    for factor in multipliers
                ]
            )
        return (min_hashes * np.uint32(_HASH_MULTIPLIER >> 32) >> 16).astype(np.uint16)

    def band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each LSH band of each signature, returning an array of shape (bands, texts)."""
        powers = np.cumprod(np.full(self.band_size, _HASH_MULTIPLIER))
        return np.ascontiguousarray(
            (signatures.reshape(-1, self.bands, self.band_size) @ powers).T
        )

    @cached_property
    def matches_needed(self) -> dict[int, int]:
        """Map the number of values compared to the minimum matches for a posterior of at least ``tolerance``.

        Under a uniform prior, the posterior similarity after m matches in n values is Beta(m + 1, n - m + 1).
        Its mass above the threshold equals the CDF of Binomial(n + 1, threshold) at m.
        """
        min_matches, p = {}, self.threshold
        for num_compared in [
            *range(self.step, self.signature_size, self.step),
            self.signature_size,
        ]:
            trials = num_compared + 1
            binomial_pmf = (
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in range(num_compared)
            )
            min_matches[num_compared] = sum(
                posterior < self.tolerance for posterior in accumulate(binomial_pmf)
            )
        return min_matches

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Filter ``pairs``, a (2, n) array of text indices, to those that may still reach the threshold."""
        matches = np.zeros(pairs.shape[1], np.int64)
        start = 0
        for end, min_matches in self.matches_needed.items():
            values = signatures[:, start:end]
            matches += np.count_nonzero(values[pairs[0]] == values[pairs[1]], axis=1)
            is_candidate = matches >= min_matches
            pairs = pairs.compress(is_candidate, axis=1)
            matches = matches[is_candidate]
            start = end
        return pairs
