"""Deterministic hash-based sampling that any task can reproduce from the same keys."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

# The XXH64 primes needed to hash a four-byte input.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_5 = 0x27D4EB2F165667C5

# Sampling batch size, small enough to keep all intermediate arrays in the CPU cache.
DRAWS_PER_STEP = 12_000


def make_random_key(*entropy: int) -> np.uint64:
    """Derive a well-mixed sampling key from integers such as a seed and a round number."""
    return np.random.SeedSequence(entropy).generate_state(1, np.uint64)[0]


def keyed_hash(values: np.ndarray, key: np.ndarray | np.uint64) -> np.ndarray:
    """Return a keyed 64-bit hash of each integer. Arguments follow NumPy broadcasting rules."""
    bits = values.astype(np.uint64, copy=False) * _GOLDEN + key
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        bits ^= bits >> shift
        bits *= multiplier
    return bits ^ (bits >> 31)


def xxhash64(seeds: np.ndarray, value: int) -> np.ndarray:
    """Return the signed XXH64 hash of a non-negative 32-bit integer for each signed seed."""
    bits = (seeds.view(np.uint64) + (_PRIME_5 + 4)) ^ (value * _PRIME_1 % 2**64)
    bits = (bits << 23 | bits >> 41) * _PRIME_2 + _PRIME_3
    for shift, multiplier in ((33, _PRIME_2), (29, _PRIME_3)):
        bits ^= bits >> shift
        bits *= multiplier
    return (bits ^ (bits >> 32)).view(np.int64)


def is_sampled(
    values: np.ndarray, key: np.ndarray | np.uint64, fraction: np.ndarray | float
) -> np.ndarray:
    """Return a Bernoulli sample mask that selects each value independently with probability ``fraction``."""
    return keyed_hash(values, key) >> 11 < np.uint64(fraction * 2**53)


def unsampled_indices(
    values: np.ndarray, key: np.uint64, fraction: float
) -> np.ndarray:
    """Return the indices where ``is_sampled`` is false."""
    batches = np.array_split(values, len(values) // DRAWS_PER_STEP + 1)
    return np.flatnonzero(
        ~np.concatenate([is_sampled(batch, key, fraction) for batch in batches])
    )
