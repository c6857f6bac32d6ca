"""Batch 64-bit hashing that is deterministic across machines and runs."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix_bits(values: np.ndarray, stream: int = 0) -> np.ndarray:
    """Map each value to pseudorandom bits with SplitMix64. Different streams are independent."""
    bits = values + np.uint64((stream + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits
