"""Hashed word n-gram (shingle) sets for near-duplicate detection."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from jobmarket.llm.hashing import MULTIPLIERS, hash_words

# The remaining high bits of a long are reserved for ordering shingles by frequency.
SHINGLE_BITS = 57
TEXT_CHUNK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words and the inclusive Jaccard ``threshold`` for matching documents."""

    width: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )


def build_shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's ``width``-word shingles.

    A text with fewer words yields one shingle, or none if it has no words. Words are split on
    ASCII whitespace, and only A-Z are lowercased.
    """
    word_hashes = hash_words((text or b"").lower().split())
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ hashes >> 32 ^ word_hashes[offset : offset + len(hashes)]
        ) * MULTIPLIERS[0]
    hashes >>= 64 - SHINGLE_BITS
    hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    return hashes[is_first].view(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    return [
        build_shingle_set(text, width)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def digest_of(shingles: np.ndarray) -> bytes | None:
    """Return a 128-bit digest of the shingle set, or None if it is empty."""
    return xxh3_128_digest(shingles) if len(shingles) else None
