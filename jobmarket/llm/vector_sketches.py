"""Quantized sketches of unit vectors, 1/16 of their size, for pruning dissimilar pairs.

A sketch is every fourth coordinate, quantized to int8. Dropping or clipping coordinates can only
reduce a distance, and the rounding error is bounded. Pairs whose sketch distance exceeds the
threshold plus that bound can therefore be pruned with no false negatives, for any input.
"""

import math

import numpy as np

STRIDE = 4
# Quantization steps between zero and a typical coordinate magnitude, 1 / sqrt(dimensions).
STEPS = 32


def compute_sketches(unit_vectors: np.ndarray) -> np.ndarray:
    """Return one int8 sketch row per unit vector."""
    quantized = np.rint(
        unit_vectors[:, ::STRIDE] * _quantization_scale(unit_vectors.shape[1])
    )
    return quantized.clip(-127, 127).astype(np.int8)


def may_be_similar(
    sketches: np.ndarray, dimensions: int, min_cosine: float
) -> np.ndarray:
    """Return a pairwise mask that is false only where cosine similarity is below ``min_cosine``."""
    max_distance = math.sqrt(2 - 2 * min_cosine) * _quantization_scale(
        dimensions
    ) + math.sqrt(sketches.shape[1])
    points = sketches.astype(np.float64)
    sq_norms = (points**2).sum(axis=1)
    return sq_norms[:, None] + sq_norms - 2 * points @ points.T <= math.ceil(
        max_distance**2
    )


def _quantization_scale(dimensions: int) -> float:
    return STEPS * math.sqrt(dimensions)
