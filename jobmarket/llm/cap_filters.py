"""Spherical-cap filters drawn from random product codes.

A filter is a direction, and a unit vector matches it when their inner product exceeds a threshold.
Each direction concatenates one codeword per subspace, so a small codebook defines many filters,
and a vector's matching filters can be enumerated without scoring the rest.
The method is from Becker, Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor
Searching" (2016).
"""

import math
from dataclasses import dataclass
from functools import cache
from statistics import NormalDist

import numpy as np

NUM_SUBSPACES = 3
# Shorter vectors are zero-padded so that one threshold works for any dimensionality.
MIN_DIMENSIONS = 66
NUM_ROTATIONS = 2
NUM_CALIBRATION_PAIRS = 4096
CAP_THRESHOLD_STEP = 0.15


@dataclass(frozen=True)
class ProductCode:
    """A seeded code of ``words ** NUM_SUBSPACES`` random directions in a randomly rotated space."""

    words: int
    seed: tuple[int, ...]

    def part_scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return inner products indexed by subspace, vector and codeword.

        A filter's score sums one per subspace, scaled to variance 1 for a random unit vector.
        """
        rng = np.random.default_rng(self.seed)
        subspace_dim = math.ceil(max(vectors.shape[1], MIN_DIMENSIONS) / NUM_SUBSPACES)
        rotated = np.pad(
            vectors, [(0, 0), (0, NUM_SUBSPACES * subspace_dim - vectors.shape[1])]
        )
        # Random sign flips and a Hartley transform avoid building a rotation matrix.
        for signs in rng.choice(
            [-1.0, 1.0], (NUM_ROTATIONS, NUM_SUBSPACES * subspace_dim)
        ):
            spectrum = np.fft.fft(rotated * signs, norm="ortho")
            rotated = spectrum.real - spectrum.imag
        codebooks = rng.standard_normal((NUM_SUBSPACES, subspace_dim, self.words))
        codebooks *= math.sqrt(subspace_dim) / np.linalg.norm(
            codebooks, axis=1, keepdims=True
        )
        return np.stack(np.split(rotated, NUM_SUBSPACES, axis=1)) @ codebooks

    def decode(
        self, vectors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(row, filter)`` for scores above the threshold, or a row's best filter if none.

        Filters are extended one subspace at a time in descending codeword score. A prefix is pruned
        once even the best codewords of the remaining subspaces cannot bring it to the threshold.
        """
        scores = self.part_scores(vectors)
        ranking = np.argsort(-scores, axis=2)
        scores = np.take_along_axis(scores, ranking, axis=2)
        score_gaps = scores[:, :, :1] - scores
        rows = np.arange(len(vectors))
        filter_ids = np.zeros_like(rows)
        slack = np.maximum(scores[:, :, 0].sum(axis=0) - threshold, 0)
        for subspace in range(NUM_SUBSPACES):
            expanded, active = [], np.arange(len(rows))
            for rank in range(self.words):
                active = active[
                    score_gaps[subspace, rows[active], rank] <= slack[active]
                ]
                active_rows = rows[active]
                extended_ids = (
                    filter_ids[active] * self.words
                    + ranking[subspace, active_rows, rank]
                )
                expanded.append(
                    (
                        active_rows,
                        extended_ids,
                        slack[active] - score_gaps[subspace, active_rows, rank],
                    )
                )
                if not len(active):
                    break
            rows, filter_ids, slack = map(np.concatenate, zip(*expanded))
        return rows, filter_ids


@dataclass(frozen=True)
class CapFilters:
    """Filters calibrated so a pair at ``min_cosine`` collides with probability about ``recall``.

    More similar pairs collide more often. Independent product codes cover each other's gaps, and
    one code is added each time the code size doubles.
    """

    min_cosine: float = 0.98
    recall: float = 0.999
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.recall <= 1):
            raise ValueError("Cosine and recall must be above 0 and at most 1")

    def passed_by(
        self, vectors: np.ndarray, words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(row, filter)`` matches for unit vectors, with ``words`` codewords per subspace."""
        return self._decode(vectors, words, _calibrate_cap_threshold(self, words))

    def _decode(
        self, vectors: np.ndarray, words: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        n_codes = (words**NUM_SUBSPACES).bit_length()
        matches = []
        for code_index in range(n_codes):
            rows, filter_ids = ProductCode(words, (self.seed, code_index)).decode(
                vectors, threshold
            )
            matches.append((rows, filter_ids * n_codes + code_index))
        rows, filter_ids = map(np.concatenate, zip(*matches))
        return rows, filter_ids


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@cache
def _calibrate_cap_threshold(filters: CapFilters, words: int) -> float:
    """Lower the threshold until random pairs at ``min_cosine`` reach the target recall.

    All such pairs are equivalent under a random rotation, so the result is data-independent.
    """
    rng = np.random.default_rng(filters.seed)
    anchors, orthogonal = map(
        unit_vectors, rng.standard_normal((2, NUM_CALIBRATION_PAIRS, MIN_DIMENSIONS))
    )
    orthogonal = unit_vectors(
        orthogonal - anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
    )
    neighbors = (
        filters.min_cosine * anchors + math.sqrt(1 - filters.min_cosine**2) * orthogonal
    )

    def get_match_keys(vectors: np.ndarray) -> np.ndarray:
        rows, filter_ids = filters._decode(vectors, words, threshold)
        return filter_ids * NUM_CALIBRATION_PAIRS + rows

    # Start at the threshold where a vector matches one filter per four codes on average.
    threshold = NormalDist().inv_cdf(1 - 0.25 / words**NUM_SUBSPACES)
    while True:
        colliding_pairs = np.unique(
            np.intersect1d(get_match_keys(anchors), get_match_keys(neighbors))
            % NUM_CALIBRATION_PAIRS
        )
        if len(colliding_pairs) >= filters.recall * NUM_CALIBRATION_PAIRS:
            return threshold
        threshold -= CAP_THRESHOLD_STEP
