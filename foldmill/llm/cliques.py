"""Detect hot groups of near-duplicate vectors in which every pair is guaranteed to meet the similarity threshold.

Two unit vectors within half the threshold angle of a centroid are within the threshold angle of each other. Link
counts inside such a clique can therefore be derived from its size, avoiding a quadratic number of comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MAX_CLIQUES = 1024
LEAST_SAMPLED = 8

_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Cliques:
    """Clique k + 1 holds vectors of dimension `lengths[k]` with cosine similarity >= `least_cosine` to `centres[k]`."""

    centres: np.ndarray
    lengths: np.ndarray
    least_cosine: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        lengths: np.ndarray,
        threshold: float,
        min_fraction: float,
    ) -> Cliques:
        """Fit a centroid to each group that exceeds `min_fraction` of a shuffled sample of unit vectors.

        The sample only affects performance, because membership is checked for each vector individually.
        """
        is_similar = (sample[:MAX_CLIQUES] @ sample.T >= threshold) & (
            lengths[:MAX_CLIQUES, None] == lengths
        )
        unassigned = np.ones(len(sample), bool)
        centres = {}
        for seed in np.argsort(-is_similar.sum(axis=1), kind="stable").tolist():
            in_group = is_similar[seed] & unassigned
            if in_group.sum() >= LEAST_SAMPLED and in_group.mean() > min_fraction:
                vector_sum = sample[in_group].sum(axis=0)
                centres[seed] = vector_sum / np.linalg.norm(vector_sum)
                unassigned &= ~in_group
        centre_matrix = np.reshape(
            list(centres.values()), (len(centres), sample.shape[1])
        )
        return cls(
            centre_matrix,
            lengths[list(centres)],
            math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN,
        )

    def assign(self, unit_vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the 1-based id of the first clique containing each unit vector, or 0 if there is none."""
        is_member = (unit_vectors @ self.centres.T >= self.least_cosine) & (
            lengths[:, None] == self.lengths
        )
        return np.pad(is_member, ((0, 0), (1, 0))).argmax(axis=1)
