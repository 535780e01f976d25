"""Dense clusters: large groups of vectors in which every pair meets the similarity threshold.

Two vectors within half the threshold angle of the same pivot are within the threshold angle of each other. Their
edges can be counted without pairwise comparisons, so a cluster takes linear rather than quadratic time. The choice of
pivots only affects how much work is saved.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

NO_DENSE_CLUSTER = -1

_MAX_PIVOTS = 64
_MIN_SAMPLED_MEMBERS = 4
_CHUNK_ROWS = 512
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    pivots: np.ndarray
    member_cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, min_cosine: float) -> Self:
        """Find the largest dense clusters in a sample of unit vectors."""
        member_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN
        chunks = np.array_split(sample, len(sample) // _CHUNK_ROWS + 1)
        neighbour_counts = np.concatenate(
            [(chunk @ sample.T >= member_cosine).sum(axis=1) for chunk in chunks]
        )
        pivots = []
        while (
            len(pivots) < _MAX_PIVOTS and neighbour_counts.max() >= _MIN_SAMPLED_MEMBERS
        ):
            is_member = sample @ sample[neighbour_counts.argmax()] >= member_cosine
            vector_sum = sample[is_member].sum(axis=0)
            pivots.append(vector_sum / np.linalg.norm(vector_sum))
            neighbour_counts[is_member] = 0
        return cls(np.reshape(pivots, (-1, sample.shape[1])), member_cosine)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cluster index, or ``NO_DENSE_CLUSTER`` if it belongs to none."""
        cosines = np.column_stack(
            [np.full(len(vectors), self.member_cosine), vectors @ self.pivots.T]
        )
        return cosines.argmax(axis=1) + NO_DENSE_CLUSTER
