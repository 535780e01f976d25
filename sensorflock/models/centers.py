"""K-means model that assigns each row to its nearest cluster center."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from sensorflock.functions import algebra
from sensorflock.functions.algebra import ProjectionStep, Terms


def lexicographic_order(points: np.ndarray) -> np.ndarray:
    """Return the indices that sort points by their first coordinate, then their second, and so on."""
    return np.lexsort(points.T[::-1])


class ClusterTotals(NamedTuple):
    """Sufficient statistics with one row per cluster: size, sum of squared distances, and coordinate sums.

    The statistics are additive, so per-partition totals sum to the totals of the full dataset.
    """

    table: np.ndarray

    @classmethod
    def of_nothing(cls, centers: np.ndarray) -> Self:
        """Return zero-initialized totals for the given centers."""
        return cls(np.zeros((len(centers), 2 + centers.shape[1])))

    @property
    def sizes(self) -> np.ndarray:
        return self.table[..., 0]

    @property
    def costs(self) -> np.ndarray:
        return self.table[..., 1]

    @property
    def sums(self) -> np.ndarray:
        return self.table[..., 2:]

    def means(self, if_empty: np.ndarray) -> np.ndarray:
        """Return each cluster's mean, falling back to its row in ``if_empty`` if the cluster is empty."""
        sizes = self.sizes[..., None]
        return np.divide(self.sums, sizes, out=if_empty.copy(), where=sizes > 0)


class Centers:
    """Cluster centers, one per matrix row. Uses Euclidean distance and breaks ties by lowest cluster id."""

    def __init__(self, centers: ArrayLike):
        self.centers = np.asarray(centers, dtype=float)
        if self.centers.ndim < 2 or not self.centers.size:
            raise ValueError("centres must be a matrix with one row per cluster")

    @property
    def k(self) -> int:
        return self.centers.shape[-2]

    @property
    def parameters(self) -> np.ndarray:
        """The model parameters, to be converted to SQL terms and passed to ``steps``."""
        return self.centers

    def steps(self, point: Terms, parameters: np.ndarray) -> list[ProjectionStep]:
        """Build the SQL projections for a point's ``prediction`` and its ``squared_distance`` to that center."""
        distances = {
            f"_to_{j}": algebra.squared_distance(point, center)
            for j, center in enumerate(parameters)
        }
        return [
            distances,
            {"squared_distance": algebra.least(list(distances))},
            {"prediction": algebra.index_of("squared_distance", list(distances))},
        ]

    def transform(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``prediction`` and ``squared_distance`` columns. Both are null if any feature is null."""
        steps = self.steps(
            algebra.coordinates(features), algebra.literals(self.parameters)
        )
        return algebra.apply_steps_without_temp_columns(rows, steps)

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cluster for each row of ``points``."""
        # Shift the origin to the first center so the expanded squared distance stays accurate for large coordinates.
        origin = self.centers[..., :1, :]
        offsets = self.centers - origin
        return (
            (offsets * offsets).sum(axis=-1, keepdims=True) / 2
            - offsets @ (points - origin).mT
        ).argmin(axis=-2)

    def moved(self, totals: ClusterTotals) -> Self:
        """Return a model with each center updated to its cluster mean. Empty clusters keep their center."""
        return Centers(totals.means(if_empty=self.centers))

    def padded(self, k: int) -> Self:
        """Pad to ``k`` centers by repeating the last one. Assignments are unchanged, since ties go to the lowest id."""
        return (
            self
            if k == self.k
            else Centers(self.centers.take(range(k), axis=0, mode="clip"))
        )

    def ordered(self) -> Self:
        """Return a model with the centers sorted lexicographically, so cluster ids are deterministic."""
        return Centers(self.centers[lexicographic_order(self.centers)])
