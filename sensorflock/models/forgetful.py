"""Streaming k-means model that updates its centers per batch, with exponential decay of older data."""

from typing import Self

import numpy as np
from numpy.typing import ArrayLike

from sensorflock.models.centers import Centers, ClusterTotals

# A cluster is dying when its weight falls below this fraction of the largest weight. The largest cluster is then
# split by perturbing each coordinate by this relative offset in both directions. Both values match Spark MLlib.
DYING_CLUSTER_THRESHOLD = 1e-8
SPLIT_OFFSET = 1e-14


class ForgetfulCenters(Centers):
    """Weighted cluster centers. The weights are multiplied by ``decay`` before each batch update.

    A decay of 1 retains all history, and a decay of 0 uses only the latest batch. Weights default to 1.
    """

    def __init__(
        self,
        centers: ArrayLike,
        decay: float,
        weights: ArrayLike | None = None,
        split_seen: bool = False,
    ):
        super().__init__(centers)
        self.weights = (
            np.ones(self.k) if weights is None else np.asarray(weights, dtype=float)
        )
        self.decay = float(decay)
        self.split_seen = split_seen
        if self.weights.shape != self.centers.shape[:-1]:
            raise ValueError(
                f"{self.k} centres need {self.k} weights, not {self.weights.size}"
            )
        if not 0 <= decay <= 1:
            raise ValueError(f"decay must lie between 0 and 1, not {decay}")

    def learned(self, batch: ClusterTotals) -> Self:
        """Return a model with each center set to the decay-weighted mean of its previous value and its batch rows."""
        decayed_weights = self.decay * self.weights
        weights = decayed_weights + batch.sizes
        sums = decayed_weights[..., None] * self.centers + batch.sums
        centers = np.divide(
            sums,
            weights[..., None],
            out=self.centers.copy(),
            where=batch.sizes[..., None] > 0,
        )
        return ForgetfulCenters(centers, self.decay, weights, self.split_seen)

    def revived(self) -> Self:
        """The model with a dying cluster, if there is one, replaced by half of the heaviest."""
        largest = self.weights.argmax()
        smallest = self.weights.argmin()
        if self.weights[smallest] >= DYING_CLUSTER_THRESHOLD * self.weights[largest]:
            return self
        centers = self.centers.copy()
        weights = self.weights.copy()
        offset = SPLIT_OFFSET * np.maximum(np.abs(self.centers[largest]), 1.0)
        centers[largest], centers[smallest] = (
            self.centers[largest] + offset,
            self.centers[largest] - offset,
        )
        weights[[largest, smallest]] = (
            self.weights[largest] + self.weights[smallest]
        ) / 2
        return ForgetfulCenters(centers, self.decay, weights, split_seen=True)
