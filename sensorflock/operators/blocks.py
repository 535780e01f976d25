"""Per-pass aggregation over a bounded in-memory block of points, such as a task's rows or a table summary."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np

from sensorflock.models import Centers, ClusterTotals, Mixture, MixtureTotals


class PointBlock(NamedTuple):
    """A matrix with one point per row, each weighted by the number of readings it represents.

    Totals can also be computed for a batch of equal-length blocks, with one model per block.
    """

    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        return cls(values, np.ones(len(values)))

    def where(self, selector: np.ndarray | slice) -> Self:
        return PointBlock(self.values[selector], self.weights[selector])

    def moments_about(self, origin: np.ndarray) -> np.ndarray:
        """Return the weighted sum of ``v v^T`` for ``v = (1, x - origin)``."""
        (augmented,) = self._lifted(origin[None])
        return (augmented * self.weights) @ augmented.T

    def moments_by_cluster(self, model: Centers, second: bool = True) -> np.ndarray:
        """Return each cluster's moment matrix about its center, or only the first row if ``second`` is false."""
        cluster_ids = model.assign(self.values)
        augmented = np.vstack(
            [np.ones(len(cluster_ids)), (self.values - model.centers[cluster_ids]).T]
        )
        weighted = augmented[: None if second else 1] * self.weights
        sums = [
            [np.bincount(cluster_ids, left * right, model.k) for right in augmented]
            for left in weighted
        ]
        return np.moveaxis(sums, -1, 0)

    def cluster_totals(self, models: Sequence[Centers]) -> list[ClusterTotals]:
        return [
            self.totals_of(model.assign(self.values), model.centers) for model in models
        ]

    def mixture_totals(self, mixtures: Sequence[Mixture]) -> list[MixtureTotals]:
        return [self.posterior_totals(*mixture.parameters()) for mixture in mixtures]

    def totals_of(self, cluster_ids: np.ndarray, centers: np.ndarray) -> ClusterTotals:
        """Compute per-cluster totals from existing cluster assignments."""
        membership = (
            cluster_ids[..., None, :] == np.arange(centers.shape[-2])[:, None]
        ) * self.weights[..., None, :]
        origin = centers[..., :1, :]
        point_offsets = self.values - origin
        center_offsets = centers - origin
        sizes = membership.sum(axis=-1, keepdims=True)
        sums = membership @ point_offsets
        sum_squares = (
            membership @ np.einsum("...i,...i", point_offsets, point_offsets)[..., None]
        )
        costs = sum_squares + (
            center_offsets * (sizes * center_offsets - 2 * sums)
        ).sum(axis=-1, keepdims=True)
        return ClusterTotals(
            np.concatenate(
                [sizes, np.maximum(costs, 0.0), sums + sizes * origin], axis=-1
            )
        )

    def posterior_totals(
        self, log_coeffs: np.ndarray, centers: np.ndarray, whiteners: np.ndarray
    ) -> MixtureTotals:
        """Compute posterior-weighted moments and the log-likelihood (the E-step) from ``Mixture.parameters``."""
        augmented = self._lifted(centers)
        whitened = whiteners @ augmented[..., 1:, :]
        log_probs = log_coeffs[..., None] - 0.5 * np.einsum(
            "...in,...in->...n", whitened, whitened
        )
        max_log_prob = log_probs.max(axis=-2, keepdims=True)
        relative_probs = np.exp(log_probs - max_log_prob)
        normalizer = relative_probs.sum(axis=-2, keepdims=True)
        weights = self.weights[..., None, :]
        weighted_posteriors = relative_probs * (weights / normalizer)
        moments = (augmented * weighted_posteriors[..., None, :]) @ augmented.mT
        return MixtureTotals(
            moments, (weights * (max_log_prob + np.log(normalizer))).sum(axis=(-2, -1))
        )

    def _lifted(self, centers: np.ndarray) -> np.ndarray:
        """Build an augmented matrix for each center, with one column ``(1, x - center)`` per point."""
        augmented = np.empty(
            (*centers.shape[:-1], centers.shape[-1] + 1, self.values.shape[-2])
        )
        augmented[..., 0, :] = 1.0
        np.subtract(
            self.values.mT[..., None, :, :],
            centers[..., None],
            out=augmented[..., 1:, :],
        )
        return augmented
