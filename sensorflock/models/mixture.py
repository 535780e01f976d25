"""Gaussian mixture model that assigns each row a probability for every component."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from sensorflock.functions import algebra
from sensorflock.functions.algebra import ProjectionStep, Terms
from sensorflock.models.centers import lexicographic_order

# Spark MLlib adds this epsilon to every weighted density, which gives extreme outliers uniform probabilities.
MLLIB_DENSITY_FLOOR = 2.0**-52


def probability_column_names(k: int) -> list[str]:
    return [f"probability_{j}" for j in range(k)]


class MixtureTotals(NamedTuple):
    """Sufficient statistics and log-likelihood from one pass over the data. Both are additive across partitions.

    ``moments[j]`` is the posterior-weighted sum of ``v v^T`` for ``v = (1, x - mean_j)``. Entry ``[0, 0]`` is the
    component's effective row count, ``[0, 1:]`` holds its first moments and ``[1:, 1:]`` its second moments.
    """

    moments: np.ndarray
    log_likelihood: float

    @property
    def mean_log_likelihood(self) -> float:
        return float(self.log_likelihood / self.moments[:, 0, 0].sum())


class Mixture:
    """Weights, means and full covariance matrices of ``k`` Gaussians."""

    def __init__(self, weights: ArrayLike, centers: ArrayLike, covariances: ArrayLike):
        self.weights = np.asarray(weights, dtype=float)
        self.centers = np.asarray(centers, dtype=float)
        self.covariances = np.asarray(covariances, dtype=float)
        *batch_shape, k, dim = self.centers.shape
        if self.weights.shape != (*batch_shape, k) or self.covariances.shape != (
            *batch_shape,
            k,
            dim,
            dim,
        ):
            raise ValueError(
                f"{k} means of width {dim} need {k} weights and {k} square covariances"
            )

    @classmethod
    def around(cls, centers: ArrayLike) -> Self:
        """Create a mixture with the given means, equal weights and identity covariances."""
        k, dim = np.shape(centers)
        return cls(np.full(k, 1 / k), centers, np.tile(np.eye(dim), (k, 1, 1)))

    @property
    def k(self) -> int:
        return self.weights.shape[-1]

    def parameters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(log_coeffs, centers, whiteners)`` for evaluating each component's log density.

        These satisfy ``log(weight * density) = log_coeff - |W (x - center)|^2 / 2``. Each whitening matrix ``W``
        is the lower-triangular inverse of the covariance's Cholesky factor.
        """
        cholesky_factors = np.linalg.cholesky(self.covariances)
        log_normalizers = np.log(
            np.sqrt(2 * np.pi) * cholesky_factors.diagonal(axis1=-2, axis2=-1)
        ).sum(axis=-1)
        log_weights = np.log(
            self.weights,
            out=np.full_like(self.weights, -np.inf),
            where=self.weights > 0,
        )
        return (
            log_weights - log_normalizers,
            self.centers,
            np.linalg.inv(cholesky_factors),
        )

    @staticmethod
    def steps(
        point: Terms,
        log_coeffs: Terms,
        centers: np.ndarray,
        packed_whiteners: np.ndarray,
        floor: float = 0.0,
    ) -> list[ProjectionStep]:
        """Build the SQL projections for ``log_density``, each ``probability_j`` and ``prediction``.

        ``packed_whiteners[j]`` holds the lower triangle of component ``j``'s whitening matrix in row-major order.
        """
        row_ids, _ = np.tril_indices(len(point))
        whitened, log_probs = {}, {}
        for j, (log_coeff, center, whitener) in enumerate(
            zip(log_coeffs, centers, packed_whiteners)
        ):
            offset = algebra.difference(point, center)
            names = [f"_white_{j}_{i}" for i in range(len(point))]
            whitened |= {
                name: algebra.dot(whitener[row_ids == i], offset[: i + 1])
                for i, name in enumerate(names)
            }
            log_probs[f"_log_{j}"] = f"{log_coeff} - 0.5D * {algebra.dot(names, names)}"
        relative_probs = {
            f"_relative_{j}": f"exp({col} - _top)" for j, col in enumerate(log_probs)
        }
        floored_probs = {
            f"_floored_{j}": f"exp({col}) + {algebra.literal(floor)}"
            for j, col in enumerate(log_probs)
        }
        scores = floored_probs if floor else relative_probs
        return [
            whitened,
            log_probs,
            {"_top": algebra.greatest(list(log_probs))},
            relative_probs | scores,
            {
                "log_density": f"_top + ln({algebra.total(relative_probs)})",
                **{
                    p: f"{s} / {algebra.total(scores)}"
                    for p, s in zip(probability_column_names(len(log_coeffs)), scores)
                },
                "prediction": algebra.index_of(
                    algebra.greatest(list(scores)), list(scores)
                ),
            },
        ]

    def packed_parameters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parameters for ``steps``, with each whitening matrix packed as its lower triangle."""
        log_coeffs, centers, whiteners = self.parameters()
        return log_coeffs, centers, whiteners[:, *np.tril_indices(centers.shape[1])]

    def transform(
        self, rows: DataFrame, features: Sequence[str], floor: float = 0.0
    ) -> DataFrame:
        """Add ``log_density``, each component's ``probability_j`` and the most likely component as ``prediction``.

        Posteriors are exact even for extreme outliers, unless a ``floor`` is added to each weighted density.
        """
        terms = map(algebra.literals, self.packed_parameters())
        return algebra.apply_steps_without_temp_columns(
            rows, self.steps(algebra.coordinates(features), *terms, floor)
        )

    def updated(self, moments: np.ndarray, ridge: float) -> Self:
        """Return the maximum-likelihood mixture for the moments (the M-step), adding ``ridge`` to each variance.

        A component with an effective row count of zero keeps its mean and covariance.
        """
        counts = moments[..., :1, :1]
        mean_moments = np.divide(
            moments, counts, out=np.zeros_like(moments), where=counts > 0
        )
        empirical_cov = (
            mean_moments[..., 1:, 1:]
            - mean_moments[..., 1:, :1] * mean_moments[..., :1, 1:]
        )
        covariances = np.where(
            counts > 0,
            empirical_cov + ridge * np.eye(empirical_cov.shape[-1]),
            self.covariances,
        )
        weights = counts[..., 0, 0] / counts[..., 0, 0].sum(axis=-1, keepdims=True)
        return Mixture(weights, self.centers + mean_moments[..., 0, 1:], covariances)

    def ordered(self) -> Self:
        """Return the mixture with components sorted by their means, so that ids are deterministic."""
        order = lexicographic_order(self.centers)
        return Mixture(
            self.weights[order], self.centers[order], self.covariances[order]
        )

    def padded(self, k: int) -> Self:
        """Return an equivalent mixture padded to size ``k`` with zero-weight components."""
        indices = np.minimum(np.arange(k), self.k - 1)
        return Mixture(
            np.pad(self.weights, (0, k - self.k)),
            self.centers[indices],
            self.covariances[indices],
        )
