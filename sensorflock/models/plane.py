"""PCA projection onto the first two principal components, used to plot readings."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from sensorflock.functions import algebra

# Loadings this close in magnitude count as equal, so that floating-point noise cannot flip an axis.
_MAGNITUDE_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class PrincipalPlane:
    """Two unit-length principal axes (one per row), their explained variances and the total feature variance."""

    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, covariance: np.ndarray) -> Self:
        """Build the plane from the top two eigenvectors, each with its first largest-magnitude loading positive."""
        if len(covariance) < 2:
            raise ValueError("a plane needs at least two features")
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        axes = eigenvectors.T[[-1, -2]]
        for axis in axes:
            magnitudes = np.abs(axis)
            axis *= np.sign(
                axis[np.argmax(magnitudes >= magnitudes.max() - _MAGNITUDE_TOLERANCE)]
            )
        return cls(
            axes + 0.0,
            np.maximum(eigenvalues[[-1, -2]], 0.0),
            float(np.trace(covariance)),
        )

    def transform(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add the uncentered coordinates ``x`` and ``y`` and the ``residual`` distance from the plane."""
        point = algebra.coordinates(features)
        axes = algebra.literals(self.axes)
        reconstruction = [algebra.dot(["x", "y"], loadings) for loadings in axes.T]
        return algebra.apply_steps_without_temp_columns(
            rows,
            [
                {"x": algebra.dot(point, axes[0]), "y": algebra.dot(point, axes[1])},
                {
                    "residual": f"sqrt({algebra.squared_distance(point, reconstruction)})"
                },
            ],
        )
