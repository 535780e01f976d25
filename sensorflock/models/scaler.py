"""Z-score standardization with a fixed mean and standard deviation."""

from collections.abc import Iterable, Sequence
from typing import Self

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from sensorflock.functions.algebra import (
    ProjectionStep,
    Terms,
    coordinates,
    apply_steps_without_temp_columns,
    literals,
)


def z_names(features: Iterable[str]) -> tuple[str, ...]:
    """Return the z-score column name for each feature."""
    return tuple(f"z_{name}" for name in features)


def z_score_step(
    features: Sequence[str], means: Terms, divisors: Terms
) -> ProjectionStep:
    """Build the SQL for each feature's z-score. Adding zero normalizes the -0.0 from an infinite divisor to 0.0."""
    feature_terms = zip(
        z_names(features), coordinates(features), means, divisors, strict=True
    )
    return {
        name: f"({value} - {mean}) / {divisor} + 0D"
        for name, value, mean, divisor in feature_terms
    }


class Scaler:
    """Standardizes each feature by its mean and sample standard deviation. Constant features scale to 0."""

    def __init__(self, mean: ArrayLike, std: ArrayLike):
        self.mean = np.asarray(mean, dtype=float)
        self.std = np.asarray(std, dtype=float)

    @classmethod
    def identity(cls, n_features: int) -> Self:
        """Create a no-op scaler that leaves values in sensor units."""
        return cls(np.zeros(n_features), np.ones(n_features))

    @property
    def divisors(self) -> np.ndarray:
        """Standard deviations with 0 replaced by infinity, so no division-by-zero check is needed."""
        return np.where(self.std > 0, self.std, np.inf)

    def transform(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add a ``z_`` column for each feature."""
        return apply_steps_without_temp_columns(
            rows, [z_score_step(features, literals(self.mean), literals(self.divisors))]
        )

    def scale(self, points: np.ndarray) -> np.ndarray:
        return (points - self.mean) / self.divisors

    def unscale(self, points: np.ndarray) -> np.ndarray:
        """Convert z-scores back to sensor units."""
        return self.mean + points * self.std
