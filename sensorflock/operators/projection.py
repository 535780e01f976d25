"""Principal component analysis: a distributed covariance, decomposed locally."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from sensorflock.models import PrincipalPlane
from sensorflock.operators.points import ColumnPoints, central_moments
from sensorflock.operators.totals import moments_about


def fit_pca_from_points(points: ColumnPoints) -> PrincipalPlane:
    """The principal plane of cached points."""
    return PrincipalPlane.of(points.mean_and_covariance()[1])


def fit_pca_from_z_scores(rows: DataFrame, features: Sequence[str]) -> PrincipalPlane:
    """The principal plane of at least one standardised row, in one pass and without caching."""
    origin = np.zeros(len(features))
    return PrincipalPlane.of(
        central_moments(moments_about(rows, features, origin), origin)[1]
    )
