"""Score incomplete rows and impute their missing features with a Gaussian mixture."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from sensorflock.functions import algebra
from sensorflock.models import Mixture
from sensorflock.models.mixture import MLLIB_DENSITY_FLOOR, probability_column_names


def impute_missing(
    df: DataFrame,
    features: Sequence[str],
    mixture: Mixture,
    density_floor: float = MLLIB_DENSITY_FLOOR,
) -> DataFrame:
    """Impute null features with their conditional means; add ``n_missing``, each ``probability_j`` and ``prediction``.

    Components are scored by their marginal density over the observed features, plus ``density_floor``. Features are
    few, so the marginals of all subsets are embedded in the plan as literals. This takes one scan and no shuffle.
    """
    point = algebra.coordinates(features)
    components = range(mixture.k)
    log_peaks, precisions = _compute_marginals(mixture)

    def select_by_mask(values: np.ndarray) -> str:
        return f"{algebra.array_of(values)}[_gaps]"

    centers = algebra.literals(mixture.centers)
    covariances = algebra.literals(mixture.covariances)
    residuals = [
        [f"coalesce({term}, 0D)" for term in algebra.difference(point, center)]
        for center in centers
    ]
    coefs = algebra.parameter_names("_pull", centers.shape)
    scores = [f"_score_{j}" for j in components]
    probs = probability_column_names(mixture.k)
    log_scores = [
        f"{select_by_mask(log_peaks[j])} - 0.5D * {algebra.dot(residuals[j], coefs[j])}"
        for j in components
    ]
    estimates = [
        algebra.dot(
            probs,
            [
                f"({centers[j, i]} + {algebra.dot(covariances[j, i], coefs[j])})"
                for j in components
            ],
        )
        for i in range(len(features))
    ]
    steps = [
        {
            "_gaps": algebra.total(
                f"IF({value} IS NULL, {2**i}, 0)" for i, value in enumerate(point)
            )
        },
        {
            coef: algebra.dot(list(map(select_by_mask, precisions[j, i])), residuals[j])
            for (j, i), coef in np.ndenumerate(coefs)
        },
        {
            score: f"exp({log_score}) + {algebra.literal(density_floor)}"
            for score, log_score in zip(scores, log_scores)
        },
        {
            prob: f"{score} / {algebra.total(scores)}"
            for prob, score in zip(probs, scores)
        },
        {
            "n_missing": "bit_count(_gaps)",
            "prediction": algebra.index_of(algebra.greatest(scores), scores),
        },
        {
            f"filled {name}": f"coalesce({value}, {estimate})"
            for name, value, estimate in zip(features, point, estimates)
        },
    ]
    imputed_df = algebra.apply_steps_without_temp_columns(df, steps).drop(*features)
    return imputed_df.withColumnsRenamed({f"filled {name}": name for name in features})


def _compute_marginals(mixture: Mixture) -> tuple[np.ndarray, np.ndarray]:
    """Return each component's log peak density and zero-padded precision. The last axis is the missing-feature mask."""
    k, n_features = mixture.centers.shape
    log_peaks = np.empty((k, 2**n_features))
    precisions = np.zeros((k, n_features, n_features, 2**n_features))
    for missing_mask in range(2**n_features):
        row_idx, col_idx = np.ix_(
            *[np.flatnonzero(~missing_mask >> np.arange(n_features) & 1)] * 2
        )
        observed_cov = mixture.covariances[:, row_idx, col_idx]
        log_peaks[:, missing_mask] = (
            np.log(mixture.weights) - np.linalg.slogdet(2 * np.pi * observed_cov)[1] / 2
        )
        precisions[:, row_idx, col_idx, missing_mask] = np.linalg.inv(observed_cov)
    return log_peaks, precisions
