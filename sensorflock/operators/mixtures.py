"""Fit Gaussian mixtures by expectation-maximisation (EM). Several models can share each pass over the data."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from sensorflock.models import Centers, Mixture
from sensorflock.operators.blocks import PointBlock
from sensorflock.operators.kmeans import (
    MAX_ITERATIONS,
    StoppingCriteria,
    select_initial_centers,
)
from sensorflock.operators.points import ColumnPoints
from sensorflock.operators.seeding import (
    init_kmeans_plus_plus,
    summarize_with_covariance,
)

# Added to every variance, so that constant or collinear features do not make the covariance singular.
RIDGE = 1e-6

# A seeded fit stops when an iteration improves the mean log-likelihood by less than this. Using the mean makes
# the tolerance independent of table size. At 1e-3, fits on traffic data can stop on a plateau before the optimum.
MIN_GAIN = 1e-4

# Iterations on the table's summary are very cheap, so they use a tighter tolerance.
_INIT_MIN_GAIN = 1e-5
_NUM_RANDOM_INITS = 3
_EXTRAPOLATION_FACTOR = 4


class FittedMixture(NamedTuple):
    """A mixture and the exact mean log-likelihood of the data under it."""

    model: Mixture
    log_likelihood: float


def refine_mixtures(
    points: ColumnPoints | PointBlock,
    initial_models: Sequence[Mixture],
    max_iterations: int = MAX_ITERATIONS,
    min_gain: float | None = MIN_GAIN,
    ridge: float = RIDGE,
) -> list[FittedMixture]:
    """Run EM from each initial model, preserving its component ids. ``min_gain=None`` disables early stopping."""
    fits = [FittedMixture(initial_model, -np.inf) for initial_model in initial_models]
    active = dict(enumerate(initial_models))
    for iteration in range(max_iterations + 1):
        if not active:
            break
        evaluated = zip(active.items(), points.mixture_totals(list(active.values())))
        active = {}
        for (i, mixture), totals in evaluated:
            gain = totals.mean_log_likelihood - fits[i].log_likelihood
            fits[i] = FittedMixture(mixture, totals.mean_log_likelihood)
            if iteration < max_iterations and (min_gain is None or gain >= min_gain):
                active[i] = mixture.updated(totals.moments, ridge)
    return fits


def fit_mixtures(
    points: ColumnPoints,
    k_values: Sequence[int],
    seed: int,
    max_iterations: int = MAX_ITERATIONS,
) -> list[FittedMixture]:
    """Fit a mixture for each component count in ``k_values``, with components sorted lexicographically by mean.

    Each pass evaluates a few candidates on all rows and continues from the best. The first pass compares initial
    models. Later passes compare the standard EM update with an overrelaxed one, which speeds up slow convergence
    (Salakhutdinov and Roweis, 2003). A fit always ends on a standard update.
    """
    summary = summarize_with_covariance(points, max(k_values), seed)
    candidates = {
        k: _generate_candidates(summary, k, seed, max_iterations) for k in k_values
    }
    fits = {}
    previous_log_likelihood = dict.fromkeys(k_values, -np.inf)
    for _ in range(max_iterations + 1):
        to_evaluate = [
            mixture for mixtures in candidates.values() for mixture in mixtures
        ]
        totals = dict(zip(to_evaluate, points.mixture_totals(to_evaluate)))
        for k, (baseline, *alternatives) in list(candidates.items()):
            fits[k] = FittedMixture(
                baseline.ordered(), totals[baseline].mean_log_likelihood
            )
            # A component that has collapsed onto duplicate readings has a spuriously high likelihood, so a
            # mixture with fewer degenerate directions is always preferred.
            best = min(
                [baseline, *alternatives],
                key=lambda model: (
                    _count_degenerate_directions(model),
                    -totals[model].log_likelihood,
                ),
            )
            updated = best.updated(totals[best].moments, RIDGE)
            candidates[k] = [updated, *_extrapolate_mixture(best, updated)]
            if fits[k].log_likelihood - previous_log_likelihood[k] < MIN_GAIN:
                del candidates[k]
            previous_log_likelihood[k] = totals[best].mean_log_likelihood
        if not candidates:
            break
    return [fits[k] for k in k_values]


def _extrapolate_mixture(previous: Mixture, updated: Mixture) -> list[Mixture]:
    """Scale the step from ``previous`` to ``updated`` by ``_EXTRAPOLATION_FACTOR``; return ``[]`` if invalid."""

    def extrapolate(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return start + _EXTRAPOLATION_FACTOR * (end - start)

    factors = extrapolate(
        np.linalg.cholesky(previous.covariances),
        np.linalg.cholesky(updated.covariances),
    )
    candidate = Mixture(
        extrapolate(previous.weights, updated.weights),
        extrapolate(previous.centers, updated.centers),
        factors @ factors.mT,
    )
    return (
        [candidate]
        if (candidate.weights > 0).all() and not _count_degenerate_directions(candidate)
        else []
    )


def _generate_candidates(
    summary: PointBlock, k: int, seed: int, max_iterations: int
) -> list[Mixture]:
    """Fit mixtures to the summary from several initialisations and deduplicate them by rounded log-likelihood.

    One misassigned extreme outlier can trap EM in a local optimum, so initialisations vary in both mean and covariance.
    """
    rng = np.random.default_rng(seed)
    (kmeans_model,) = select_initial_centers(
        summary, [(summary, k, seed)], StoppingCriteria(max_iterations)
    )
    center_sets = [
        kmeans_model,
        *(init_kmeans_plus_plus(summary, k, rng) for _ in range(_NUM_RANDOM_INITS)),
    ]
    initial_models = [
        _init_from_clusters(summary, kmeans_model, k),
        *(_init_with_global_covariance(summary, centers, k) for centers in center_sets),
    ]
    fits = sorted(
        refine_mixtures(summary, initial_models, max_iterations, _INIT_MIN_GAIN),
        key=lambda fit: fit.log_likelihood,
    )
    return list({round(fit.log_likelihood, 2): fit.model for fit in fits}.values())


def _init_from_clusters(summary: PointBlock, kmeans_model: Centers, k: int) -> Mixture:
    """Fit one Gaussian to each cluster's points, repeating the last cluster if there are fewer than ``k``."""
    assignments = kmeans_model.assign(summary.values)
    cluster_ids = np.minimum(np.arange(k), kmeans_model.k - 1)
    moments = np.array(
        [
            summary.where(assignments == j).moments_about(kmeans_model.centers[j])
            for j in cluster_ids
        ]
    )
    return Mixture.around(kmeans_model.centers[cluster_ids]).updated(moments, RIDGE)


def _init_with_global_covariance(
    summary: PointBlock, initial_centers: Centers, k: int
) -> Mixture:
    """Create equally weighted Gaussians at the given centres, each with the whole table's per-feature variances."""
    unit_mixture = Mixture.around(initial_centers.padded(k).centers)
    mean = np.average(summary.values, axis=0, weights=summary.weights)
    variances = np.average(
        (summary.values - mean) ** 2, axis=0, weights=summary.weights
    )
    return Mixture(
        unit_mixture.weights,
        unit_mixture.centers,
        unit_mixture.covariances * (variances + RIDGE),
    )


def _count_degenerate_directions(mixture: Mixture) -> int:
    return int((np.linalg.eigvalsh(mixture.covariances) < 2 * RIDGE).sum())
