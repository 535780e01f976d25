"""One pass of a fit over a whole table, as a single aggregation.

Rows are scored in generated code and summed before the shuffle, so each task sends one row per cluster
whatever its input's size or skew. Several models share the pass, and only model-sized sums are collected.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.functions import algebra
from sensorflock.functions.algebra import MODEL_INDEX_COL, Terms
from sensorflock.models import Centers, ClusterTotals, Mixture, MixtureTotals
from sensorflock.models.mixture import probability_column_names

UNIT_WEIGHT = "1D"


def cluster_totals(
    rows: DataFrame,
    features: Sequence[str],
    models: Sequence[Centers],
    weight: str = UNIT_WEIGHT,
) -> list[ClusterTotals]:
    """The size, cost and coordinate sums of every cluster of one tree, or of several sets of centres."""
    point = algebra.coordinates(features)
    widest = max(models, key=lambda model: model.k)
    parameters = np.stack([model.padded(widest.k).parameters for model in models])
    paired, (names,) = algebra.cross_join_models(rows, parameters)
    totals = algebra.sums(
        [weight, *(f"{weight} * {term}" for term in ["squared_distance", *point])]
    )
    scored = algebra.apply_steps(paired, widest.steps(point, names))

    results = [ClusterTotals.of_nothing(model.centers) for model in models]
    for model_no, cluster, values in (
        scored.groupBy(MODEL_INDEX_COL, "prediction").agg(F.expr(totals)).collect()
    ):
        results[model_no].table[cluster] = values
    return results


def mixture_totals(
    rows: DataFrame,
    features: Sequence[str],
    mixtures: Sequence[Mixture],
    weight: str = UNIT_WEIGHT,
) -> list[MixtureTotals]:
    """The log-likelihood and posterior-weighted moments of each mixture, over at least one row."""
    point = algebra.coordinates(features)
    k = max(mixture.k for mixture in mixtures)
    parameters = zip(*[mixture.padded(k).packed_parameters() for mixture in mixtures])
    paired, (peaks, centers, triangles) = algebra.cross_join_models(
        rows, *map(np.stack, parameters)
    )
    totals = [f"sum({weight} * log_density)"] + [
        _moment_sums(algebra.difference(point, center), f"{weight} * {probability}")
        for center, probability in zip(centers, probability_column_names(k))
    ]
    scored = algebra.apply_steps(
        paired, Mixture.steps(point, peaks, centers, triangles)
    )

    # Without a grouping key the sums live in variables rather than in a hash table, which is much faster.
    keys = [MODEL_INDEX_COL] if len(mixtures) > 1 else []
    collected = [
        row[len(keys) :]
        for row in sorted(scored.groupBy(*keys).agg(*map(F.expr, totals)).collect())
    ]
    return [
        MixtureTotals(
            np.array(
                [
                    _to_symmetric_matrix(sums, len(point))
                    for sums in moments[: mixture.k]
                ]
            ),
            log_likelihood,
        )
        for mixture, (log_likelihood, *moments) in zip(mixtures, collected, strict=True)
    ]


def moments_about(
    rows: DataFrame,
    features: Sequence[str],
    origin: np.ndarray,
    weight: str = UNIT_WEIGHT,
) -> np.ndarray:
    """The sum of ``v vᵀ`` for ``v = (1, x - origin)``, over at least one row."""
    offset = algebra.difference(algebra.coordinates(features), algebra.literals(origin))
    ((sums,),) = rows.agg(F.expr(_moment_sums(offset, weight))).collect()
    return _to_symmetric_matrix(sums, len(features))


def _moment_sums(offset: Terms, weight: str) -> str:
    lifted = ["1D", *offset]
    return algebra.sums(
        f"{weight} * {lifted[i]} * {lifted[j]}"
        for i, j in zip(*np.triu_indices(len(lifted)))
    )


def _to_symmetric_matrix(upper_triangle: Sequence[float], width: int) -> np.ndarray:
    matrix = np.empty((width + 1, width + 1))
    i, j = np.triu_indices(width + 1)
    matrix[i, j] = matrix[j, i] = upper_triangle
    return matrix
