"""Adapt the built-in ``pyspark.ml`` estimators to this library's scoring interface and cluster numbering."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

import numpy as np
from pyspark.ml import Model
from pyspark.ml.clustering import (
    BisectingKMeans,
    GaussianMixture,
    GaussianMixtureModel,
    KMeans,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.frames import cached
from sensorflock.functions.algebra import coordinates, quoted
from sensorflock.models.centers import lexicographic_order
from sensorflock.models.mixture import probability_column_names

_ESTIMATORS = {"kmeans": KMeans, "bisecting": BisectingKMeans, "gmm": GaussianMixture}

# BisectingKMeans perturbs the two child centres in proportion to their parent's norm, so it may never split
# zero-mean data. Shifting all points by a constant avoids this and preserves distances.
_BISECTING_SHIFT = 1.0

# The estimators cache each task's rows again as JVM objects, which take many times their size on disk.
ROWS_PER_TASK = 250_000

_VECTOR = "_vector"
_CLUSTER = "_cluster"
_POSTERIORS = "_posteriors"


class MllibModel:
    """A fitted ``pyspark.ml`` model whose clusters are renumbered in lexicographic order of centres."""

    def __init__(self, model: Model, shift: float):
        self._is_mixture = isinstance(model, GaussianMixtureModel)
        self._model = (
            model.setProbabilityCol(_POSTERIORS) if self._is_mixture else model
        )
        self._shift = shift
        centers = (
            [g.mean.toArray() for g in model.gaussians]
            if self._is_mixture
            else model.clusterCenters()
        )
        self._order = lexicographic_order(np.array(centers))
        self.centers = np.array(centers)[self._order] - shift
        self.k = len(centers)

    def transform(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add a ``prediction`` column and, for a mixture, one ``probability_j`` column per component."""
        output_cols = {
            "prediction": F.get(
                F.lit(np.argsort(self._order).tolist()), F.col(_CLUSTER)
            )
        }
        if self._is_mixture:
            posteriors = vector_to_array(F.col(_POSTERIORS))
            output_cols |= {
                name: posteriors[int(j)]
                for name, j in zip(probability_column_names(self.k), self._order)
            }
        scored_df = self._model.transform(
            rows.withColumn(_VECTOR, _vector(features, self._shift))
        )
        return scored_df.withColumns(output_cols).drop(_VECTOR, _CLUSTER, _POSTERIORS)


def fit_with_mllib(
    rows: DataFrame,
    features: Sequence[str],
    algorithm: str,
    k: int,
    seed: int,
    max_iterations: int,
) -> MllibModel:
    """Fit MLlib's ``kmeans``, ``bisecting`` or ``gmm`` estimator. Expects rows with valid features."""
    shift = _BISECTING_SHIFT if algorithm == "bisecting" else 0.0
    estimator = _ESTIMATORS[algorithm](
        k=k,
        seed=seed,
        maxIter=max_iterations,
        featuresCol=_VECTOR,
        predictionCol=_CLUSTER,
    )
    with _repartition_by_row_count(
        rows.select(*map(quoted, dict.fromkeys(features)))
    ) as points:
        return MllibModel(
            estimator.fit(points.select(_vector(features, shift).alias(_VECTOR))), shift
        )


def _repartition_by_row_count(points: DataFrame) -> AbstractContextManager[DataFrame]:
    """Repartition the points evenly based on their row count, skipping the shuffle if they fit in one task.

    An estimator evaluates its input several times, so the repartitioned points are cached until the context exits.
    """
    n_partitions = math.ceil(points.count() / ROWS_PER_TASK)
    if n_partitions <= 1:
        return nullcontext(points)
    repartitioned_df = points.repartition(
        max(n_partitions, points.rdd.getNumPartitions())
    )
    # Row order after a shuffle is nondeterministic, but the estimators' seeded sampling depends on it.
    return cached(repartitioned_df.sortWithinPartitions(*map(quoted, points.columns)))


def _vector(features: Sequence[str], shift: float) -> Column:
    return array_to_vector(
        F.array(*[F.expr(value) + shift for value in coordinates(features)])
    )
