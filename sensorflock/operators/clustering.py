"""Select and fit a clustering algorithm by name."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from sensorflock.frames import run_concurrently
from sensorflock.operators.bisecting import fit_bisecting
from sensorflock.operators.kmeans import MAX_ITERATIONS, StoppingCriteria, fit_kmeans
from sensorflock.operators.mixtures import fit_mixtures
from sensorflock.operators.mllib import fit_with_mllib
from sensorflock.operators.points import ColumnPoints

DEFAULT_SEEDS = {"kmeans": 1, "bisecting": 1, "gmm": 2}
ALGORITHMS = tuple(DEFAULT_SEEDS)
SOLVERS = ("aggregate", "mllib")


class ClusterModel(Protocol):
    """Common interface for fitted clustering models."""

    k: int
    centers: np.ndarray

    def transform(self, rows: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add a ``prediction`` column and any model-specific columns."""


@dataclass(frozen=True)
class Clustering:
    """Settings for fitting ``kmeans``, ``bisecting`` or ``gmm`` with DataFrame aggregates or ``pyspark.ml``."""

    algorithm: str = "kmeans"
    k: int = 2
    seed: int | None = None
    max_iterations: int = MAX_ITERATIONS
    solver: str = "aggregate"

    def __post_init__(self):
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"algorithm must be one of {ALGORITHMS}, not {self.algorithm!r}"
            )
        if self.solver not in SOLVERS:
            raise ValueError(f"solver must be one of {SOLVERS}, not {self.solver!r}")
        if self.k < 1 or self.max_iterations < 1:
            raise ValueError("k and max_iterations must be at least 1")

    @property
    def accepts_merged_points(self) -> bool:
        """Whether the solver accepts duplicate readings merged into one weighted point."""
        return self.solver != "mllib"

    def fit(self, points: ColumnPoints) -> ClusterModel:
        seed = DEFAULT_SEEDS[self.algorithm] if self.seed is None else self.seed
        # MLlib estimators fail on a single row. Any solver gives the same fit there, so use the aggregate solver.
        if self.solver == "mllib" and points.n_rows > 1:
            if points.merged:
                raise ValueError("the mllib solver needs one point per reading")
            return fit_with_mllib(
                points.rows,
                points.features,
                self.algorithm,
                self.k,
                seed,
                self.max_iterations,
            )
        if self.algorithm == "gmm":
            return fit_mixtures(points, [self.k], seed, self.max_iterations)[0].model
        if self.algorithm == "bisecting":
            return fit_bisecting(
                points, self.k, seed, StoppingCriteria(self.max_iterations)
            )
        return fit_kmeans(
            points, self.k, seed, StoppingCriteria(self.max_iterations)
        ).padded(self.k)


def fit_all_algorithms(points: ColumnPoints, k: int = 2) -> dict[str, ClusterModel]:
    """Fit all three algorithms concurrently on the same cached points."""
    fit_tasks = [
        partial(Clustering(algorithm, k).fit, points) for algorithm in ALGORITHMS
    ]
    return dict(zip(ALGORITHMS, run_concurrently(points.spark, *fit_tasks)))
