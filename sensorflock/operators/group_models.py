"""Fit one k-means model or Gaussian mixture per group, on features standardised within that group."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.functions.columns import array_literal
from sensorflock.models import Centers, ClusterTotals, Mixture, Scaler
from sensorflock.operators.blocks import PointBlock
from sensorflock.operators.group_batches import States
from sensorflock.operators.kmeans import (
    MAX_ITERATIONS,
    PRECISE_STOPPING,
    StoppingCriteria,
)
from sensorflock.operators.mixtures import RIDGE
from sensorflock.operators.per_group import MAX_TASK_ROWS, fit_groups
from sensorflock.operators.scaling import feature_moments


def fit_kmeans_per_group(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label_col: str,
    initial_model: Centers,
    *,
    stopping: StoppingCriteria = PRECISE_STOPPING,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Fit k-means for each non-null key, starting from the same initial centres given as z-scores.

    Expects rows with valid features. Returns one row per key and ``cluster_id`` with ``n_rows``, the number of
    ``mismatches`` between ``label_col`` and the cluster id, and the centre in sensor units (one column per feature).
    """
    df = df.where(F.col(key).isNotNull())
    initial_states = _fit_group_scalers(df, key, features).withColumns(
        {
            "centers": array_literal(initial_model.centers),
            "tallies": array_literal(np.zeros((initial_model.k, 2))),
            "iterations": F.lit(0),
            "settled": F.lit(False),
        }
    )
    routine = _KMeansRoutine(initial_model.k * (len(features) + 3), stopping)
    fitted_df = fit_groups(
        df, initial_states, key, [*features, label_col], routine, max_task_rows
    )
    cluster_counts = F.col("tallies")[F.col("cluster_id")]
    return fitted_df.select(
        "*", F.posexplode("centers").alias("cluster_id", "center")
    ).select(
        key,
        "cluster_id",
        cluster_counts[0].cast("bigint").alias("n_rows"),
        cluster_counts[1].cast("bigint").alias("mismatches"),
        *_center_in_sensor_units(features),
    )


def fit_mixture_per_group(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    initial_model: Mixture,
    *,
    iterations: int = MAX_ITERATIONS,
    ridge: float = RIDGE,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Run a fixed number of EM iterations for each non-null key, starting from the same initial mixture.

    Returns one row per key and ``component`` with the group's ``n_rows``, the component's ``weight``, and its
    mean in sensor units (one column per feature).
    """
    df = df.where(F.col(key).isNotNull())
    initial_states = _fit_group_scalers(df, key, features).withColumns(
        {"iterations": F.lit(0)}
        | {
            name: array_literal(values)
            for name, values in _mixture_to_state(initial_model).items()
        }
    )
    routine = _MixtureRoutine(
        initial_model.k * (len(features) + 1) ** 2, iterations, ridge
    )
    fitted_df = fit_groups(df, initial_states, key, features, routine, max_task_rows)
    return fitted_df.select(
        "*", F.posexplode("centers").alias("component", "center")
    ).select(
        key,
        "component",
        "n_rows",
        F.col("weights")[F.col("component")].alias("weight"),
        *_center_in_sensor_units(features),
    )


@dataclass(frozen=True)
class _KMeansRoutine:
    """Lloyd's algorithm on features followed by a label. An extra pass counts final cluster sizes and mismatches."""

    totals_size: int
    stopping: StoppingCriteria

    def totals(self, states: States, tiles: PointBlock) -> np.ndarray:
        scaled = _standardize_tiles(states, tiles)
        labels = tiles.values[..., -1]
        assignments = Centers(states["centers"]).assign(scaled.values)
        table = scaled.totals_of(assignments, states["centers"]).table
        mismatches = np.zeros(table.shape[:2])
        if states["settled"].any():
            errors = tiles.weights * (~np.isnan(labels) & (labels != assignments))
            mismatches = np.column_stack(
                [
                    (errors * (assignments == j)).sum(axis=1)
                    for j in range(table.shape[1])
                ]
            )
        return np.dstack([mismatches, table]).reshape(len(table), -1)

    def advance(self, states: States, totals: np.ndarray) -> States:
        model = Centers(states["centers"])
        iterations = states["iterations"] + 1
        stopped = states["settled"]
        table = totals.reshape(len(totals), model.k, -1)
        mismatches = table[..., 0]
        cluster_totals = ClusterTotals(table[..., 1:])
        updated = model.moved(cluster_totals)
        return {
            "centers": np.where(stopped[:, None, None], model.centers, updated.centers),
            "tallies": np.dstack([cluster_totals.sizes, mismatches]),
            "iterations": iterations,
            "settled": self.stopping.ends(iterations, model, updated),
            "done": stopped,
        }


@dataclass(frozen=True)
class _MixtureRoutine:
    """Expectation-maximisation for a fixed number of iterations."""

    totals_size: int
    iterations: int
    ridge: float

    def totals(self, states: States, tiles: PointBlock) -> np.ndarray:
        totals = _standardize_tiles(states, tiles).posterior_totals(
            states["peaks"], states["centers"], states["whiteners"]
        )
        return totals.moments.reshape(-1, self.totals_size)

    def advance(self, states: States, totals: np.ndarray) -> States:
        n_groups, k, n_features = states["centers"].shape
        mixture = Mixture(states["weights"], states["centers"], states["covariances"])
        updated = mixture.updated(
            totals.reshape(n_groups, k, n_features + 1, n_features + 1), self.ridge
        )
        iterations = states["iterations"] + 1
        return _mixture_to_state(updated) | {
            "iterations": iterations,
            "done": iterations >= self.iterations,
        }


def _mixture_to_state(mixture: Mixture) -> States:
    parameters = dict(zip(["peaks", "centers", "whiteners"], mixture.parameters()))
    return parameters | {"weights": mixture.weights, "covariances": mixture.covariances}


def _standardize_tiles(states: States, tiles: PointBlock) -> PointBlock:
    """Standardise each tile's features (its leading columns) with its group's mean and standard deviation."""
    scaler = Scaler(states["mean"][:, None], states["std"][:, None])
    return PointBlock(
        scaler.scale(tiles.values[..., : scaler.mean.shape[-1]]), tiles.weights
    )


def _fit_group_scalers(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    stat_cols = [
        F.array(*[f"{stat}_{name}" for name in features]).alias(stat)
        for stat in ("mean", "std")
    ]
    return feature_moments(df, features, [key]).select(key, "n_rows", *stat_cols)


def _center_in_sensor_units(features: Sequence[str]) -> list[Column]:
    return [
        F.expr(f"mean[{i}] + center[{i}] * std[{i}]").alias(name)
        for i, name in enumerate(features)
    ]
