"""Cluster centre initialisation using k-means|| (Bahmani et al., 2012) over all rows.

A few distributed rounds sample candidate centres with probability proportional to the squared distance from earlier
candidates, so even small, distant clusters are found. Every row is then assigned to its nearest candidate. The
resulting Voronoi cells form a model-sized weighted summary of the table, from which initial centres are chosen.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sensorflock.models import Centers
from sensorflock.operators.blocks import PointBlock
from sensorflock.operators.points import Points

# The first round samples uniformly and later rounds by distance. Each samples several points per requested cluster.
_SAMPLING_ROUNDS = 3
_SAMPLES_PER_CLUSTER = 6
_MIN_SAMPLES = 32
# Soft assignments vary within a cell, so mixture models need finer cells.
_MIN_SAMPLES_WITH_COVARIANCE = 96

# The multipliers of the SplitMix64 hash.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def summarize(points: Points, k: int, seed: int) -> PointBlock:
    """Return the mean and size of each Voronoi cell. There are at least ``k`` cells, or one per distinct point."""
    cells = _sample_candidates(points, k, seed, _MIN_SAMPLES)
    totals = points.summed(
        lambda block: block.moments_by_cluster(cells, second=False)
    ).reshape(cells.k, -1)
    non_empty = totals[:, 0] > 0
    return PointBlock(
        cells.centers[non_empty] + totals[non_empty, 1:] / totals[non_empty, :1],
        totals[non_empty, 0],
    )


def summarize_with_covariance(points: Points, k: int, seed: int) -> PointBlock:
    """Summarise each cell as two sigma points per principal axis, preserving its size, mean and covariance."""
    cells = _sample_candidates(points, k, seed, _MIN_SAMPLES_WITH_COVARIANCE)
    n_dims = cells.centers.shape[1]
    totals = points.summed(lambda block: block.moments_by_cluster(cells)).reshape(
        cells.k, n_dims + 1, n_dims + 1
    )
    non_empty = totals[:, 0, 0] > 0
    moments = totals[non_empty] / totals[non_empty, :1, :1]
    variances, axes = np.linalg.eigh(
        moments[:, 1:, 1:] - moments[:, 1:, :1] * moments[:, :1, 1:]
    )
    offsets = np.sqrt(n_dims * np.maximum(variances, 0))[..., None] * axes.mT
    sigma_points = (
        cells.centers[non_empty, None]
        + moments[:, :1, 1:]
        + np.hstack([offsets, -offsets])
    )
    return PointBlock(
        sigma_points.reshape(-1, n_dims),
        np.repeat(totals[non_empty, 0, 0] / (2 * n_dims), 2 * n_dims),
    )


def init_kmeans_plus_plus(
    summary: PointBlock, k: int, rng: np.random.Generator
) -> Centers:
    """Sample up to ``k`` distinct centres, weighting points by squared distance to the nearest chosen centre."""
    centers = []
    min_sq_distances = np.full(len(summary.values), np.inf)
    weights = summary.weights
    while len(centers) < k and weights.any():
        centers.append(
            summary.values[rng.choice(len(weights), p=weights / weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((summary.values - centers[-1]) ** 2).sum(axis=1)
        )
        weights = summary.weights * min_sq_distances
    return Centers(centers)


def init_random_partition(
    summary: PointBlock, k: int, rng: np.random.Generator
) -> Centers:
    """Randomly split the summary into up to ``k`` groups of near-equal size and return their weighted means."""
    groups = np.array_split(
        rng.permutation(len(summary.values)), min(k, len(summary.values))
    )
    return Centers(
        [
            np.average(summary.values[group], axis=0, weights=summary.weights[group])
            for group in groups
        ]
    )


def _sample_candidates(points: Points, k: int, seed: int, min_samples: int) -> Centers:
    rng = np.random.default_rng(seed)
    n_samples = max(min_samples, _SAMPLES_PER_CLUSTER * k)
    candidates = Centers(
        np.unique(_weighted_sample(points, None, n_samples, rng), axis=0)
    )
    n_rounds = 1
    while n_rounds < _SAMPLING_ROUNDS or candidates.k < k:
        expanded = Centers(
            np.unique(
                [
                    *candidates.centers,
                    *_weighted_sample(points, candidates, n_samples, rng),
                ],
                axis=0,
            )
        )
        if expanded.k == candidates.k:
            break
        candidates, n_rounds = expanded, n_rounds + 1
    return candidates


def _weighted_sample(
    points: Points, candidates: Centers | None, n: int, rng: np.random.Generator
) -> list[list[float]]:
    """Take a weighted sample of up to ``n`` points without replacement.

    Each point gets an exponential random key with its weight as the rate, and the smallest keys are selected.
    If ``candidates`` is given, weights are multiplied by the squared distance to the nearest candidate.
    """
    salt = rng.integers(2**64, dtype=np.uint64)
    merged = points.merged

    def sample_partition(blocks: Iterator[PointBlock]) -> Iterator[pa.RecordBatch]:
        reservoir = []
        for block in blocks:
            weights = block.weights
            if candidates is not None:
                weights = weights * (
                    (block.values - candidates.centers[candidates.assign(block.values)])
                    ** 2
                ).sum(axis=1)
            indices = np.flatnonzero(weights)
            keys = (
                -np.log(_hash_to_uniform(block.values, salt, merged)[indices])
                / weights[indices]
            )
            reservoir = sorted(
                [
                    *reservoir,
                    *(
                        (keys[i], block.values[indices[i]].tolist())
                        for i in keys.argsort()[:n]
                    ),
                ]
            )
            del reservoir[n:]
        if reservoir:
            yield pa.record_batch(
                dict(zip(["wait", "point"], map(list, zip(*reservoir))))
            )

    sampled_rows = (
        points.map_blocks(sample_partition, "wait double, point array<double>")
        .orderBy("wait")
        .take(n)
    )
    return [row.point for row in sampled_rows]


def _hash_to_uniform(values: np.ndarray, salt: np.uint64, merged: bool) -> np.ndarray:
    """Hash each row to a deterministic number in (0, 1).

    Deduplicated (``merged``) points have no stable order, so their row position is excluded from the hash.
    """
    hashes = np.full(len(values), salt) + (
        0 if merged else np.arange(len(values), dtype=np.uint64)
    )
    for column in values.T:
        hashes ^= column.copy().view(np.uint64)
        for multiplier in _HASH_MULTIPLIERS:
            hashes = (hashes ^ (hashes >> 29)) * multiplier
    return ((hashes >> 12) + 0.5) / 2**52
