"""Naive NumPy reference implementations used to verify the Spark jobs."""

import numpy as np
import pandas as pd

from tests.tables import ROAD_FEATURES, ROOM_FEATURES


def compute_squared_distances(points, centers) -> np.ndarray:
    points = np.asarray(points, dtype=float)
    return np.column_stack(
        [
            ((points - center) ** 2).sum(axis=1)
            for center in np.asarray(centers, dtype=float)
        ]
    )


def assign_clusters(points, centers) -> np.ndarray:
    return compute_squared_distances(points, centers).argmin(axis=1)


def cost(points, centers) -> float:
    return compute_squared_distances(points, centers).min(axis=1).sum()


def compute_cluster_means(points, labels) -> np.ndarray:
    points, labels = np.asarray(points, dtype=float), np.asarray(labels)
    return np.array([points[labels == j].mean(axis=0) for j in np.unique(labels)])


def run_lloyd(points, centers, max_iterations=20) -> tuple[np.ndarray, int]:
    points, centers = np.asarray(points, dtype=float), np.asarray(centers, dtype=float)
    for iteration in range(1, max_iterations + 1):
        labels = assign_clusters(points, centers)
        prev_centers = centers
        centers = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else c
                for j, c in enumerate(prev_centers)
            ]
        )
        if np.linalg.norm(centers - prev_centers, axis=1).max() <= 1e-4:
            return centers, iteration
    return centers, max_iterations


def find_best_centers(points, k=2) -> np.ndarray:
    """Return the lowest-cost centers from ten converged k-means runs, sorted lexicographically."""
    points, rng = np.asarray(points, dtype=float), np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    runs = [
        run_lloyd(points, rng.choice(unique_points, k, replace=False), 100)[0]
        for _ in range(10)
    ]
    return np.array(
        sorted(min(runs, key=lambda centers: cost(points, centers)).tolist())
    )


def compute_best_cost(points, k=2) -> float:
    return cost(points, find_best_centers(points, k))


def compute_weighted_log_probs(points, weights, means, covariances) -> np.ndarray:
    log_probs = []
    for weight, mean, covariance in zip(
        weights, means, np.asarray(covariances, dtype=float)
    ):
        centered = np.asarray(points, dtype=float) - mean
        squared_mahalanobis = (
            centered * np.linalg.solve(covariance, centered.T).T
        ).sum(axis=1)
        log_weight = np.log(weight) if weight else -np.inf
        log_probs.append(
            log_weight
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + squared_mahalanobis) / 2
        )
    return np.column_stack(log_probs)


def log_density(points, *mixture) -> np.ndarray:
    return np.logaddexp.reduce(compute_weighted_log_probs(points, *mixture), axis=1)


def compute_posteriors(points, *mixture) -> np.ndarray:
    return np.exp(
        compute_weighted_log_probs(points, *mixture)
        - log_density(points, *mixture)[:, None]
    )


def estimate_mixture(points, responsibilities, ridge=1e-6):
    points, responsibilities = np.asarray(points, dtype=float), np.asarray(
        responsibilities
    )
    means = np.array(
        [np.average(points, axis=0, weights=resp) for resp in responsibilities.T]
    )
    covariances = [
        (points - mean).T * resp @ (points - mean) / resp.sum()
        + ridge * np.eye(len(mean))
        for mean, resp in zip(means, responsibilities.T)
    ]
    return responsibilities.mean(axis=0), means, np.array(covariances)


def run_em(points, means, iterations=20, ridge=1e-6):
    """Run expectation-maximization, starting from equally weighted Gaussians with identity covariance."""
    mixture = (
        np.full(len(means), 1 / len(means)),
        np.asarray(means),
        [np.eye(len(means[0]))] * len(means),
    )
    for _ in range(iterations):
        mixture = estimate_mixture(points, compute_posteriors(points, *mixture), ridge)
    return mixture


def fit_best_mixture(points):
    return run_em(points, find_best_centers(points), iterations=100)


def compute_principal_axes(points) -> tuple[np.ndarray, np.ndarray]:
    """Return the first two principal axes and the explained variance of every axis, using SVD."""
    points = np.asarray(points, dtype=float)
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    return np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]]
    ), singular_values**2 / (len(points) - 1)


def update_streaming_kmeans(
    centers, weights, points, decay, split=True
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Apply one streaming k-means update and return the centers, the weights and whether a cluster was split."""
    centers = np.array(centers, float)
    weights = np.array(weights, float)
    points = np.asarray(points, float)
    labels = assign_clusters(points, centers)
    for j in range(len(centers)):
        members = points[labels == j]
        if len(members):
            centers[j] = (decay * weights[j] * centers[j] + members.sum(axis=0)) / (
                decay * weights[j] + len(members)
            )
        weights[j] = decay * weights[j] + len(members)
    should_split = split and weights.min() < 1e-8 * weights.max()
    if should_split:
        pair = [weights.argmax(), weights.argmin()]
        centers[pair] = centers[pair[0]] + np.outer(
            [1, -1], 1e-14 * np.maximum(np.abs(centers[pair[0]]), 1)
        )
        weights[pair] = weights[pair].mean()
    return centers, weights, bool(should_split)


def fit_message_stream(messages, centers, decay, weights=None):
    """Return all model versions and all valid messages, each scored before the model is updated with its batch."""
    weights = np.ones(len(centers)) if weights is None else weights
    split_seen = False
    versions = []
    scored = []
    for batch_start, batch in messages.groupby("batch_start"):
        batch = batch[batch.valid]
        sq_distances = compute_squared_distances(batch[ROOM_FEATURES], centers)
        scored.append(
            batch.assign(
                prediction=sq_distances.argmin(axis=1),
                squared_distance=sq_distances.min(axis=1),
            )
        )
        centers, weights, was_split = update_streaming_kmeans(
            centers, weights, batch[ROOM_FEATURES], decay
        )
        split_seen |= was_split
        for j, center in enumerate(centers):
            n_records = (scored[-1].prediction == j).sum()
            versions.append(
                (
                    batch_start,
                    j,
                    n_records,
                    weights[j],
                    *center,
                    weights.sum(),
                    split_seen,
                )
            )
    columns = [
        "batch_start",
        "cluster_id",
        "n_records",
        "weight",
        *ROOM_FEATURES,
        "total_weight",
        "split_seen",
    ]
    return pd.DataFrame(versions, columns=columns), pd.concat(scored)


def fit_segment_models(readings) -> pd.DataFrame:
    """Return each segment's final model after training on one batch per arrival day, in date order."""
    models = []
    for segment_id, rows in readings.groupby("segment_id"):
        centers, weights, counts = [(70, 68, 4), (200, 25, 19)], [1, 1], 0
        for _, day_df in rows.groupby(rows.received_at.dt.date):
            counts += np.bincount(
                assign_clusters(day_df[ROAD_FEATURES], centers), minlength=2
            )
            centers, weights, _ = update_streaming_kmeans(
                centers, weights, day_df[ROAD_FEATURES], 0.3, split=False
            )
        models += [(segment_id, j, counts[j], weights[j], *centers[j]) for j in (0, 1)]
    return pd.DataFrame(
        models,
        columns=["segment_id", "cluster_id", "n_records", "weight", *ROAD_FEATURES],
    )


def adjusted_rand_index(labels_a, labels_b) -> float:
    def count_pairs(labels):
        counts = np.unique(labels, axis=0, return_counts=True)[1].astype(float)
        return (counts * (counts - 1) / 2).sum()

    expected = (
        count_pairs(labels_a)
        * count_pairs(labels_b)
        / count_pairs(np.zeros(len(labels_a)))
    )
    return (count_pairs(np.column_stack([labels_a, labels_b])) - expected) / (
        (count_pairs(labels_a) + count_pairs(labels_b)) / 2 - expected
    )
