import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from sensorflock.queries import fitting
from tests import brute_force as brute
from tests.tables import (
    ROAD_FEATURES,
    SCALED_ROAD_FEATURES,
    ROOM_FEATURES,
    SCALED_ROOM_FEATURES,
    assert_same_rows,
    z_scores,
)


def assert_exact_totals(clusters, centers, points):
    assignments = brute.assign_clusters(points, centers)
    costs = brute.compute_squared_distances(points, centers).min(axis=1)
    assert (
        clusters.n_rows.tolist()
        == np.bincount(assignments, minlength=len(centers)).tolist()
    )
    assert_allclose(
        clusters.cluster_cost, np.bincount(assignments, costs, len(centers))
    )


def extract_mixture(result, features):
    components = [rows for _, rows in result.groupby("component")]
    covariances = [
        rows.pivot(index="feature_i", columns="feature_j").covariance
        for rows in components
    ]
    return (
        np.array([rows.weight.iloc[0] for rows in components]),
        np.array(
            [rows.groupby("feature_i").mean_i.first()[features] for rows in components]
        ),
        np.array([covariance.loc[features, features] for covariance in covariances]),
    )


def test_room_centers_are_optimal_in_scaled_and_raw_units(run, tables):
    result = run(fitting.kmeans_fit)
    train = tables.train
    pivoted = result.pivot(index="cluster_id", columns="feature")
    centers = pivoted.center_z[ROOM_FEATURES].to_numpy()
    assert_allclose(
        centers, brute.find_best_centers(train[SCALED_ROOM_FEATURES]), atol=0.02
    )
    assert_allclose(
        centers, brute.run_lloyd(train[SCALED_ROOM_FEATURES], centers, 1)[0], atol=1e-3
    )
    assert_allclose(
        pivoted.center_raw[ROOM_FEATURES],
        train[ROOM_FEATURES].mean().to_numpy()
        + centers * train[ROOM_FEATURES].std().to_numpy(),
    )
    assert_exact_totals(
        result.groupby("cluster_id").first(), centers, train[SCALED_ROOM_FEATURES]
    )
    assert set(result.train_rows) == {len(train)}


def test_summary_reports_cluster_sizes_and_centers_per_algorithm(run, tables):
    result = run(fitting.model_summary).sort_values("cluster_id")
    train = tables.train
    centers = brute.find_best_centers(train[SCALED_ROOM_FEATURES])
    mixture = brute.fit_best_mixture(train[SCALED_ROOM_FEATURES])
    kmeans_reference = centers, brute.assign_clusters(
        train[SCALED_ROOM_FEATURES], centers
    )
    gmm_reference = mixture[1], brute.compute_weighted_log_probs(
        train[SCALED_ROOM_FEATURES], *mixture
    ).argmax(axis=1)
    for algorithm, (expected_centers, assignments) in {
        "kmeans": kmeans_reference,
        "bisecting": kmeans_reference,
        "gmm": gmm_reference,
    }.items():
        summary = result[result.algorithm == algorithm]
        assert (summary.k.tolist(), summary.n_rows.sum()) == ([2, 2], len(train))
        assert_allclose(
            summary.n_rows, np.bincount(assignments), atol=0.01 * len(train)
        )
        assert_allclose(
            (summary[ROOM_FEATURES] - train[ROOM_FEATURES].mean())
            / train[ROOM_FEATURES].std(),
            expected_centers,
            atol=0.03,
        )


def test_kmeans_with_fixed_initialization_matches_reference(run, tables):
    result = run(fitting.kmeans_from_start, rows_if_empty=3).sort_values("cluster_id")
    centers, iterations = brute.run_lloyd(
        tables.roads[SCALED_ROAD_FEATURES],
        [(-0.5, 0.5, -0.5), (0, -0.5, 0.5), (2, -2, 2)],
    )
    assert_allclose(result[SCALED_ROAD_FEATURES], centers)
    assert set(result["rounds"]) == {iterations}
    assert_exact_totals(result, centers, tables.roads[SCALED_ROAD_FEATURES])


def test_sampled_fit_is_evaluated_on_all_rows(run, tables):
    result = run(fitting.kmeans_sampled_fit).sort_values("cluster_id")
    points = tables.roads[SCALED_ROAD_FEATURES]
    assert_exact_totals(result, result[SCALED_ROAD_FEATURES], points)
    assert result.cluster_cost.sum() < 1.02 * brute.compute_best_cost(points)
    assert result.sample_rows[0] == pytest.approx(max(1000, len(points) / 10), rel=0.1)
    assert result.total_rows[0] == len(points)


def test_bootstrap_clusters_raw_history(run, tables):
    result = run(fitting.kmeans_bootstrap).sort_values("cluster_id")
    assert_allclose(
        result[ROOM_FEATURES],
        brute.run_lloyd(tables.history, result[ROOM_FEATURES], 1)[0],
        atol=0.01,
    )
    assert brute.cost(
        tables.history, result[ROOM_FEATURES]
    ) < 1.001 * brute.compute_best_cost(tables.history)
    assert (
        result[["weight", "history_rows"]].values.tolist()
        == [[1, len(tables.history)]] * 2
    )


def test_per_room_kmeans_matches_independent_fits(run, tables):
    expected = []
    for room, readings in tables.rooms.groupby("room_id"):
        points = readings[ROOM_FEATURES].apply(z_scores)
        centers, _ = brute.run_lloyd(points, [[-0.5] * 5, [1.5] * 5])
        for j, center in enumerate(centers):
            labels = readings.occupancy[brute.assign_clusters(points, centers) == j]
            raw_center = readings[ROOM_FEATURES].mean() + center * readings[
                ROOM_FEATURES
            ].std().fillna(0)
            expected.append(
                (int(room), j, len(labels), (labels.dropna() != j).sum(), *raw_center)
            )
    result = run(fitting.kmeans_per_room)
    assert_same_rows(
        result,
        pd.DataFrame(
            expected,
            columns=["room_id", "cluster_id", "n_rows", "mismatches", *ROOM_FEATURES],
        ),
    )


def test_bisecting_tree_node_stats_match_assigned_rows(run, tables):
    nodes = run(fitting.bisecting_tree_fit).set_index("node_id").sort_index()
    assert nodes.is_leaf.to_dict() == {node: node >= 8 for node in range(1, 16)}
    points_by_node = {1: tables.roads[SCALED_ROAD_FEATURES].to_numpy()}
    for node, center in nodes[SCALED_ROAD_FEATURES].iterrows():
        points = points_by_node[node]
        assert nodes.n_rows[node] == len(points) > 0
        assert np.linalg.norm(points.mean(axis=0) - center) < 0.02
        if node < 8:
            child_centers = nodes.loc[
                [2 * node, 2 * node + 1], SCALED_ROAD_FEATURES
            ].to_numpy()
            assert tuple(child_centers[0]) < tuple(child_centers[1])
            points_by_node |= {
                2 * node
                + branch: points[brute.assign_clusters(points, child_centers) == branch]
                for branch in (0, 1)
            }


def test_road_gmm_maximizes_likelihood_and_matches_sample_moments(run, tables):
    result = run(fitting.gmm_fit)
    points = tables.roads[SCALED_ROAD_FEATURES]
    weights, means, covariances = mixture = extract_mixture(result, ROAD_FEATURES)
    assert len(result) == 18
    assert_allclose(result.log_likelihood, brute.log_density(points, *mixture).mean())
    assert (
        result.log_likelihood[0]
        > brute.log_density(points, *brute.fit_best_mixture(points)).mean() - 0.01
    )
    assert_allclose(weights @ means, 0, atol=1e-9)
    total_covariance = sum(
        w * (c + np.outer(m, m)) for w, m, c in zip(weights, means, covariances)
    )
    assert_allclose(total_covariance, np.cov(points.T, bias=True), atol=1e-5)


def test_room_gmm_with_fixed_initialization_matches_reference(run, tables):
    result = run(fitting.gmm_from_start)
    points = tables.train[SCALED_ROOM_FEATURES]
    expected_mixture = brute.run_em(points, [[-0.5] * 5, [1.5] * 5])
    for actual, expected in zip(
        extract_mixture(result, ROOM_FEATURES), expected_mixture
    ):
        assert_allclose(actual, expected, atol=1e-9)
    assert_allclose(
        result.log_likelihood, brute.log_density(points, *expected_mixture).mean()
    )


def test_per_segment_gmm_matches_independent_fits(run, tables):
    expected = []
    for segment, readings in tables.roads.groupby("segment_id"):
        weights, means, _ = brute.run_em(
            readings[ROAD_FEATURES].apply(z_scores), [[-0.5] * 3, [1.5] * 3], ridge=0.01
        )
        for j in (0, 1):
            raw_mean = readings[ROAD_FEATURES].mean() + means[j] * readings[
                ROAD_FEATURES
            ].std().fillna(0)
            expected.append((segment, j, len(readings), weights[j], *raw_mean))
    columns = ["segment_id", "component", "segment_rows", "weight", *ROAD_FEATURES]
    assert_same_rows(
        run(fitting.gmm_per_segment), pd.DataFrame(expected, columns=columns)
    )
