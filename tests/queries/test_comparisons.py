import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from sensorflock.queries import comparisons
from tests import brute_force as brute
from tests.tables import (
    ROAD_FEATURES,
    SCALED_ROAD_FEATURES,
    ROOM_FEATURES,
    SCALED_ROOM_FEATURES,
    assert_same_rows,
)


def compute_mismatch_rates(readings, predictions):
    is_mismatch = readings.occupancy.notna() & (readings.occupancy != predictions)
    return (
        is_mismatch.groupby(readings.dataset)
        .agg(n_rows="size", mismatches="sum", mismatch_rate="mean")
        .reset_index()
    )


def test_algorithm_mismatch_rates_match_best_reference_fits(run, tables):
    train, test = tables.train, tables.held_out
    centers = brute.find_best_centers(train[SCALED_ROOM_FEATURES])
    mixture = brute.fit_best_mixture(train[SCALED_ROOM_FEATURES])
    result = run(comparisons.occupancy_algorithm_comparison).set_index("algorithm")
    assert set(result.index) == {"kmeans", "bisecting", "gmm"}
    for algorithm, row in result.iterrows():
        train_predictions, test_predictions = (
            (
                brute.compute_weighted_log_probs(points, *mixture).argmax(axis=1)
                if algorithm == "gmm"
                else brute.assign_clusters(points, centers)
            )
            for points in (train[SCALED_ROOM_FEATURES], test[SCALED_ROOM_FEATURES])
        )
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.train_share_1 == pytest.approx(train_predictions.mean(), abs=0.01)
        assert row.mismatch_rate == pytest.approx(
            compute_mismatch_rates(test, test_predictions).mismatches.sum() / len(test),
            abs=0.01,
        )


def test_both_solvers_converge_to_best_cost(run, tables):
    result = run(comparisons.kmeans_solver_comparison).set_index("solver")
    assert_allclose(
        result.model_cost[["aggregate", "mllib"]],
        brute.compute_best_cost(tables.train[SCALED_ROOM_FEATURES]),
        rtol=1e-3,
    )
    assert result.rand_index.min() > 0.98


def test_mismatch_rates_match_reference_for_each_scaling_strategy(run, tables):
    train, test = tables.train, tables.held_out
    points_by_scaling = {
        "raw": (train[ROOM_FEATURES], test[ROOM_FEATURES]),
        "train": (
            train[SCALED_ROOM_FEATURES],
            (test[ROOM_FEATURES] - train[ROOM_FEATURES].mean())
            / train[ROOM_FEATURES].std(),
        ),
        "own": (train[SCALED_ROOM_FEATURES], test[SCALED_ROOM_FEATURES]),
    }
    expected = []
    for scaling, (train_points, test_points) in points_by_scaling.items():
        centers, _ = brute.run_lloyd(
            train_points,
            [
                train_points.mean() + z_score * train_points.std()
                for z_score in (-0.5, 1.5)
            ],
        )
        expected.append(
            compute_mismatch_rates(
                test, brute.assign_clusters(test_points, centers)
            ).assign(scaling=scaling)
        )
    result = run(comparisons.scaling_choice_comparison)
    assert_same_rows(result, pd.concat(expected)[result.columns])


def test_pca_kmeans_mismatch_rates_match_reference(run, tables):
    axes, _ = brute.compute_principal_axes(tables.train[SCALED_ROOM_FEATURES])
    centers, _ = brute.run_lloyd(
        tables.train[SCALED_ROOM_FEATURES] @ axes.T, [(-1, 0), (3, 0)]
    )
    expected = compute_mismatch_rates(
        tables.held_out,
        brute.assign_clusters(tables.held_out[SCALED_ROOM_FEATURES] @ axes.T, centers),
    )
    assert_same_rows(run(comparisons.pca_kmeans), expected)


def test_algorithm_agreement_counts_every_cluster_combination(run, tables):
    raw = tables.roads[ROAD_FEATURES]
    scaled = tables.roads[SCALED_ROAD_FEATURES]
    combination_ids = (
        4 * brute.assign_clusters(raw, brute.find_best_centers(raw))
        + 2 * brute.assign_clusters(scaled, brute.find_best_centers(scaled))
        + brute.compute_weighted_log_probs(
            scaled, *brute.fit_best_mixture(scaled)
        ).argmax(axis=1)
    )
    result = run(comparisons.traffic_algorithm_agreement, rows_if_empty=8)
    result = result.sort_values(["kmeans_cluster", "bisecting_cluster", "gmm_cluster"])
    assert set(result.total_rows) == {result.n_rows.sum()} == {len(raw)}
    assert_allclose(
        result.n_rows, np.bincount(combination_ids, minlength=8), atol=0.005 * len(raw)
    )


def test_k_sweep_returns_converged_fits_with_exact_costs(run, tables):
    result = run(comparisons.kmeans_k_sweep)
    points = tables.roads[SCALED_ROAD_FEATURES]
    assert result.groupby("k").size().to_dict() == {k: k for k in range(2, 9)}
    for k, fit in result.sort_values("cluster_id").groupby("k"):
        centers = fit[SCALED_ROAD_FEATURES].values.tolist()
        assert centers == sorted(centers)
        assert (
            fit.n_rows.tolist()
            == np.bincount(brute.assign_clusters(points, centers), minlength=k).tolist()
        )
        assert_allclose(fit.model_cost, cost := brute.cost(points, centers))
        assert brute.cost(points, brute.run_lloyd(points, centers, 1)[0]) > 0.99 * cost
        assert cost < 1.2 * brute.compute_best_cost(points, k)


def test_component_sweep_selects_lowest_bic(run, tables):
    result = run(comparisons.gmm_component_sweep).set_index("k").sort_index()
    points = tables.roads[SCALED_ROAD_FEATURES]
    single_gaussian = brute.estimate_mixture(points, np.ones((len(points), 1)))
    two_component_log_likelihood = brute.log_density(
        points, *brute.fit_best_mixture(points)
    ).mean()
    assert result.n_parameters.to_dict() == {1: 9, 2: 19, 3: 29, 4: 39}
    assert result.log_likelihood[1] == pytest.approx(
        brute.log_density(points, *single_gaussian).mean()
    )
    assert result.log_likelihood[2] == pytest.approx(
        two_component_log_likelihood, abs=0.01
    )
    assert result.log_likelihood[[3, 4]].min() > two_component_log_likelihood
    assert_allclose(
        result.bic,
        result.n_parameters * math.log(len(points))
        - 2 * len(points) * result.log_likelihood,
    )
    assert result.index[result.chosen].tolist() == [result.bic.idxmin()]


def test_seed_stability_uses_lowest_cost_fit_as_baseline(run, tables):
    result = run(comparisons.kmeans_seed_stability)
    points = tables.roads[SCALED_ROAD_FEATURES]
    seed_metrics = result.groupby("seed").first()
    assert result.groupby("seed").size().to_dict() == dict.fromkeys(range(1, 6), 4)
    assert seed_metrics.index[seed_metrics.is_best].tolist() == [
        seed_metrics.model_cost.idxmin()
    ]
    assert seed_metrics.model_cost.min() < 1.05 * brute.compute_best_cost(points, 4)
    best_assignments = brute.assign_clusters(
        points, result[result.is_best][SCALED_ROAD_FEATURES]
    )
    for _, fit in result.groupby("seed"):
        assert_allclose(fit.model_cost, brute.cost(points, fit[SCALED_ROAD_FEATURES]))
        assert_allclose(
            fit.rand_index,
            brute.adjusted_rand_index(
                best_assignments,
                brute.assign_clusters(points, fit[SCALED_ROAD_FEATURES]),
            ),
        )
