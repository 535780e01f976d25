import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from sensorflock.queries import evaluation, scoring
from sensorflock.queries.house_models import ROAD_MIXTURE
from tests import brute_force as brute
from tests.tables import (
    ROAD_FEATURES,
    ROOM_FEATURES,
    SCALED_ROOM_FEATURES,
    assert_same_rows,
)


def test_reloaded_model_predictions_match_reference(run, tables):
    train = tables.train
    test = tables.held_out.sort_values(["dataset", "reading_id"])
    points = (test[ROOM_FEATURES] - train[ROOM_FEATURES].mean()) / train[
        ROOM_FEATURES
    ].std()
    kmeans_predictions = brute.assign_clusters(
        points, brute.find_best_centers(train[SCALED_ROOM_FEATURES])
    )
    gmm_predictions = brute.compute_weighted_log_probs(
        points, *brute.fit_best_mixture(train[SCALED_ROOM_FEATURES])
    ).argmax(axis=1)
    result = run(scoring.saved_model_scoring).sort_values(["dataset", "reading_id"])
    for algorithm, expected in {
        "kmeans": kmeans_predictions,
        "bisecting": kmeans_predictions,
        "gmm": gmm_predictions,
    }.items():
        scored = result[result.algorithm == algorithm]
        assert scored.reading_id.tolist() == test.reading_id.tolist()
        assert (scored.prediction == expected).mean() > 0.99


def test_cluster_quantiles_are_observed_values_within_rank_tolerance(run, tables):
    clusters = brute.assign_clusters(
        tables.rooms[SCALED_ROOM_FEATURES], [[-0.5] * 5, [1.5] * 5]
    )
    result = run(evaluation.cluster_feature_quantiles)
    assert len(result) == 10
    for row in result.itertuples():
        values = np.sort(tables.rooms[row.feature][clusters == row.cluster_id])
        assert (row.n_rows, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, value in {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}.items():
            assert (
                value
                in values[
                    int((quantile - 0.005) * len(values))
                    - 1 : int((quantile + 0.005) * len(values))
                    + 1
                ]
            )


def test_lowest_log_density_percentile_is_flagged(run, tables):
    result = run(evaluation.gmm_unlikely_readings)
    columns = ["report_id", "segment_id", *ROAD_FEATURES]
    assert_same_rows(result[columns], tables.roads[columns])
    mixture = ROAD_MIXTURE.weights, ROAD_MIXTURE.centers, ROAD_MIXTURE.covariances
    assert_allclose(
        result.log_density, brute.log_density(result[ROAD_FEATURES], *mixture)
    )
    threshold = result.log_density[result.flagged].max()
    assert (result.flagged == (result.log_density <= threshold)).all()
    assert result.flagged.sum() >= 0.009 * len(result) - 1
    assert (result.log_density < threshold).sum() <= 0.011 * len(result) + 1


def test_missing_features_are_imputed_with_conditional_means(run, tables):
    readings = tables.arrow("traffic_readings").to_pandas()
    mixture = ROAD_MIXTURE
    expected = []
    for values in readings[ROAD_FEATURES].to_numpy():
        is_observed = ~np.isnan(values)
        marginal_covs = mixture.covariances[:, is_observed][:, :, is_observed]
        log_probs = brute.compute_weighted_log_probs(
            [values[is_observed]],
            mixture.weights,
            mixture.centers[:, is_observed],
            marginal_covs,
        )
        scores = np.exp(log_probs[0]) + 2.0**-52
        conditional_means = [
            center
            + covariance[:, is_observed]
            @ np.linalg.solve(marginal_cov, (values - center)[is_observed])
            for center, covariance, marginal_cov in zip(
                mixture.centers, mixture.covariances, marginal_covs
            )
        ]
        imputed = np.where(
            is_observed, values, scores @ conditional_means / scores.sum()
        )
        expected.append(
            ((~is_observed).sum(), *imputed, scores[1] / scores.sum(), scores.argmax())
        )
    expected_df = pd.DataFrame(
        expected, columns=["n_missing", *ROAD_FEATURES, "probability_1", "prediction"]
    )
    assert_same_rows(
        run(scoring.gmm_fill_missing),
        readings[["report_id", "segment_id"]].join(expected_df),
    )
