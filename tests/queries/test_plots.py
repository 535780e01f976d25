import numpy as np
import pandas as pd
import pytest

from sensorflock.queries import plots
from tests import brute_force as brute
from tests.tables import (
    ROAD_FEATURES,
    ROOM_FEATURES,
    SCALED_ROOM_FEATURES,
    assert_same_rows,
)


@pytest.fixture
def on_plane(tables):
    axes, _ = brute.compute_principal_axes(tables.train[SCALED_ROOM_FEATURES])
    points = tables.held_out[SCALED_ROOM_FEATURES]
    prediction = brute.assign_clusters(points, [[-0.5] * 5, [1.5] * 5])
    return tables.held_out.assign(
        x=points @ axes[0], y=points @ axes[1], prediction=prediction
    )


def test_pca_axes_match_svd(run, tables):
    axes, variances = brute.compute_principal_axes(tables.train[SCALED_ROOM_FEATURES])
    expected = [
        (
            axis_idx + 1,
            feature,
            loading,
            variances[axis_idx],
            variances[axis_idx] / variances.sum(),
        )
        for axis_idx in (0, 1)
        for feature, loading in zip(ROOM_FEATURES, axes[axis_idx])
    ]
    columns = ["axis", "feature", "loading", "axis_variance", "variance_share"]
    assert_same_rows(run(plots.pca_fit), pd.DataFrame(expected, columns=columns))


def test_projection_uses_training_scaler(run, tables):
    axes, _ = brute.compute_principal_axes(tables.train[SCALED_ROOM_FEATURES])
    points = (
        (tables.held_out[ROOM_FEATURES] - tables.train[ROOM_FEATURES].mean())
        / tables.train[ROOM_FEATURES].std()
    ).to_numpy()
    residual = np.linalg.norm(points - points @ axes.T @ axes, axis=1)
    x, y = axes @ points.T
    expected = tables.held_out[["dataset", "reading_id"]].assign(
        x=x, y=y, residual=residual
    )
    assert_same_rows(run(plots.pca_project), expected)


def test_plot_sample_deduplicates_readings(run, on_plane):
    sample = (
        on_plane.drop_duplicates(["dataset", "reading_id"])
        .sort_values("reading_id")
        .groupby("dataset")
        .head(1000)
    )
    expected = sample[["dataset", "reading_id", "x", "y", "prediction"]].assign(
        class_name=sample.prediction.map({0: "Not Occupied", 1: "Occupied"}),
        color=sample.prediction.map({0: "red", 1: "green"}),
    )
    assert_same_rows(run(plots.occupancy_plot_sample), expected)


def test_density_grid_counts_every_test_row(run, on_plane):
    cells = on_plane.assign(
        cell_x=np.floor(on_plane.x * 4).astype(int),
        cell_y=np.floor(on_plane.y * 4).astype(int),
    )
    group_keys = [cells[name] for name in ("dataset", "cell_x", "cell_y", "prediction")]
    expected = (
        (cells.occupancy == 1)
        .groupby(group_keys)
        .agg(n_rows="size", n_occupied="sum")
        .reset_index()
    )
    assert_same_rows(run(plots.pca_density_grid), expected)


def test_stratified_sample_is_uniform_within_each_cluster(run, tables):
    result = run(plots.traffic_plot_sample)
    columns = ["report_id", *ROAD_FEATURES]
    clusters = brute.assign_clusters(
        tables.roads[ROAD_FEATURES], [(70, 68, 4), (200, 25, 19)]
    )
    for cluster_id, class_name in enumerate(["No Traffic", "Traffic"]):
        sample = result[result.prediction == cluster_id]
        members = tables.roads[clusters == cluster_id][columns]
        assert sorted(sample.draw_no) == list(range(1, 51))
        assert set(zip(sample.cluster_rows, sample.class_name)) == {
            (len(members), class_name)
        }
        assert (
            members.value_counts()
            .sub(sample[columns].value_counts(), fill_value=0)
            .min()
            >= 0
        )
        assert (
            (sample[columns].mean() - members.mean()).abs()
            < 5 * members.std() / np.sqrt(50)
        ).all()
