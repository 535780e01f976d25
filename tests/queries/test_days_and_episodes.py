from datetime import datetime, timedelta
from itertools import groupby, product

import numpy as np
import pandas as pd

from sensorflock.frames import create_small_dataframe
from sensorflock.operators.episodes import find_congestion_episodes
from sensorflock.queries import jobs
from tests import brute_force as brute
from tests.tables import ROAD_FEATURES, ROOM_FEATURES, assert_same_rows, z_scores


def test_daily_refit_trains_on_previous_seven_days(run, tables):
    readings = tables.rooms.dropna(subset="measured_at")
    expected = []
    days = readings.measured_at.dt.date
    for day, day_readings in readings.groupby(days):
        train_window = readings[(days < day) & (days >= day - timedelta(7))][
            ROOM_FEATURES
        ]
        if len(train_window):
            std = train_window.std().where(train_window.nunique() > 1, np.inf)
            train_points = (train_window - train_window.mean()) / std
            test_points = (day_readings[ROOM_FEATURES] - train_window.mean()) / std
            centers, _ = brute.run_lloyd(train_points, [[-0.5] * 5, [1.5] * 5])
            for j in (0, 1):
                labels = day_readings.occupancy[
                    brute.assign_clusters(test_points, centers) == j
                ]
                mismatches = (labels.dropna() != j).sum()
                expected.append(
                    (
                        day,
                        j,
                        (brute.assign_clusters(train_points, centers) == j).sum(),
                        len(labels),
                        mismatches,
                    )
                )
    columns = ["scored_on", "cluster_id", "train_rows", "n_rows", "mismatches"]
    assert_same_rows(
        run(jobs.occupancy_daily_refit), pd.DataFrame(expected, columns=columns)
    )


def test_room_day_profiles_are_clustered_optimally(run, tables):
    readings = tables.rooms.dropna(subset=["room_id", "measured_at"]).astype(
        {"room_id": int}
    )
    readings[ROOM_FEATURES] = readings[ROOM_FEATURES].apply(z_scores)
    profiles, expected = [], []
    for (room, day), day_readings in readings.groupby(
        ["room_id", readings.measured_at.dt.date]
    ):
        bucket_means = (
            day_readings.groupby(day_readings.measured_at.dt.hour // 3)[ROOM_FEATURES]
            .mean()
            .reindex(range(8), fill_value=0)
        )
        profiles.append(bucket_means.to_numpy().ravel())
        expected.append(
            (
                room,
                day,
                len(day_readings),
                np.linalg.norm(bucket_means),
                (day_readings.occupancy.dropna() == 1).mean(),
            )
        )
    result = run(jobs.room_day_patterns).sort_values(["room_id", "measured_on"])
    columns = ["room_id", "measured_on", "n_rows", "profile_norm", "occupied_share"]
    assert_same_rows(
        result.drop(columns="prediction"), pd.DataFrame(expected, columns=columns)
    )
    means = brute.compute_cluster_means(profiles, result.prediction)
    assert means[0, 2::5].sum() < means[1, 2::5].sum()
    assert (brute.assign_clusters(profiles, means) == result.prediction).all()
    assert brute.cost(profiles, means) <= 1.001 * brute.compute_best_cost(profiles)


def test_episodes_match_sequential_scan_of_each_segment(run, tables):
    readings = tables.roads.dropna(subset="measured_at").astype({"avg_speed": int})
    expected = []
    readings["slow"] = brute.assign_clusters(
        readings[ROAD_FEATURES], [(70, 68, 4), (200, 25, 19)]
    )
    for segment, segment_readings in readings.groupby("segment_id"):
        is_congested = segment_readings.groupby("measured_at").slow.mean() > 0.5
        runs = [
            list(times) for _, times in groupby(is_congested.index, is_congested.get)
        ]
        for times, next_times in zip(runs, [*runs[1:], [None]]):
            if is_congested[times[0]]:
                speeds = segment_readings.avg_speed[
                    segment_readings.measured_at.isin(times)
                ]
                expected.append(
                    (
                        segment,
                        times[0],
                        times[-1],
                        next_times[0],
                        len(speeds),
                        speeds.mean(),
                        speeds.min(),
                    )
                )
    columns = [
        "segment_id",
        "started_at",
        "last_seen_at",
        "cleared_at",
        "n_rows",
        "mean_speed",
        "min_speed",
    ]
    assert_same_rows(
        run(jobs.traffic_congestion_episodes), pd.DataFrame(expected, columns=columns)
    )


def test_episodes_are_merged_across_days_for_all_state_sequences(spark):
    times = [
        datetime(2025, 1, day, hour)
        for day, hours in [(1, 3), (2, 1), (5, 4)]
        for hour in range(hours)
    ]
    rows, expected = [], []
    for segment, states in enumerate(product((0, 1), repeat=len(times))):
        rows += [(segment, time, state, 20) for time, state in zip(times, states)]
        for state, run in groupby(range(len(times)), states.__getitem__):
            indices = list(run)
            expected += [
                (
                    segment,
                    times[indices[0]],
                    times[indices[-1]],
                    [*times, None][indices[-1] + 1],
                )
            ] * state
    scored_df = create_small_dataframe(
        spark,
        rows,
        "segment_id long, measured_at timestamp_ntz, prediction int, avg_speed int",
    )
    assert (
        sorted(row[:4] for row in find_congestion_episodes(scored_df).collect())
        == expected
    )
