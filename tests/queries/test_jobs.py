import numpy as np
import pandas as pd
import pytest

from sensorflock.queries import jobs
from tests import brute_force as brute
from tests.tables import (
    ROAD_FEATURES,
    SCALED_ROAD_FEATURES,
    ROOM_FEATURES,
    SCALED_ROOM_FEATURES,
    assert_same_rows,
    number,
    with_parsed_fields,
    without_quotes,
    z_scores,
)


def join_input_features(result, inputs, join_keys, features):
    """Assert that the result has one row per input row, then join the input features onto it."""
    assert_same_rows(result[join_keys], inputs[join_keys])
    assert len(result.drop_duplicates()) == len(result[join_keys].drop_duplicates())
    return result.merge(
        inputs[list(dict.fromkeys(join_keys + features))].drop_duplicates(join_keys),
        on=join_keys,
    )


def join_room_features(result, tables):
    rooms = pd.concat([tables.train, tables.held_out])
    return join_input_features(
        result, rooms, ["dataset", "reading_id", "occupancy"], SCALED_ROOM_FEATURES
    )


def assert_best_two_way_split(train, scored, features):
    means = brute.compute_cluster_means(train[features], train.prediction)
    assert tuple(means[0]) < tuple(means[1])
    assert brute.cost(train[features], means) <= 1.001 * brute.compute_best_cost(
        train[features]
    )
    assert (
        brute.assign_clusters(scored[features], means) == scored.prediction
    ).mean() > 0.999


def assert_best_mixture(train, scored, features):
    probability_cols = ["probability_0", "probability_1"]
    np.testing.assert_allclose(scored[probability_cols].sum(axis=1), 1)
    assert (scored.prediction == (scored.probability_1 > scored.probability_0)).all()
    mixture = brute.estimate_mixture(train[features], train[probability_cols])
    assert tuple(mixture[1][0]) < tuple(mixture[1][1])
    best_log_likelihood = brute.log_density(
        train[features], *brute.fit_best_mixture(train[features])
    ).mean()
    assert (
        brute.log_density(train[features], *mixture).mean() > best_log_likelihood - 0.01
    )
    assert (
        brute.compute_weighted_log_probs(scored[features], *mixture).argmax(axis=1)
        == scored.prediction
    ).mean() > 0.99


@pytest.mark.parametrize("job", [jobs.occupancy_kmeans, jobs.occupancy_bisecting])
def test_room_jobs_match_reference_clusters_and_pca_projection(run, tables, job):
    scored = join_room_features(run(job), tables)
    assert_best_two_way_split(
        scored[scored.dataset == "train"], scored, SCALED_ROOM_FEATURES
    )
    axes, _ = brute.compute_principal_axes(tables.train[SCALED_ROOM_FEATURES])
    np.testing.assert_allclose(
        scored[["x", "y"]], scored[SCALED_ROOM_FEATURES] @ axes.T, atol=1e-9
    )


def test_room_gmm_job_maximizes_likelihood(run, tables):
    scored = join_room_features(run(jobs.occupancy_gmm), tables)
    assert_best_mixture(scored[scored.dataset == "train"], scored, SCALED_ROOM_FEATURES)


def test_road_kmeans_job_clusters_unscaled_features(run, tables):
    scored = join_input_features(
        run(jobs.traffic_kmeans),
        tables.roads,
        ["report_id", *ROAD_FEATURES],
        ROAD_FEATURES,
    )
    assert_best_two_way_split(scored, scored, ROAD_FEATURES)


def test_road_bisecting_job_clusters_scaled_features_and_assigns_class_names(
    run, tables
):
    scored = join_input_features(
        run(jobs.traffic_bisecting),
        tables.roads,
        ["report_id", *ROAD_FEATURES],
        SCALED_ROAD_FEATURES,
    )
    assert_best_two_way_split(scored, scored, SCALED_ROAD_FEATURES)
    assert (
        scored.class_name == scored.prediction.map({0: "No Traffic", 1: "Traffic"})
    ).all()


def test_road_gmm_job_maximizes_likelihood(run, tables):
    scored = join_input_features(
        run(jobs.traffic_gmm),
        tables.roads,
        ["report_id", "segment_id", *ROAD_FEATURES],
        SCALED_ROAD_FEATURES,
    )
    assert_best_mixture(scored, scored, SCALED_ROAD_FEATURES)


def test_error_rate_from_csv_lines(run, tables):
    lines = (
        tables.arrow("occupancy_csv")
        .to_pandas()
        .query("line_no > 1 and dataset in ('train', 'test1', 'test2')")
    )
    split_lines = [
        (row.dataset, [without_quotes(field) for field in row.line_text.split(",")])
        for row in lines.itertuples()
    ]
    valid_df = pd.DataFrame(
        [
            (dataset, *map(number, fields[2:]))
            for dataset, fields in split_lines
            if len(fields) == 8
        ],
        columns=["dataset", *ROOM_FEATURES, "label"],
    ).dropna(subset=ROOM_FEATURES)
    valid_df[ROOM_FEATURES] = valid_df.groupby("dataset")[ROOM_FEATURES].transform(
        z_scores
    )
    train = valid_df[valid_df.dataset == "train"]
    test = valid_df[valid_df.dataset != "train"]
    is_mismatch = (test.label < 2**31) & (
        test.label
        != brute.assign_clusters(
            test[ROOM_FEATURES], brute.find_best_centers(train[ROOM_FEATURES])
        )
    )

    (result,) = run(jobs.occupancy_csv_error_rate).itertuples()
    assert (result.train_rows, result.test_rows) == (len(train), len(test))
    assert result.rejected_lines == len(lines) - len(valid_df)
    assert (
        result.mismatch_rate
        == result.mismatches / len(test)
        == pytest.approx(is_mismatch.mean(), abs=0.01)
    )


def assert_scored_like_history(result, records, source_keys, tables):
    scored = result.merge(
        records[records.valid], on=[*source_keys, "record_key"], validate="1:1"
    )
    assert len(scored) == len(result) == records.valid.sum()
    assert (
        brute.assign_clusters(
            scored[ROOM_FEATURES], brute.find_best_centers(tables.history)
        )
        == scored.prediction
    ).mean() > 0.99


def test_topic_job_scores_every_valid_message(run, tables):
    assert_scored_like_history(
        run(jobs.stream_score_topic),
        tables.messages,
        ["partition_id", "msg_offset"],
        tables,
    )


def test_replay_job_scores_every_valid_line(run, tables):
    lines = tables.arrow("replay_lines").to_pandas()
    records = with_parsed_fields(lines, lines.line_text)
    assert_scored_like_history(
        run(jobs.stream_score_replay), records, ["file_id", "line_no"], tables
    )


def test_timed_run_counts_valid_and_invalid_messages(run, tables):
    report = run(jobs.stream_timed_run)
    assert report.n_records.sum() == tables.messages.valid.sum()
    assert (
        report[report.cluster_id == 0].n_invalid.sum() == (~tables.messages.valid).sum()
    )


def test_published_readings_round_trip_exactly(run, tables):
    result = run(jobs.publish_records)
    expected = (
        tables.arrow("occupancy_readings")
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
    )
    expected["measured_at"] = expected.measured_at.dt.floor("s")
    columns = ["reading_id", "measured_at", *ROOM_FEATURES, "occupancy"]
    assert_same_rows(result[columns], expected[columns], tolerance=0)
    fields = result.payload.str.split(",", expand=True)
    assert fields.shape[1] == 8
    np.testing.assert_array_equal(
        fields.iloc[:, 2:7].map(number), result[ROOM_FEATURES]
    )
    assert (
        fields[1] == result.measured_at.dt.strftime("%Y-%m-%d %H:%M:%S").fillna("")
    ).all()
