import pandas as pd
from numpy.testing import assert_allclose

from sensorflock.queries import streams
from tests import brute_force as brute
from tests.tables import ROOM_FEATURES, assert_same_rows

INITIAL_CENTERS = [(20, 27, 50, 500, 0.004), (22, 30, 350, 800, 0.005)]


def test_model_versions_match_reference(run, tables):
    versions, _ = brute.fit_message_stream(tables.messages, INITIAL_CENTERS, 0.1)
    assert_same_rows(
        run(streams.stream_kmeans_update),
        versions.drop(columns=["total_weight", "split_seen"]),
    )


def test_messages_are_scored_before_model_update_across_restart(run, tables):
    _, scored = brute.fit_message_stream(tables.messages, INITIAL_CENTERS, 0.3)
    columns = [
        "partition_id",
        "msg_offset",
        "record_key",
        "prediction",
        "squared_distance",
    ]
    assert_same_rows(run(streams.stream_learn_and_score), scored[columns])


def test_each_delivery_retrains_from_earliest_affected_batch(run, tables):
    messages = tables.messages_in("topic_deliveries")
    expected = []
    for delivery_no, delivery in messages.groupby("delivery_no"):
        versions, _ = brute.fit_message_stream(
            messages[messages.delivery_no <= delivery_no], INITIAL_CENTERS, 0.1
        )
        expected.append(
            versions[versions.batch_start >= delivery.batch_start.min()].assign(
                delivery_no=delivery_no
            )
        )
    columns = [
        "delivery_no",
        "batch_start",
        "cluster_id",
        "n_records",
        "weight",
        *ROOM_FEATURES,
    ]
    assert_same_rows(run(streams.stream_late_messages), pd.concat(expected)[columns])


def test_decay_factors_are_compared_on_unseen_batches(run, tables):
    scored_by_decay = {
        decay: brute.fit_message_stream(tables.messages, INITIAL_CENTERS, decay)[1]
        for decay in (0.1, 0.3, 1.0)
    }
    expected = [
        (decay, len(df), df.squared_distance.mean())
        for decay, df in scored_by_decay.items()
    ]
    result = run(streams.stream_decay_comparison, rows_if_empty=3)
    assert_same_rows(
        result,
        pd.DataFrame(expected, columns=["decay", "n_records", "mean_squared_distance"]),
    )


def test_dying_cluster_is_replaced_by_split(run, tables):
    expected, _ = brute.fit_message_stream(
        tables.messages, [*INITIAL_CENTERS, (35, 80, 5000, 9000, 0.03)], 0.1
    )
    result = run(streams.stream_dying_cluster_split).sort_values(
        ["batch_start", "cluster_id"]
    )
    assert result.split_seen.tolist() == expected.split_seen.tolist()
    assert result.split_seen.any()
    assert_same_rows(
        result[~result.split_seen],
        expected[~expected.split_seen].drop(columns="n_records"),
    )
    # The two centers are 1e-14 apart after a split, so floating-point rounding determines a few assignments.
    assert_allclose(result.total_weight, expected.total_weight)
    assert_allclose(
        result.weight / result.total_weight,
        expected.weight / expected.total_weight,
        atol=0.05,
    )
    assert_allclose(result[ROOM_FEATURES], expected[ROOM_FEATURES], rtol=0.2)


def test_training_warm_starts_from_history(run, tables):
    centers, weights, _ = brute.update_streaming_kmeans(
        brute.find_best_centers(tables.history), [1, 1], tables.history, 0.1
    )
    versions, _ = brute.fit_message_stream(tables.messages, centers, 0.1, weights)
    expected = versions.tail(2)[
        ["cluster_id", "weight", *ROOM_FEATURES, "total_weight"]
    ]
    assert_same_rows(run(streams.stream_warm_start_learning), expected, tolerance=1e-3)


def test_per_segment_models_are_updated_daily(run, tables):
    assert_same_rows(
        run(streams.stream_kmeans_per_segment), brute.fit_segment_models(tables.roads)
    )
