"""Test that streaming results are unchanged by checkpoint restarts and micro-batch replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from sensorflock.models import ForgetfulCenters
from sensorflock.operators.group_batches import run_until_done
from sensorflock.plans.live import learn_topic, score_feed
from sensorflock.queries import loading_sql, streams_sql
from sensorflock.queries.house_models import LIVE_ROOM_STATES, ROAD_MIXTURE, ROAD_STATES
from sensorflock.sources.tables import SCHEMAS, read_table, stream_parquet
from sensorflock.streaming import landing, learning, monitors, segments
from sensorflock.streaming.feeds import message_feed
from sensorflock.streaming.history import ModelVersion
from sensorflock.streaming.learning import TopicLearner
from sensorflock.streaming.runner import AVAILABLE_NOW, Schedule, run_stream
from sensorflock.streaming.segments import SegmentLearner, track_segment_states
from tests import brute_force as brute
from tests.awkward_tables import FILES_PER_TABLE
from tests.tables import ROOM_FEATURES, assert_same_rows

ARRIVAL_TIME_COLUMNS = {
    "topic_messages": "arrived_at",
    "traffic_readings": "received_at",
}


@pytest.fixture
def interrupted(spark, tables, tmp_path):
    """Run ``consume(stream, folder)`` on the first part of a table, simulate a crash, then restart with the rest."""

    def run_with_restart(
        consume, table_name="topic_messages", in_order=False, lagging=False
    ):
        table = (
            tables.arrow(table_name).sort_by(ARRIVAL_TIME_COLUMNS[table_name])
            if in_order
            else tables.arrow(table_name)
        )
        if lagging:
            pdf = table.to_pandas()
            table = table.take(
                np.argsort(
                    pdf.arrived_at + pd.to_timedelta(pdf.partition_id % 2 * 7, "s")
                ).to_numpy()
            )
        source_dir = tmp_path / "source"
        job_dir = tmp_path / "job"
        source_dir.mkdir()
        stream = stream_parquet(spark, str(source_dir), SCHEMAS[table_name])
        stream = (
            stream.where("topic = 'test'") if table_name == "topic_messages" else stream
        )
        split_index = int(0.45 * table.num_rows)
        pq.write_table(table.slice(0, split_index), source_dir / "first.parquet")
        consume(stream, str(job_dir))
        delete_last_commit(job_dir)
        pq.write_table(table.slice(split_index), source_dir / "second.parquet")
        return consume(stream, str(job_dir))

    return run_with_restart


def delete_last_commit(folder: Path) -> None:
    """Force a replay of the only micro-batch, simulating a crash between the sink write and the checkpoint commit."""
    for filename in ("0", ".0.crc"):
        (folder / "checkpoint" / "commits" / filename).unlink()


def bind_model(consume):
    return lambda messages, folder: consume(messages, LIVE_ROOM_STATES, folder)


def assert_matches(actual, expected):
    assert_same_rows(actual.select(expected.column_names), expected)


@pytest.mark.parametrize(
    ("consume", "sql"),
    [
        pytest.param(landing.land_readings, loading_sql.TOPIC_LANDING, id="landing"),
        pytest.param(
            landing.land_dead_letters, loading_sql.TOPIC_DEAD_LETTERS, id="dead letters"
        ),
        pytest.param(
            bind_model(landing.land_predictions),
            streams_sql.STREAM_KMEANS_PREDICT,
            id="predictions",
        ),
        pytest.param(
            monitors.monitor_feature_moments,
            streams_sql.STREAM_SCALER_STATS,
            id="moments",
        ),
        pytest.param(
            bind_model(monitors.monitor_mismatches),
            streams_sql.STREAM_MISMATCH_MONITOR,
            id="mismatches",
        ),
        pytest.param(
            bind_model(monitors.monitor_first_predictions),
            streams_sql.STREAM_PREVIEW,
            id="preview",
        ),
    ],
)
def test_topic_consumers_handle_out_of_order_messages(
    interrupted, tables, consume, sql
):
    assert_matches(interrupted(consume), tables.sql(sql))


def test_segment_states_handle_out_of_order_readings(interrupted, tables):
    states_df = interrupted(
        lambda df, folder: track_segment_states(df, ROAD_MIXTURE, folder),
        "traffic_readings",
    )
    assert_matches(states_df, tables.sql(streams_sql.STREAM_SEGMENT_STATE))


def test_scorer_resumes_with_saved_model(spark, interrupted, tables):
    history_df = read_table(spark, str(tables.folder), "history_lines")
    histories = iter([history_df, history_df.limit(0)])
    options = {"start": LIVE_ROOM_STATES, "schedule": AVAILABLE_NOW}
    results = interrupted(
        lambda df, folder: score_feed(
            next(histories), message_feed(df), folder, **options
        )
    )
    assert_matches(results["batches"], tables.sql(streams_sql.STREAM_BATCH_REPORT))
    is_valid = tables.messages.valid
    key_cols = ["partition_id", "msg_offset"]
    assert_same_rows(
        results["predictions"].select(key_cols), tables.messages[is_valid][key_cols]
    )
    assert_same_rows(
        results["rejected"].select(*key_cols, "payload"),
        tables.messages[~is_valid][[*key_cols, "payload"]],
    )
    assert dict(results["previews"].groupBy("micro_batch").count().collect()) == {
        0: 10,
        1: 10,
    }


def learn_from_start(messages, folder):
    learner = TopicLearner(messages.sparkSession, folder, keep_predictions=True)
    learner.start(ModelVersion.first(ForgetfulCenters(LIVE_ROOM_STATES.centers, 0.3)))
    learner.run(messages)
    return learner


@pytest.mark.parametrize(
    "delivery",
    [{"in_order": True}, {"lagging": True}, {}],
    ids=["sorted", "lagging", "unsorted"],
)
def test_learner_trains_on_each_message_once_in_its_batch_interval(
    interrupted, tables, delivery
):
    learner = interrupted(learn_from_start, **delivery)
    versions, scored = brute.fit_message_stream(
        tables.messages, LIVE_ROOM_STATES.centers, 0.3
    )
    assert_same_rows(
        learner.history.table(ROOM_FEATURES)
        .where("model_version > 0")
        .select(*versions.columns),
        versions,
    )
    assert_same_rows(learner.predictions(), scored[learner.predictions().columns])
    assert_allclose(
        learner.history.version(3).models[0].centers, versions[ROOM_FEATURES][4:6]
    )
    assert_allclose(learner.history.latest().models[0].weights, versions.weight.tail(2))
    with pytest.raises(LookupError):
        learner.history.version(99)


def test_backlog_training_runs_per_interval_and_resumes_after_failure(
    spark, tables, tmp_path, monkeypatch
):
    scans = []
    cluster_totals = learning.cluster_totals

    def flaky_cluster_totals(df, *args):
        scans.append([Path(file).parent.name for file in df.inputFiles()])
        if len(scans) == 6:
            raise RuntimeError("stopped")
        return cluster_totals(df, *args)

    monkeypatch.setattr(learning, "cluster_totals", flaky_cluster_totals)
    monkeypatch.setattr(learning, "INTERVALS_PER_COMMIT", 4)
    source_dir = f"{tables.folder}/topic_messages.parquet"
    per_file_stream = stream_parquet(
        spark, source_dir, SCHEMAS["topic_messages"], batch_bytes=1
    ).where("topic = 'test'")
    with pytest.raises(RuntimeError, match="stopped"):
        learn_from_start(per_file_stream, str(tmp_path))
    assert TopicLearner(spark, str(tmp_path)).history.latest().number == 4

    learner = learn_from_start(per_file_stream, str(tmp_path))
    _, scored = brute.fit_message_stream(tables.messages, LIVE_ROOM_STATES.centers, 0.3)
    assert_same_rows(learner.predictions(), scored[learner.predictions().columns])
    assert len(scans) == tables.messages.batch_start.nunique() + 2
    assert all(
        len(set(input_dirs)) == 1 and len(input_dirs) <= FILES_PER_TABLE
        for input_dirs in scans
    )


def test_warm_start_does_not_refit_history_on_restart(spark, interrupted, tables):
    history_df = read_table(spark, str(tables.folder), "history_lines")
    histories = iter([history_df, None])
    results = interrupted(
        lambda *args: learn_topic(next(histories), *args, schedule=AVAILABLE_NOW)
    )
    centers, weights, _ = brute.update_streaming_kmeans(
        brute.find_best_centers(tables.history), [1, 1], tables.history, 0.1
    )
    versions, _ = brute.fit_message_stream(tables.messages, centers, 0.1, weights)
    assert_same_rows(
        results["centers"], versions.tail(2)[results["centers"].columns], tolerance=1e-3
    )


@pytest.mark.parametrize(
    ("max_task_rows", "in_order"),
    [(10**6, True), (10**6, False), (150, True)],
    ids=["in tasks", "unsorted", "hot segment across tasks"],
)
def test_segment_training_resumes_from_partial_day(
    spark, interrupted, tables, max_task_rows, in_order
):
    def train_models(readings_df, folder):
        learner = SegmentLearner(
            spark, folder, ForgetfulCenters(ROAD_STATES.centers, 0.3), max_task_rows
        )
        learner.run(readings_df)
        return learner.models()

    assert_same_rows(
        interrupted(train_models, "traffic_readings", in_order),
        brute.fit_segment_models(tables.roads),
    )


def test_late_reading_retrains_only_from_its_day_onward(spark, tmp_path, monkeypatch):
    timestamps = [pd.Timestamp(2025, 1, day, 12) for day in (1, 2, 3, 3, 2, 3)]
    readings = pd.DataFrame(
        {
            "segment_id": [1, 1, 1, 2, 1, 2],
            "avg_measured_time": [60, 90, 80, 220, 150, 70],
        }
    )
    readings = readings.assign(received_at=timestamps, avg_speed=50, vehicle_count=9)
    training_row_counts = []
    fit_groups = segments.fit_groups

    def spy_fit_groups(df, *args):
        training_row_counts.append(df.count())
        return fit_groups(df, *args)

    monkeypatch.setattr(segments, "fit_groups", spy_fit_groups)
    learner = SegmentLearner(
        spark,
        str(tmp_path),
        ForgetfulCenters(ROAD_STATES.centers, 0.3),
        bytes_per_commit=1,
    )
    for batch_id, batch in enumerate([readings[:4], readings[4:5], readings[5:]]):
        learner.learn(spark.createDataFrame(batch), batch_id)
    assert_same_rows(learner.models(), brute.fit_segment_models(readings))
    assert training_row_counts == [1, 1, 2, 1, 2, 1]


def test_staged_routine_processes_each_row_once():
    seen_row_ids = []

    class DailyStagedRoutine:
        totals_size = 1

        def totals(self, states, tiles):
            assert (tiles.values[..., -1] == states["stage"][:, None])[
                tiles.weights > 0
            ].all()
            seen_row_ids.extend(tiles.values[tiles.weights > 0, 0])
            return tiles.weights.sum(axis=1, keepdims=True)

        def advance(self, states, totals):
            return {"stage": states["stage"] + 1, "done": states["stage"] == 4}

    groups, days = np.random.default_rng(0).integers(5, size=(2, 1000))
    states = {"stage": np.zeros(5), "done": np.zeros(5, bool)}
    run_until_done(
        DailyStagedRoutine(),
        states,
        groups,
        np.array([np.arange(1000), days, np.ones(1000)]),
    )
    assert sorted(seen_row_ids) == list(range(1000))


def test_timed_run_continues_through_empty_triggers_until_deadline(
    spark, tables, tmp_path
):
    messages = tables.arrow("topic_messages")
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    pq.write_table(messages.slice(0, 100), source_dir / "first.parquet")
    stream = stream_parquet(spark, str(source_dir), SCHEMAS["topic_messages"]).where(
        "topic = 'test'"
    )
    landing.land_predictions(stream, LIVE_ROOM_STATES, str(tmp_path))

    def send_after_empty_triggers():
        while (
            not any(query.lastProgress for query in spark.streams.active)
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        time.sleep(1)
        pq.write_table(messages.slice(100), tmp_path / "second.parquet")
        (tmp_path / "second.parquet").rename(source_dir / "second.parquet")

    deadline = time.monotonic() + 8
    with ThreadPoolExecutor() as pool:
        pool.submit(send_after_empty_triggers)
        scored_df = landing.land_predictions(
            stream, LIVE_ROOM_STATES, str(tmp_path), Schedule(0.2, 8)
        )
    assert time.monotonic() >= deadline and not spark.streams.active
    assert scored_df.count() == tables.messages.valid.sum()


def test_timed_run_uses_processing_time_trigger_and_finishes_last_batch(
    spark, tmp_path
):
    start_times, completed_batch_ids = [], []

    def process_batch(_, batch_id):
        start_times.append(time.monotonic())
        time.sleep(0.3)
        completed_batch_ids.append(batch_id)

    rate_stream = spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
    run_stream(
        rate_stream.writeStream.foreachBatch(process_batch),
        str(tmp_path),
        Schedule(1, 4),
    )
    assert not spark.streams.active
    assert 2 <= len(completed_batch_ids) == len(start_times) <= 6
    assert np.ptp(start_times) < 5
