"""Streaming queries over the archived topic and road readings. Each stops after processing all available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.models import ForgetfulCenters
from sensorflock.plans.live import (
    REPLAY_DECAY,
    TOPIC_DECAY,
    learn_deliveries,
    learn_topic,
    score_feed,
)
from sensorflock.queries.house_models import (
    LIVE_ROOM_STATES,
    ROAD_MIXTURE,
    ROAD_STATES,
    UNREACHABLE_ROOM_STATE,
)
from sensorflock.queries.inputs import (
    ROOM_FIELDS,
    empty_if_no_training_data,
    history_lines,
    read_message_stream,
)
from sensorflock.sensors import READINGS_TOPIC, ROOM_FEATURES
from sensorflock.sources.tables import read_table, stream_table
from sensorflock.storage.scratch import scratch_path
from sensorflock.streaming import monitors
from sensorflock.streaming.feeds import message_feed
from sensorflock.streaming.history import ModelVersion
from sensorflock.streaming.landing import land_predictions
from sensorflock.streaming.learning import TopicLearner
from sensorflock.streaming.runner import AVAILABLE_NOW
from sensorflock.streaming.segments import SegmentLearner, track_segment_states

COMPARED_DECAYS = (TOPIC_DECAY, REPLAY_DECAY, 1.0)
SEGMENT_DECAY = 0.3
INTERVALS_BEFORE_STOP = 1


def stream_kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each valid message's cluster with a static model."""
    return land_predictions(
        read_message_stream(spark, data_dir),
        LIVE_ROOM_STATES,
        scratch_path(spark, "predictions"),
    )


def stream_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per five-second batch and cluster, using centers updated once from historical data."""
    feed = message_feed(read_message_stream(spark, data_dir))
    output_dir = scratch_path(spark, "batch_report")
    history_df = history_lines(spark, data_dir)
    return score_feed(
        history_df, feed, output_dir, start=LIVE_ROOM_STATES, schedule=AVAILABLE_NOW
    )["batches"]


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten predictions of each five-second batch."""
    messages_df = read_message_stream(spark, data_dir)
    output_dir = scratch_path(spark, "preview")
    return monitors.monitor_first_predictions(
        messages_df, LIVE_ROOM_STATES, output_dir
    ).select(
        "batch_start",
        "preview_no",
        "partition_id",
        "msg_offset",
        "record_key",
        "prediction",
    )


def stream_mismatch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a static model's error rate per event-time hour, including late readings and dropping duplicates."""
    messages_df = read_message_stream(spark, data_dir)
    output_dir = scratch_path(spark, "mismatch_monitor")
    return monitors.monitor_mismatches(messages_df, LIVE_ROOM_STATES, output_dir)


def stream_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's running mean and standard deviation over the topic."""
    return monitors.monitor_feature_moments(
        read_message_stream(spark, data_dir), scratch_path(spark, "moments")
    )


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train streaming k-means with decay on the topic and return the model version after each update."""
    initial_model = ForgetfulCenters(LIVE_ROOM_STATES.centers, TOPIC_DECAY)
    versions_df = _train_model_versions(spark, data_dir, initial_model).where(
        "model_version > 0"
    )
    return versions_df.select(
        "batch_start", "cluster_id", "n_records", "weight", *ROOM_FEATURES
    )


def stream_dying_cluster_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a three-cluster model whose dying cluster is replaced by splitting another."""
    initial_model = ForgetfulCenters(
        [*LIVE_ROOM_STATES.centers, UNREACHABLE_ROOM_STATE], TOPIC_DECAY
    )
    versions_df = _train_model_versions(spark, data_dir, initial_model).where(
        "model_version > 0"
    )
    return versions_df.select(
        "batch_start",
        "cluster_id",
        "weight",
        *ROOM_FEATURES,
        "total_weight",
        "split_seen",
    )


def stream_decay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decay factors by mean squared distance, evaluating each batch before training on it."""
    initial_models = [
        ForgetfulCenters(LIVE_ROOM_STATES.centers, decay) for decay in COMPARED_DECAYS
    ]
    return (
        _train_model_versions(spark, data_dir, *initial_models)
        .groupBy("decay")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.try_divide(F.sum("cost"), F.sum("n_records")).alias(
                "mean_squared_distance"
            ),
        )
    )


def stream_learn_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message before training on its batch, with a restart mid-stream.

    The first learner stops early, and a new one resumes from its saved state.
    """
    output_dir = scratch_path(spark, "learn_and_score")
    for max_intervals in (INTERVALS_BEFORE_STOP, None):
        learner = TopicLearner(spark, output_dir, keep_predictions=True)
        learner.start(
            ModelVersion.first(ForgetfulCenters(LIVE_ROOM_STATES.centers, REPLAY_DECAY))
        )
        learner.run(read_message_stream(spark, data_dir), max_intervals=max_intervals)
    return learner.predictions().drop("batch_start")


@empty_if_no_training_data(
    f"cluster_id int, weight double, {ROOM_FIELDS}, total_weight double"
)
def stream_warm_start_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start a model from historical data, train it on the topic and return its final state."""
    messages_df = read_message_stream(spark, data_dir)
    output_dir = scratch_path(spark, "warm_start")
    return learn_topic(
        history_lines(spark, data_dir), messages_df, output_dir, schedule=AVAILABLE_NOW
    )["centers"]


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model versions created, or revised for late messages, by each delivery of a lagging topic."""
    deliveries_df = read_table(spark, data_dir, "topic_deliveries").where(
        F.col("topic") == READINGS_TOPIC
    )
    initial_model = ForgetfulCenters(LIVE_ROOM_STATES.centers, TOPIC_DECAY)
    return learn_deliveries(
        deliveries_df, initial_model, scratch_path(spark, "late_messages")
    )["revisions"]


def stream_segment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest congestion probability for each road segment."""
    readings_df = stream_table(spark, data_dir, "traffic_readings")
    output_dir = scratch_path(spark, "segment_states")
    states_df = track_segment_states(readings_df, ROAD_MIXTURE, output_dir)
    return states_df.select(
        "segment_id", "report_id", "measured_at", "probability_1", "prediction"
    )


def stream_kmeans_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a two-cluster streaming k-means model with decay for each road segment, in daily batches."""
    initial_model = ForgetfulCenters(ROAD_STATES.centers, SEGMENT_DECAY)
    learner = SegmentLearner(
        spark, scratch_path(spark, "segment_models"), initial_model
    )
    learner.run(stream_table(spark, data_dir, "traffic_readings"))
    return learner.models()


def _train_model_versions(
    spark: SparkSession, data_dir: str, *initial_models: ForgetfulCenters
) -> DataFrame:
    learner = TopicLearner(spark, scratch_path(spark, "learning"))
    learner.start(ModelVersion.first(*initial_models))
    learner.run(read_message_stream(spark, data_dir))
    return learner.history.table(ROOM_FEATURES)
