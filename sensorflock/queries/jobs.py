"""End-to-end jobs over a data directory. Each writes all its reports and returns its main table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.functions.columns import count_literal
from sensorflock.operators.clustering import Clustering
from sensorflock.operators.evaluation import count_mismatches
from sensorflock.operators.points import training_points
from sensorflock.operators.room_lines import LINE_COLUMNS, parse_room_records
from sensorflock.plans.ingest import load_room_csv
from sensorflock.plans.live import REPLAY_DECAY, score_feed
from sensorflock.plans.publishing import line_payloads, publish, reading_payloads
from sensorflock.plans.roads import cluster_roads, write_congestion_episodes
from sensorflock.plans.room_days import cluster_room_days, refit_daily
from sensorflock.plans.rooms import ROOM_Z, cluster_rooms, scale_rooms
from sensorflock.queries.house_models import ROAD_STATES, ROOM_STATES
from sensorflock.queries.inputs import (
    ROAD_FIELDS,
    ROOM_FIELDS,
    empty_if_no_training_data,
    history_lines,
    read_message_stream,
    road_readings,
    room_readings,
)
from sensorflock.sensors import DATASETS, ROAD_FEATURES, ROOM_FEATURES
from sensorflock.sources.tables import read_table, stream_table
from sensorflock.sources.topics import FolderTopic
from sensorflock.storage.outputs import Output
from sensorflock.storage.scratch import scratch_path
from sensorflock.streaming.feeds import line_feed, message_feed
from sensorflock.streaming.runner import TIMED_RUN, AVAILABLE_NOW

_SCORED_ROOM_SCHEMA = "dataset string, reading_id bigint, occupancy int, prediction int"
_PROBABILITY_FIELDS = "probability_0 double, probability_1 double"


@empty_if_no_training_data(f"{_SCORED_ROOM_SCHEMA}, x double, y double")
def occupancy_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the training set and return each room reading's cluster and PCA coordinates."""
    return _scored_rooms(spark, data_dir, "kmeans")


@empty_if_no_training_data(f"{_SCORED_ROOM_SCHEMA}, x double, y double")
def occupancy_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bisecting k-means and return each room reading's leaf cluster and PCA coordinates."""
    return _scored_rooms(spark, data_dir, "bisecting")


@empty_if_no_training_data(f"{_SCORED_ROOM_SCHEMA}, {_PROBABILITY_FIELDS}")
def occupancy_gmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component GMM on the training set and return each room reading's component probabilities."""
    return _scored_rooms(spark, data_dir, "gmm")


@empty_if_no_training_data(f"report_id bigint, {ROAD_FIELDS}, prediction int")
def traffic_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster road readings using k-means on unscaled features."""
    return _scored_roads(spark, data_dir, "kmeans").select(
        "report_id", *ROAD_FEATURES, "prediction"
    )


@empty_if_no_training_data(
    f"report_id bigint, {ROAD_FIELDS}, prediction int, class_name string"
)
def traffic_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each road reading as free-flowing or congested using bisecting k-means on z-scores."""
    scored = _scored_roads(spark, data_dir, "bisecting")
    return scored.select("report_id", *ROAD_FEATURES, "prediction", "class_name")


@empty_if_no_training_data(
    f"report_id bigint, segment_id bigint, {ROAD_FIELDS}, prediction int, {_PROBABILITY_FIELDS}"
)
def traffic_gmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component GMM on z-scores and return each road reading's component probabilities."""
    scored = _scored_roads(spark, data_dir, "gmm")
    return scored.select(
        "report_id",
        "segment_id",
        *ROAD_FEATURES,
        "prediction",
        "probability_0",
        "probability_1",
    )


@empty_if_no_training_data(
    "train_rows bigint, test_rows bigint, rejected_lines bigint, mismatches bigint, mismatch_rate double"
)
def occupancy_csv_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw CSV lines, fit k-means and compute the occupancy mismatch rate on the held-out sets."""
    lines = read_table(spark, data_dir, "occupancy_csv").where(
        F.col("dataset").isin(*DATASETS)
    )
    loaded = load_room_csv(
        lines, Output.scratch(spark, "room_error_rate"), required=ROOM_FEATURES
    )
    rooms = scale_rooms(loaded.accepted)
    with training_points(rooms.train, ROOM_Z) as points:
        model = Clustering("kmeans").fit(points)
    return model.transform(rooms.held_out, ROOM_Z).agg(
        count_literal(points.n_rows).alias("train_rows"),
        F.count("*").alias("test_rows"),
        count_literal(loaded.rejected.count()).alias("rejected_lines"),
        count_mismatches(),
        F.try_divide(count_mismatches(), F.count("*")).alias("mismatch_rate"),
    )


@empty_if_no_training_data(
    "scored_on date, cluster_id int, train_rows bigint, n_rows bigint, mismatches bigint"
)
def occupancy_daily_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the room model daily on the preceding week and return mismatch counts by day and cluster."""
    return refit_daily(
        room_readings(spark, data_dir),
        Output.scratch(spark, "daily_refit"),
        ROOM_STATES,
    )["errors"]


@empty_if_no_training_data(
    "room_id bigint, measured_on date, n_rows bigint, profile_norm double, occupied_share double, prediction int"
)
def room_day_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster room-day sensor profiles as idle or used with k-means and return them with observed occupancy."""
    return cluster_room_days(
        room_readings(spark, data_dir), Output.scratch(spark, "room_days")
    )["days"]


def traffic_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and speed of each congestion episode per road segment."""
    return write_congestion_episodes(
        road_readings(spark, data_dir), ROAD_STATES, Output.scratch(spark, "congestion")
    )


@empty_if_no_training_data(
    "partition_id bigint, msg_offset bigint, record_key double, prediction int"
)
def stream_score_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message with a streaming model warm-started from history."""
    feed = message_feed(read_message_stream(spark, data_dir))
    output_dir = scratch_path(spark, "scored_topic")
    return score_feed(
        history_lines(spark, data_dir), feed, output_dir, schedule=AVAILABLE_NOW
    )["predictions"]


@empty_if_no_training_data(
    "file_id bigint, line_no bigint, record_key double, prediction int"
)
def stream_score_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay log lines as a bounded stream and score the valid ones with a warm-started model."""
    feed = line_feed(stream_table(spark, data_dir, "replay_lines"))
    output_dir = scratch_path(spark, "scored_replay")
    tables = score_feed(
        history_lines(spark, data_dir),
        feed,
        output_dir,
        decay=REPLAY_DECAY,
        schedule=AVAILABLE_NOW,
    )
    return tables["predictions"]


@empty_if_no_training_data(
    f"micro_batch bigint, cluster_id int, n_records bigint, n_invalid bigint, {ROOM_FIELDS}"
)
def stream_timed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream with a 5-second processing-time trigger for up to 240 seconds and return per-trigger reports.

    The archived topic receives no new messages, so it is marked finite and the run stops once it is drained.
    """
    feed = message_feed(read_message_stream(spark, data_dir))
    output_dir = scratch_path(spark, "timed_run")
    schedule = replace(TIMED_RUN, finite=True)
    return score_feed(
        history_lines(spark, data_dir), feed, output_dir, schedule=schedule
    )["triggers"]


def publish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each log line as a message with a null key, then read the messages back from the topic."""
    output = Output.scratch(spark, "published_lines")
    payloads = line_payloads(read_table(spark, data_dir, "replay_lines"))
    messages = publish(payloads, FolderTopic(output.path("topic")), output)["messages"]
    return messages.select(
        "topic", F.col("msg_key").cast("string"), F.col("payload").cast("string")
    )


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each room reading as a line, then read it back from the topic and parse it into typed fields."""
    topic = FolderTopic(scratch_path(spark, "published_readings"))
    topic.send(reading_payloads(room_readings(spark, data_dir)))
    records = parse_room_records(topic.read(spark), required=(), text="payload")
    return records.select(F.col("payload").cast("string"), *LINE_COLUMNS)


def _scored_rooms(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    output = Output.scratch(spark, f"rooms_{algorithm}")
    return cluster_rooms(room_readings(spark, data_dir), output, Clustering(algorithm))[
        "scored"
    ]


def _scored_roads(spark: SparkSession, data_dir: str, algorithm: str) -> DataFrame:
    output = Output.scratch(spark, f"roads_{algorithm}")
    return cluster_roads(road_readings(spark, data_dir), output, Clustering(algorithm))[
        "scored"
    ]
