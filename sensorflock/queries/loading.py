"""Queries that load raw lines, messages and readings as typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.operators.headed_csv import infer_column_types
from sensorflock.operators.room_lines import LINE_COLUMNS
from sensorflock.plans import ingest
from sensorflock.queries.inputs import history_lines, read_message_stream, room_readings
from sensorflock.sensors import ROOM_FEATURES
from sensorflock.sources.tables import read_table
from sensorflock.storage.outputs import Output
from sensorflock.storage.quarantine import REASON_COLUMN
from sensorflock.storage.scratch import scratch_path
from sensorflock.streaming.landing import land_dead_letters, land_readings


def occupancy_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed rows of the room CSV files, even where a header is one name short."""
    loaded = ingest.load_room_csv(
        read_table(spark, data_dir, "occupancy_csv"), Output.scratch(spark, "room_csv")
    )
    return loaded.accepted.select("file_id", "line_no", "dataset", *LINE_COLUMNS)


def traffic_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load road CSV files as typed rows, allowing reordered or missing columns."""
    lines = read_table(spark, data_dir, "traffic_csv")
    return ingest.load_road_csv(lines, Output.scratch(spark, "road_csv")).accepted


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each road CSV file to identify files with non-numeric features."""
    return infer_column_types(read_table(spark, data_dir, "traffic_csv"))


def parse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the features from each valid history line."""
    return ingest.load_feature_lines(
        history_lines(spark, data_dir), Output.scratch(spark, "history")
    ).accepted


def parse_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the key and features from each valid log line."""
    lines = read_table(spark, data_dir, "replay_lines")
    return ingest.load_keyed_lines(
        lines, Output.scratch(spark, "keyed_records")
    ).accepted


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room reading's feature vector, or the names of its invalid features."""
    valid_df, rejected_df = ingest.load_room_vectors(
        room_readings(spark, data_dir), Output.scratch(spark, "vectors")
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "dataset",
        "reading_id",
        F.col(REASON_COLUMN).isNull().alias("usable"),
        *[F.col("features")[i].alias(f"f{i}") for i in range(len(ROOM_FEATURES))],
        F.col(REASON_COLUMN).alias("bad_features"),
    )


def topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid topic message exactly once as a typed row."""
    return land_readings(
        read_message_stream(spark, data_dir), scratch_path(spark, "landing")
    )


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dead-letter record with the rejection reason for each message that cannot be scored."""
    return land_dead_letters(
        read_message_stream(spark, data_dir), scratch_path(spark, "dead_letters")
    ).drop("payload")
