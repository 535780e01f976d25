"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sensorflock.storage import filesystem

_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
_MESSAGE_METADATA_FIELDS = (
    "topic string, partition_id bigint, msg_offset bigint, arrived_at timestamp_ntz"
)

SCHEMAS = {
    "occupancy_readings": (
        "reading_id bigint, dataset string, room_id bigint, measured_at timestamp_ntz, temperature double, "
        "humidity double, light double, co2 double, humidity_ratio double, occupancy int"
    ),
    "traffic_readings": (
        "report_id bigint, segment_id bigint, measured_at timestamp_ntz, received_at timestamp_ntz, "
        "avg_measured_time int, avg_speed int, vehicle_count int, median_measured_time int, "
        "sensor_status string, remark string"
    ),
    "occupancy_csv": "file_id bigint, line_no bigint, dataset string, line_text string",
    "traffic_csv": _LINE_SCHEMA,
    "history_lines": _LINE_SCHEMA,
    "replay_lines": _LINE_SCHEMA,
    "topic_messages": f"{_MESSAGE_METADATA_FIELDS}, msg_key binary, payload binary",
    "topic_deliveries": f"{_MESSAGE_METADATA_FIELDS}, delivery_no bigint, msg_key binary, payload binary",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Approximate micro-batch size when reading a backlog of files. Limits how much is reprocessed after a failure.
BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name], batch_bytes)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    return stream_files(
        spark, spark.readStream.format("parquet").schema(schema), path, batch_bytes
    )


def stream_files(
    spark: SparkSession, reader: DataStreamReader, path: str, batch_bytes: int
) -> DataFrame:
    """Stream a directory of incoming files, or a single file, in micro-batches of about ``batch_bytes``."""
    reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a single-file path, but accepts a glob pattern that matches only that file.
    return reader.load(
        f"{path[:-1]}[{path[-1]}]" if filesystem.is_file(spark, path) else path
    )
