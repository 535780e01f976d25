"""Topic consumers that append per-message results to a table with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.models import Centers
from sensorflock.sensors import ROOM_FEATURES
from sensorflock.storage.quarantine import REASON_COLUMN, accepted, rejected
from sensorflock.streaming.feeds import parse_messages
from sensorflock.streaming.runner import AVAILABLE_NOW, Schedule, append_to_table


def land_readings(
    messages: DataFrame, folder: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Append valid messages to a typed table of readings."""
    readings_df = accepted(parse_messages(messages))
    columns = ["partition_id", "msg_offset", "arrived_at", "record_key", *ROOM_FEATURES]
    return append_to_table(readings_df.select(*columns), folder, schedule)


def land_dead_letters(
    messages: DataFrame, folder: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Append invalid messages to a dead-letter table with their rejection reason and raw payload."""
    invalid_df = rejected(parse_messages(messages)).withColumn(
        "payload_bytes", F.octet_length("payload")
    )
    columns = [
        "partition_id",
        "msg_offset",
        REASON_COLUMN,
        "field_no",
        "payload_bytes",
        "payload",
    ]
    return append_to_table(invalid_df.select(*columns), folder, schedule)


def land_predictions(
    messages: DataFrame, model: Centers, folder: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Score valid messages with a frozen model and append their cluster predictions to a table."""
    scored_df = model.transform(accepted(parse_messages(messages)), ROOM_FEATURES)
    return append_to_table(
        scored_df.select("partition_id", "msg_offset", "record_key", "prediction"),
        folder,
        schedule,
    )
