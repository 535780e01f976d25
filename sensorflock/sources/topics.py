"""Message topics backed by Kafka or by a Parquet directory that emulates a broker log.

Both return messages with the columns ``topic``, ``partition_id``, ``msg_offset``, ``arrived_at`` (UTC),
``msg_key`` and ``payload``.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.frames import create_small_dataframe
from sensorflock.functions.columns import EPOCH, timestamp_ntz_literal
from sensorflock.sensors import READINGS_TOPIC
from sensorflock.sources.tables import BATCH_BYTES, SCHEMAS, stream_parquet
from sensorflock.storage import filesystem

KAFKA_SCHEME = "kafka://"

_MESSAGE_SCHEMA = SCHEMAS["topic_messages"]

# monotonically_increasing_id stores the row number in the lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33


class Topic(Protocol):
    name: str

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset."""

    def read(self, spark: SparkSession, since: datetime = EPOCH) -> DataFrame:
        """Read the messages that arrived at or after ``since`` (UTC)."""

    def send(self, payloads_df: DataFrame) -> None:
        """Publish each row's ``payload`` as a message with no key, directly from the executors."""


def open_topic(location: str, name: str = READINGS_TOPIC) -> Topic:
    """Open a Kafka topic if ``location`` is ``kafka://host:port[,host:port]``, otherwise a directory-backed topic."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(location.removeprefix(KAFKA_SCHEME), name)
    return FolderTopic(location, name)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet message log. Concurrent producers are not supported."""

    path: str
    name: str = READINGS_TOPIC
    batch_bytes: int = BATCH_BYTES

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark, self.path, _MESSAGE_SCHEMA, self.batch_bytes
        ).where(F.col("topic") == self.name)

    def read(self, spark: SparkSession, since: datetime = EPOCH) -> DataFrame:
        if not filesystem.exists(spark, self.path):
            return create_small_dataframe(spark, [], _MESSAGE_SCHEMA)
        messages_df = spark.read.schema(_MESSAGE_SCHEMA).parquet(self.path)
        return messages_df.where(
            (F.col("topic") == self.name)
            & (F.col("arrived_at") >= timestamp_ntz_literal(since))
        )

    def send(self, payloads_df: DataFrame) -> None:
        """Publish payloads to one topic partition per task, starting after the topic's highest offset."""
        ((next_offset,),) = (
            self.read(payloads_df.sparkSession).agg(F.max("msg_offset") + 1).collect()
        )
        row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
        self.append(
            payloads_df.select(
                F.lit(self.name).alias("topic"),
                F.spark_partition_id().cast("bigint").alias("partition_id"),
                (row_index + (next_offset or 0)).alias("msg_offset"),
                _to_utc(F.current_timestamp()).alias("arrived_at"),
                F.lit(None).cast("binary").alias("msg_key"),
                F.col("payload").cast("binary"),
            )
        )

    def append(self, messages_df: DataFrame) -> None:
        """Append messages that already have a partition, offset and timestamp, e.g. when mirroring another log."""
        messages_df.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package in the Spark session."""

    servers: str
    name: str = READINGS_TOPIC
    batch_messages: int = 50_000_000
    send_timeout_seconds: int = 20

    def read_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}

    def write_options(self) -> dict[str, str]:
        timeout_ms = self.send_timeout_seconds * 1000
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.delivery.timeout.ms": str(timeout_ms),
            "kafka.request.timeout.ms": str(timeout_ms // 2),
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka_records(
            reader.load(
                startingOffsets="earliest", maxOffsetsPerTrigger=self.batch_messages
            )
        )

    def read(self, spark: SparkSession, since: datetime = EPOCH) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.read_options())
        since_ms = int(since.replace(tzinfo=UTC).timestamp() * 1000)
        return from_kafka_records(
            reader.load(
                startingTimestamp=since_ms, startingOffsetsByTimestampStrategy="latest"
            )
        )

    def send(self, payloads_df: DataFrame) -> None:
        """Publish payloads with at-least-once delivery: task retries can produce duplicates."""
        payloads_df.select(F.col("payload").alias("value")).write.format("kafka").save(
            **self.write_options()
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message schema."""
    return records_df.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        _to_utc(F.col("timestamp")).alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def _to_utc(timestamp: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_literal(EPOCH)
    )
