"""Publish raw log lines and typed readings to a topic."""

from datetime import UTC, datetime

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.frames import run_concurrently
from sensorflock.functions.columns import count_literal
from sensorflock.operators.room_lines import format_room_line
from sensorflock.sources.topics import Topic
from sensorflock.storage.outputs import Output


def line_payloads(lines: DataFrame) -> DataFrame:
    """Return each line verbatim as a payload, including the trailing newline. Lines are not validated."""
    return lines.select(F.concat("line_text", F.lit("\n")).alias("payload"))


def reading_payloads(readings: DataFrame) -> DataFrame:
    """Serialise each room reading to the line format that the stream scorer expects."""
    return readings.select(format_room_line().alias("payload"))


def publish(payloads: DataFrame, topic: Topic, output: Output) -> dict[str, DataFrame]:
    """Send each payload as one message, then reconcile message counts by reading the topic back.

    ``receipts`` holds the offset range of each partition and ``delivery`` the number of undelivered
    messages. If sending fails, both are written before the error is re-raised. They count every message that
    arrived during the run, so they are exact only if the topic has no other producers.
    """
    started_at = datetime.now(UTC).replace(tzinfo=None)
    try:
        topic.send(payloads)
    except (PySparkException, Py4JError) as error:
        _build_delivery_report(payloads, topic, started_at, output, str(error))
        raise
    return _build_delivery_report(payloads, topic, started_at, output, None)


def _build_delivery_report(
    payloads: DataFrame,
    topic: Topic,
    started_at: datetime,
    output: Output,
    error: str | None,
) -> dict[str, DataFrame]:
    messages_df = topic.read(payloads.sparkSession, since=started_at)
    partition_stats_df = messages_df.groupBy("topic", "partition_id").agg(
        F.count("*").alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    receipts_df, n_sent = run_concurrently(
        payloads.sparkSession,
        lambda: output.write("receipts", partition_stats_df),
        payloads.count,
    )
    delivery_df = receipts_df.agg(
        F.coalesce(F.sum("n_messages"), F.lit(0)).alias("n_landed")
    ).select(
        count_literal(n_sent).alias("n_sent"),
        "n_landed",
        F.greatest(n_sent - F.col("n_landed"), F.lit(0)).alias("n_failed"),
        F.lit(error).cast("string").alias("error"),
    )
    return {
        "messages": messages_df,
        "receipts": receipts_df,
        "delivery": output.write("delivery", delivery_df),
    }
