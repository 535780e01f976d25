"""Streaming sources of room sensor lines, read from a topic or from log files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.functions.columns import interval_start
from sensorflock.operators.room_lines import parse_keyed_lines
from sensorflock.sources.text_files import number_lines
from sensorflock.streaming.runner import BATCH_SECONDS

MESSAGE_ORIGIN_FIELDS = "partition_id bigint, msg_offset bigint"
_LINE_ORIGIN_FIELDS = "file_id bigint, line_no bigint"


@dataclass(frozen=True)
class Feed:
    """A stream and the parser that converts its micro-batches into keyed records with a ``batch_start``.

    ``origin`` is the DDL schema of the source metadata columns, and ``text`` is the DDL schema of the raw line.
    """

    stream: DataFrame
    parse: Callable[[DataFrame], DataFrame]
    origin: str
    text: str


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages into keyed records, flag invalid ones, and add the ``batch_start`` of their arrival interval.

    Batches are based on broker timestamps rather than Spark triggers, so reruns produce the same batch boundaries.
    """
    return parse_keyed_lines(messages, "payload").withColumn(
        "batch_start", interval_start("arrived_at", BATCH_SECONDS)
    )


def message_feed(messages: DataFrame) -> Feed:
    return Feed(messages, parse_messages, MESSAGE_ORIGIN_FIELDS, "payload binary")


def line_feed(lines: DataFrame) -> Feed:
    """Create a feed from a stream of numbered lines."""
    return Feed(lines, _parse_logged_lines, _LINE_ORIGIN_FIELDS, "line_text string")


def text_feed(text_df: DataFrame) -> Feed:
    """Create a feed from the output of ``stream_text``."""
    origin_ddl = f"{_LINE_ORIGIN_FIELDS}, file_path string"
    return Feed(
        text_df,
        lambda batch_df: _parse_logged_lines(number_lines(batch_df)),
        origin_ddl,
        "line_text string",
    )


def _parse_logged_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines, using processing time as ``batch_start`` because they have no arrival timestamp."""
    return parse_keyed_lines(lines).withColumn("batch_start", F.localtimestamp())
