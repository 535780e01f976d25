"""Run streaming queries and stop them gracefully between micro-batches."""

import math
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Default batch interval and timed run duration.
BATCH_SECONDS = 5
RUN_SECONDS = 240

_POLL_SECONDS = 0.1
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_CONFIG = {
    _STATE_STORE_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Tracking the row count for metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger and stop conditions for a streaming query.

    Without ``every_seconds``, the query processes the data available at startup and then stops.
    With it, the query uses a processing-time trigger and keeps running while the source is idle. It stops on an
    exhausted source only if the caller declares that source ``finite``, such as a closed archive.
    ``stop_after_seconds`` sets a time limit in either mode; the next run resumes from the checkpoint.
    """

    every_seconds: float | None = None
    stop_after_seconds: float | None = None
    finite: bool = False


AVAILABLE_NOW = Schedule()
TIMED_RUN = Schedule(BATCH_SECONDS, RUN_SECONDS)


def run_stream(
    writer: DataStreamWriter, folder: str, schedule: Schedule = AVAILABLE_NOW
) -> None:
    """Run a streaming query with its checkpoint under ``folder``, propagating any query failure."""
    if schedule.every_seconds:
        writer = writer.trigger(
            processingTime=f"{int(schedule.every_seconds * 1000)} milliseconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    timeout_seconds = (
        math.inf if schedule.stop_after_seconds is None else schedule.stop_after_seconds
    )
    deadline = time.monotonic() + timeout_seconds
    query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            if time.monotonic() >= deadline or (schedule.finite and _is_idle(query)):
                _await_current_batch(query)
                break
    finally:
        query.stop()


def append_to_table(
    stream_df: DataFrame, folder: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Append a stream to Parquet with exactly-once semantics across restarts, and return the full table."""
    path = f"{folder}/table"
    run_stream(
        stream_df.writeStream.format("parquet").option("path", path), folder, schedule
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless a provider is already set."""
    unset_keys = [key for key in _ROCKSDB_CONFIG if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _is_idle(query: StreamingQuery) -> bool:
    has_triggered = query.lastProgress is not None
    status = query.status
    return (
        has_triggered
        and not status["isTriggerActive"]
        and not status["isDataAvailable"]
    )


def _await_current_batch(query: StreamingQuery) -> None:
    def get_last_progress_timestamp() -> str | None:
        return (query.lastProgress or {}).get("timestamp")

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return
