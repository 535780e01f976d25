"""Streaming k-means over a topic.

The model is global, so keyed streaming state would send every row to a single task. Instead, each micro-batch
is written out partitioned by arrival interval. The executors then aggregate one interval at a time by cluster,
and the resulting model versions are committed to the model history.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import batched, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.frames import double_fields_ddl, create_small_dataframe
from sensorflock.functions import algebra
from sensorflock.functions.columns import EPOCH, timestamp_ntz_literal
from sensorflock.operators.totals import cluster_totals
from sensorflock.sensors import ROOM_FEATURES
from sensorflock.storage.quarantine import REASON_COLUMN
from sensorflock.storage.versioned import VERSION_COLUMN, VersionedTable
from sensorflock.streaming.feeds import MESSAGE_ORIGIN_FIELDS, parse_messages
from sensorflock.streaming.history import ModelHistory, ModelVersion
from sensorflock.streaming.intervals import (
    INTERVAL,
    IntervalLog,
    IntervalStep,
    earliest_new_interval,
)
from sensorflock.streaming.runner import (
    BATCH_SECONDS,
    AVAILABLE_NOW,
    Schedule,
    run_stream,
)

# An interruption loses at most this many intervals of training. Also bounds the versions held in memory and broadcast.
INTERVALS_PER_COMMIT = 16

_IDENTITY = f"{MESSAGE_ORIGIN_FIELDS}, record_key double"
_RECORDS = f"{_IDENTITY}, batch_start timestamp_ntz, valid boolean, {double_fields_ddl(ROOM_FEATURES)}"
_PREDICTIONS = f"{_IDENTITY}, prediction int, squared_distance double, batch_start timestamp_ntz, {INTERVAL} bigint"


class TopicLearner:
    """Trains incrementally on a topic, one clock-aligned arrival interval at a time.

    A message is always assigned to its arrival interval. A late message triggers retraining from that interval
    onward, and the new versions and predictions supersede the old ones. Results are therefore independent of
    micro-batch boundaries, delivery order and restarts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, keep_predictions: bool = False
    ):
        self.folder = folder
        self.history = ModelHistory(spark, f"{folder}/model")
        self._log = IntervalLog(spark, f"{folder}/records", _RECORDS)
        self._keep_predictions = keep_predictions
        self._predictions = VersionedTable(
            spark, f"{folder}/predictions", _PREDICTIONS, [INTERVAL]
        )

    @property
    def started(self) -> bool:
        return self.history.has(0)

    def start(self, *versions: ModelVersion) -> None:
        """Commit the initial model versions. This is a no-op if the learner is already initialized."""
        self.history.commit(0, versions)

    def run(
        self,
        messages: DataFrame,
        schedule: Schedule = AVAILABLE_NOW,
        max_intervals: int | None = None,
    ) -> None:
        """Train on a stream. An available-now run lands the backlog first to avoid retraining on out-of-order data."""
        on_batch = self.learn if schedule.every_seconds else self.land
        run_stream(messages.writeStream.foreachBatch(on_batch), self.folder, schedule)
        self.catch_up(max_intervals)

    def learn(self, messages: DataFrame, batch_id: int) -> None:
        self.land(messages, batch_id)
        self.catch_up()

    def land(self, messages: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently. Invalid messages are kept, as their interval still counts as a batch."""
        epoch_seconds = F.timestamp_diff(
            "SECOND", timestamp_ntz_literal(EPOCH), F.col("batch_start")
        )
        columns = {
            "valid": F.col(REASON_COLUMN).isNull(),
            INTERVAL: F.floor(epoch_seconds / BATCH_SECONDS),
        }
        self._log.land(batch_id, parse_messages(messages).withColumns(columns))

    def catch_up(self, max_intervals: int | None = None) -> None:
        """Train on all pending intervals, or stop after ``max_intervals`` and leave the rest for the next call."""
        current = self.history.latest()
        earliest_interval = earliest_new_interval(
            self._log.parts(current.progress.landed + 1), current.progress
        )
        if earliest_interval <= current.progress.interval:
            current = self.history.latest_before(earliest_interval)
        for steps in batched(
            self._log.steps_after(current.progress)[:max_intervals],
            INTERVALS_PER_COMMIT,
        ):
            current = self._learn_and_commit(current, steps)

    def predictions(self) -> DataFrame:
        """Return each processed valid message's cluster, predicted by the first model before training on its batch."""
        latest_paths, last_trained_interval = (
            {},
            self.history.latest().progress.interval,
        )
        for version in range(self._predictions.latest() + 1):
            latest_paths |= self._predictions.partitions(version)
        paths = [
            path
            for interval, path in latest_paths.items()
            if interval <= last_trained_interval
        ]
        return self._predictions.read_folders(paths).drop(VERSION_COLUMN, INTERVAL)

    def _learn_and_commit(
        self, current: ModelVersion, steps: Sequence[IntervalStep]
    ) -> ModelVersion:
        versions = [current]
        for step in steps:
            totals = cluster_totals(
                self._log.read([step]).where("valid"),
                ROOM_FEATURES,
                versions[-1].models,
            )
            batch_start = EPOCH + timedelta(
                seconds=step.progress.interval * BATCH_SECONDS
            )
            versions.append(versions[-1].after(batch_start, totals, step.progress))
        if self._keep_predictions:
            scored_df = _score_before_update(
                self._log.read(steps).where("valid"), versions
            )
            self._predictions.commit(self._predictions.latest() + 1, scored_df)
        self.history.append(versions[1:])
        return versions[-1]


def _score_before_update(
    records: DataFrame, versions: Sequence[ModelVersion]
) -> DataFrame:
    model = versions[0].models[0]
    center_columns = algebra.parameter_names("_center", model.centers.shape)
    centers_df = create_small_dataframe(
        records.sparkSession,
        [
            (updated.batch_start, *previous.models[0].centers.flat)
            for previous, updated in pairwise(versions)
        ],
        f"batch_start timestamp_ntz, {double_fields_ddl(center_columns.flat)}",
    )
    joined_df = records.join(F.broadcast(centers_df), "batch_start")
    return algebra.apply_steps(
        joined_df, model.steps(algebra.coordinates(ROOM_FEATURES), center_columns)
    )
