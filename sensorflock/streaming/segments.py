"""Streaming jobs over road readings that maintain one state row per segment.

State is stored in a table rather than in keyed streaming state, which would send all rows of a hot segment
to a single task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.frames import double_fields_ddl, create_small_dataframe
from sensorflock.functions.columns import array_literal
from sensorflock.models import ClusterTotals, ForgetfulCenters, Mixture
from sensorflock.models.mixture import MLLIB_DENSITY_FLOOR
from sensorflock.operators.blocks import PointBlock
from sensorflock.operators.features import filter_valid_rows
from sensorflock.operators.group_batches import STAGE, States
from sensorflock.operators.per_group import MAX_TASK_ROWS, fit_groups
from sensorflock.sensors import ROAD_FEATURES
from sensorflock.sources.tables import BATCH_BYTES
from sensorflock.storage import filesystem
from sensorflock.storage.upsert import UpsertTable, deduplicate_by_key
from sensorflock.storage.versioned import VERSION_COLUMN, VersionedTable
from sensorflock.streaming.intervals import (
    INTERVAL,
    IntervalLog,
    Progress,
    IntervalStep,
    earliest_new_interval,
)
from sensorflock.streaming.runner import AVAILABLE_NOW, Schedule, run_stream

_SEGMENT = "segment_id"
_RECENCY = ("measured_at", "received_at", "report_id", *ROAD_FEATURES)

# A segment's latest day can still receive data, so its totals are stored with the prior model used to compute them.
_MODELS = (
    f"{_SEGMENT} bigint, commit_no bigint, n_records array<double>, weights array<double>, "
    "centers array<array<double>>, open_day double, open_totals array<array<double>>, "
    "prior_weights array<double>, prior_centers array<array<double>>"
)
_READINGS = f"{_SEGMENT} bigint, {double_fields_ddl(ROAD_FEATURES)}"
_COMMITS = f"table_version bigint, {INTERVAL} bigint, landed bigint, pending bigint"


def track_segment_states(
    readings: DataFrame,
    mixture: Mixture,
    folder: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each segment's latest reading by measurement time, along with its mixture probabilities."""

    def score_readings(rows: DataFrame) -> DataFrame:
        return mixture.transform(rows, ROAD_FEATURES, MLLIB_DENSITY_FLOOR)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not state_table.has(batch_id):
            state_table.merge(
                score_readings(deduplicate_by_key(batch_df, _SEGMENT, _RECENCY))
            )

    valid_df = (
        filter_valid_rows(readings, ROAD_FEATURES)
        .where("measured_at IS NOT NULL")
        .select(_SEGMENT, *_RECENCY)
    )
    state_table = UpsertTable(
        valid_df.sparkSession,
        f"{folder}/table",
        score_readings(valid_df).schema,
        key=_SEGMENT,
        precedence=_RECENCY,
    )
    run_stream(valid_df.writeStream.foreachBatch(upsert_batch), folder, schedule)
    return state_table.read()


class SegmentLearner:
    """Train a streaming k-means model with decay for each segment, treating each arrival day as one batch.

    Clusters are never split. Readings are logged by arrival day. New readings for the latest day are added to its
    totals. Late data for an earlier day rolls the models back to a commit that had not advanced past that day, and
    subsequent readings are replayed. Results are thus independent of micro-batch boundaries, delivery order and restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: ForgetfulCenters,
        max_task_rows: int = MAX_TASK_ROWS,
        bytes_per_commit: int = BATCH_BYTES,
    ):
        self.folder = folder
        self._spark = spark
        self._start = start
        self._max_task_rows = max_task_rows
        self._bytes_per_commit = bytes_per_commit
        self._log = IntervalLog(spark, f"{folder}/readings", _READINGS)
        self._table = UpsertTable(
            spark, f"{folder}/table", _MODELS, key=_SEGMENT, precedence=["commit_no"]
        )
        self._commits = VersionedTable(spark, f"{folder}/commits", _COMMITS)

    def run(self, readings: DataFrame, schedule: Schedule = AVAILABLE_NOW) -> None:
        """Consume a stream. When draining a backlog, log all of it first so out-of-order data causes no retraining."""
        on_batch = self.learn if schedule.every_seconds else self.land
        run_stream(readings.writeStream.foreachBatch(on_batch), self.folder, schedule)
        self.catch_up()

    def learn(self, readings: DataFrame, batch_id: int) -> None:
        self.land(readings, batch_id)
        self.catch_up()

    def land(self, readings: DataFrame, batch_id: int) -> None:
        feature_cols = {name: F.col(name).cast("double") for name in ROAD_FEATURES}
        arrival_day = F.unix_date(F.col("received_at").cast("date"))
        valid_df = filter_valid_rows(readings, ROAD_FEATURES).where(
            arrival_day.isNotNull()
        )
        self._log.land(
            batch_id, valid_df.withColumns(feature_cols | {INTERVAL: arrival_day})
        )

    def catch_up(self) -> None:
        """Train on all pending logged readings, committing at a day boundary after every ``bytes_per_commit`` bytes."""
        version, progress = self._last_valid_commit()
        for steps in self._in_portions(self._log.steps_after(progress)):
            commit_no = self._commits.latest() + 1
            readings = self._log.read(steps).withColumnRenamed(INTERVAL, STAGE)
            updated_models = self._learned(readings, self._table.read(as_of=version))
            version = self._table.merge(
                updated_models.withColumn("commit_no", F.lit(commit_no)), onto=version
            )
            self._commits.commit(
                commit_no,
                create_small_dataframe(
                    self._spark, [(version, *steps[-1].progress)], _COMMITS
                ),
            )

    def models(self) -> DataFrame:
        """Return one row per segment and cluster with its training record count, weight and center."""
        cluster_id = F.col("cluster_id")
        clusters = self._table.read().select(
            "*", F.posexplode("centers").alias("cluster_id", "center")
        )
        return clusters.select(
            _SEGMENT,
            cluster_id,
            F.col("n_records")[cluster_id].cast("bigint").alias("n_records"),
            F.col("weights")[cluster_id].alias("weight"),
            *[F.col("center")[i].alias(name) for i, name in enumerate(ROAD_FEATURES)],
        )

    def _last_valid_commit(self) -> tuple[int, Progress]:
        """Return the table version and progress of the latest commit not invalidated by late data for an earlier day."""
        for commits in self._commits.read_backwards():
            rows = sorted(commits.collect(), key=lambda row: -row[VERSION_COLUMN])
            parts = self._log.parts(rows[-1].landed + 1)
            for row in rows:
                progress = Progress(row[INTERVAL], row.landed, row.pending)
                if progress.interval <= earliest_new_interval(parts, progress):
                    return row.table_version, progress
        return -1, Progress()

    def _in_portions(
        self, steps: Sequence[IntervalStep]
    ) -> Iterator[list[IntervalStep]]:
        chunk, chunk_bytes = [], 0
        for step in steps:
            chunk.append(step)
            chunk_bytes += sum(
                filesystem.size(self._spark, part.folder) for part in step.parts
            )
            if chunk_bytes >= self._bytes_per_commit or step is steps[-1]:
                yield chunk
                chunk, chunk_bytes = [], 0

    def _learned(self, rows: DataFrame, stored_models: DataFrame) -> DataFrame:
        """Return updated models for the segments in ``rows``. No row may predate its segment's open day."""
        days = F.sort_array(F.collect_set(STAGE)).cast("array<double>")
        daily_counts = rows.groupBy(_SEGMENT, STAGE).count().groupBy(_SEGMENT)
        segment_stats = daily_counts.agg(
            F.sum("count").alias("n_rows"), days.alias("days"), F.lit(0).alias("step")
        )
        model_cols = [
            F.coalesce(name, array_literal(default)).alias(name)
            for name, default in self._new_model().items()
        ]
        first_day = F.col("days")[0].alias(STAGE)
        initial_states = segment_stats.join(stored_models, _SEGMENT, "left").select(
            *segment_stats.columns, first_day, *model_cols
        )
        routine = _DailyUpdateRoutine(
            self._start.k * (len(ROAD_FEATURES) + 2), self._start.decay
        )
        return fit_groups(
            rows,
            initial_states,
            _SEGMENT,
            [*ROAD_FEATURES, STAGE],
            routine,
            self._max_task_rows,
        )

    def _new_model(self) -> States:
        return {
            "n_records": np.zeros(self._start.k),
            "weights": self._start.weights,
            "centers": self._start.centers,
            "open_day": np.float64("-inf"),
            "open_totals": ClusterTotals.of_nothing(self._start.centers).table,
            "prior_weights": self._start.weights,
            "prior_centers": self._start.centers,
        }


@dataclass(frozen=True)
class _DailyUpdateRoutine:
    """Update each segment's model with one of its ``days`` per pass. Input columns are the features, then the day."""

    totals_size: int
    decay: float

    def totals(self, states: States, tiles: PointBlock) -> np.ndarray:
        feature_block = PointBlock(tiles.values[..., :-1], tiles.weights)
        return feature_block.cluster_totals([self._prior(states)])[0].table.reshape(
            -1, self.totals_size
        )

    def advance(self, states: States, totals: np.ndarray) -> States:
        day, prior = states[STAGE], self._prior(states)
        new_totals = ClusterTotals(totals.reshape(states["open_totals"].shape))
        day_totals = (
            new_totals.table
            + states["open_totals"] * (day == states["open_day"])[:, None, None]
        )
        updated = prior.learned(ClusterTotals(day_totals))
        step = states["step"] + 1
        next_day = np.pad(states["days"], [(0, 0), (0, 1)], constant_values=np.nan)[
            np.arange(len(step)), step
        ]
        return {
            "n_records": states["n_records"] + new_totals.sizes,
            "weights": updated.weights,
            "centers": updated.centers,
            "open_day": day,
            "open_totals": day_totals,
            "prior_weights": prior.weights,
            "prior_centers": prior.centers,
            "step": step,
            STAGE: next_day,
            "done": np.isnan(next_day),
        }

    def _prior(self, states: States) -> ForgetfulCenters:
        """Return each segment's model as of the start of its current day."""
        is_new_day = states[STAGE] > states["open_day"]
        centers = np.where(
            is_new_day[:, None, None], states["centers"], states["prior_centers"]
        )
        weights = np.where(
            is_new_day[:, None], states["weights"], states["prior_weights"]
        )
        return ForgetfulCenters(centers, self.decay, weights)
