"""Store streaming rows partitioned by time interval.

Training processes intervals chronologically, but a stream can deliver rows out of order. Landing the rows first lets
the learner read one interval at a time from its own partitions, and reprocess it when late data arrives.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sensorflock.storage.versioned import VERSION_COLUMN, VersionedTable

INTERVAL = "interval_no"


class IntervalPartition(NamedTuple):
    """The partition directory for one interval within one micro-batch."""

    interval: int
    micro_batch: int
    folder: str


class Progress(NamedTuple):
    """A model's training progress: all intervals through ``interval``, as of micro-batch ``landed``.

    Micro-batches before ``pending`` have no rows for later intervals, so they need not be listed when training resumes.
    """

    interval: int = -(2**62)
    landed: int = -1
    pending: int = 0

    def covers(self, partition: IntervalPartition) -> bool:
        return (
            partition.interval <= self.interval and partition.micro_batch <= self.landed
        )


class IntervalStep(NamedTuple):
    """One interval's partitions and the progress after training on them."""

    parts: list[IntervalPartition]
    progress: Progress


class IntervalLog:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = VersionedTable(
            spark, path, f"{schema}, {INTERVAL} bigint", [INTERVAL]
        )

    def land(self, batch_id: int, df: DataFrame) -> None:
        """Write a micro-batch idempotently, rebalancing by interval so a small interval produces a single file."""
        self._table.commit(
            batch_id, df.select(*self._table.schema.names).hint("rebalance", INTERVAL)
        )

    def parts(self, first_batch_id: int) -> list[IntervalPartition]:
        """List the partitions from micro-batch ``first_batch_id`` onward, sorted by interval."""
        return sorted(
            IntervalPartition(interval, batch_id, path)
            for batch_id in range(first_batch_id, self._table.latest() + 1)
            for interval, path in self._table.partitions(batch_id).items()
        )

    def steps_after(self, progress: Progress) -> list[IntervalStep]:
        """Return the training steps remaining after ``progress``, one per interval."""
        latest_batch_id = self._table.latest()
        unprocessed = [
            part for part in self.parts(progress.pending) if not progress.covers(part)
        ]
        groups = [
            list(parts) for _, parts in groupby(unprocessed, attrgetter("interval"))
        ]
        pending = list(
            accumulate(
                (parts[0].micro_batch for parts in reversed(groups)),
                min,
                initial=latest_batch_id + 1,
            )
        )
        return [
            IntervalStep(
                parts, Progress(parts[0].interval, latest_batch_id, pending[-2 - i])
            )
            for i, parts in enumerate(groups)
        ]

    def read(self, steps: Iterable[IntervalStep]) -> DataFrame:
        return self._table.read_folders(
            [part.folder for step in steps for part in step.parts]
        ).drop(VERSION_COLUMN)


def earliest_new_interval(
    partitions: Sequence[IntervalPartition], progress: Progress
) -> float:
    """Return the earliest interval among partitions landed after ``progress``, or infinity if there are none."""
    return min(
        (part.interval for part in partitions if part.micro_batch > progress.landed),
        default=float("inf"),
    )
