"""Score a feed with a frozen model and produce per-batch reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.frames import as_struct, double_fields_ddl, run_concurrently
from sensorflock.functions.columns import array_literal
from sensorflock.models import Centers
from sensorflock.sensors import ROOM_FEATURES
from sensorflock.storage.quarantine import (
    QUARANTINED,
    REASON_COLUMN,
    ValidationResult,
    flagged,
)
from sensorflock.storage.versioned import VERSION_COLUMN, VersionedTable
from sensorflock.streaming.feeds import Feed
from sensorflock.streaming.runner import AVAILABLE_NOW, Schedule, run_stream

PREVIEW_ROWS = 10

_REPORT_SCHEMA = f"batch_start timestamp_ntz, cluster_id int, n_records bigint, n_invalid bigint, {double_fields_ddl(ROOM_FEATURES)}"

# Called with the name and DataFrame of each micro-batch's report and preview.
BatchCallback = Callable[[str, DataFrame], None]


class FeedScorer:
    """Scores each micro-batch and writes the results to three tables under one directory.

    ``records`` holds predictions, with invalid lines quarantined separately. ``reports`` holds per-cluster counts
    and centres. Both are partitioned by ``batch_start``. ``previews`` holds the first few predictions.
    Read methods start at micro-batch ``since`` and skip file listing for earlier ones.
    """

    def __init__(
        self,
        feed: Feed,
        model: Centers,
        folder: str,
        watcher: BatchCallback | None = None,
    ):
        spark = feed.stream.sparkSession
        self.feed = feed
        self.model = model
        self.folder = folder
        self._watcher = watcher
        self._origin = as_struct(feed.origin).names
        self._text = as_struct(feed.text).names
        scored_schema = f"batch_start timestamp_ntz, {feed.origin}, record_key double, prediction int"
        records_schema = f"{scored_schema}, {REASON_COLUMN} string, field_no int, {feed.text}, {QUARANTINED} boolean"
        self._records = VersionedTable(
            spark, f"{folder}/records", records_schema, [QUARANTINED, "batch_start"]
        )
        self._reports = VersionedTable(
            spark, f"{folder}/reports", _REPORT_SCHEMA, ["batch_start"]
        )
        self._previews = VersionedTable(spark, f"{folder}/previews", scored_schema)

    def run(self, schedule: Schedule = AVAILABLE_NOW) -> None:
        run_stream(
            self.feed.stream.writeStream.foreachBatch(self.score), self.folder, schedule
        )

    def score(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score and write one micro-batch, skipping writes already committed by an earlier attempt."""
        scored_df = self.model.transform(self.feed.parse(batch_df), ROOM_FEATURES)
        records_df = flagged(scored_df, self._text).select(*self._records.schema.names)
        # Rebalance by the partition columns so the file count depends on data size, not on the number of input tasks.
        self._records.commit(
            batch_id, records_df.hint("rebalance", *self._records.partition_by)
        )
        stored_df = self._records.read(batch_id)
        preview_df = (
            ValidationResult.of(stored_df)
            .accepted.orderBy(self._origin)
            .limit(PREVIEW_ROWS)
        )
        run_concurrently(
            stored_df.sparkSession,
            lambda: self._reports.commit(batch_id, self._report(stored_df)),
            lambda: self._previews.commit(batch_id, preview_df),
        )
        if self._watcher:
            self._watcher("report", self._reports.read(batch_id))
            self._watcher("preview", self._previews.read(batch_id))

    def predictions(self, since: int = 0) -> DataFrame:
        records = ValidationResult.of(self._records.read_range(since))
        return records.accepted.select(*self._origin, "record_key", "prediction")

    def rejected(self, since: int = 0) -> DataFrame:
        records = ValidationResult.of(self._records.read_range(since))
        return records.rejected.select(
            *self._origin, REASON_COLUMN, "field_no", *self._text
        )

    def previews(self, since: int = 0) -> DataFrame:
        return self._previews.read_range(since).withColumnRenamed(
            VERSION_COLUMN, "micro_batch"
        )

    def reports_by_batch(self, since: int = 0) -> DataFrame:
        """Return one row per ``batch_start`` and cluster, aggregated across micro-batches."""
        return _aggregate_reports(self._reports.read_range(since), "batch_start")

    def reports_by_trigger(self, since: int = 0) -> DataFrame:
        """Return one row per ``micro_batch`` and cluster."""
        return _aggregate_reports(
            self._reports.read_range(since).withColumnRenamed(
                VERSION_COLUMN, "micro_batch"
            ),
            "micro_batch",
        )

    def _report(self, stored_df: DataFrame) -> DataFrame:
        is_invalid = F.col(QUARANTINED)
        cluster_sizes = F.array(
            *[
                F.count_if(~is_invalid & (F.col("prediction") == j))
                for j in range(self.model.k)
            ]
        )
        center = array_literal(self.model.centers)[F.col("cluster_id")]
        return (
            stored_df.groupBy("batch_start")
            .agg(
                cluster_sizes.alias("sizes"), F.count_if(is_invalid).alias("n_invalid")
            )
            .select(
                "batch_start",
                "n_invalid",
                F.posexplode("sizes").alias("cluster_id", "n_records"),
            )
            .withColumns({name: center[i] for i, name in enumerate(ROOM_FEATURES)})
        )


def _aggregate_reports(reports_df: DataFrame, group_key: str) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("n_records", "n_invalid")]
    return reports_df.groupBy(group_key, "cluster_id").agg(
        *sum_exprs, *[F.max(name).alias(name) for name in ROOM_FEATURES]
    )
