"""Detect congestion episodes in each road segment's scored readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflock.sensors import CONGESTED


def find_congestion_episodes(scored_df: DataFrame) -> DataFrame:
    """Return one row per maximal run of congested timestamps in each segment. Time gaps do not end a run.

    A ``measured_at`` timestamp is congested if more than half of its readings are. Runs are computed per day, then
    only each day's first and last runs are merged across days, so no task sorts a high-volume segment's full history.
    """
    by_timestamp = scored_df.where(F.col("measured_at").isNotNull()).groupBy(
        "segment_id", "measured_at"
    )
    initial_runs_df = by_timestamp.agg(
        (2 * F.count_if(F.col("prediction") == CONGESTED) > F.count("*")).alias(
            "congested"
        ),
        F.col("measured_at").cast("date").alias("day"),
        F.col("measured_at").alias("started_at"),
        F.col("measured_at").alias("last_seen_at"),
        F.lit(None).cast("timestamp_ntz").alias("cleared_at"),
        F.count("*").alias("n_rows"),
        F.sum("avg_speed").alias("speed_sum"),
        F.min("avg_speed").alias("min_speed"),
    )
    daily_df = _merge_adjacent_runs(initial_runs_df, ["segment_id", "day"]).drop("day")
    runs_df = daily_df.where(~F.col("at_edge")).unionByName(
        _merge_adjacent_runs(daily_df.where("at_edge"), ["segment_id"])
    )
    mean_speed = (F.col("speed_sum") / F.col("n_rows")).alias("mean_speed")
    return runs_df.where("congested").select(
        "segment_id",
        "started_at",
        "last_seen_at",
        "cleared_at",
        "n_rows",
        mean_speed,
        "min_speed",
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge each open run with the next run if their states match, otherwise close it at the next run's start."""
    window = Window.partitionBy(*partition_cols).orderBy("started_at")
    is_same_state = F.lag("congested").over(window).eqNullSafe(F.col("congested"))
    extends_run = is_same_state & F.lag("cleared_at").over(window).isNull()
    flagged_df = runs_df.withColumns(
        {
            "begins": (~extends_run).cast("long"),
            "cleared_at": F.coalesce("cleared_at", F.lead("started_at").over(window)),
        }
    )
    by_run = flagged_df.withColumn("run", F.sum("begins").over(window)).groupBy(
        *partition_cols, "run", "congested"
    )
    merged_df = by_run.agg(
        F.min("started_at").alias("started_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.max_by("cleared_at", "started_at").alias("cleared_at"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("speed_sum").alias("speed_sum"),
        F.min("min_speed").alias("min_speed"),
    )
    return merged_df.withColumn(
        "at_edge", (F.col("run") == 1) | F.col("cleared_at").isNull()
    ).drop("run")
