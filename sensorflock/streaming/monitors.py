"""Running aggregates over a topic. Results are independent of delivery order and micro-batch boundaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflock.functions.columns import interval_start, with_computed_once
from sensorflock.models import Centers
from sensorflock.operators.evaluation import count_mismatches
from sensorflock.operators.room_lines import parse_labelled_lines
from sensorflock.operators.scaling import unpivot_by_feature, feature_moments
from sensorflock.sensors import OCCUPIED, ROOM_FEATURES, ROOM_LABEL
from sensorflock.storage.quarantine import accepted
from sensorflock.storage.upsert import UpsertTable
from sensorflock.storage.versioned import VERSION_COLUMN, VersionedTable
from sensorflock.streaming.feeds import parse_messages
from sensorflock.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    run_stream,
    state_on_disk,
)
from sensorflock.streaming.scoring import PREVIEW_ROWS

_ARRIVAL_ORDER = ("arrived_at", "partition_id", "msg_offset")
_HOUR_SECONDS = 3600
_HOURLY_SCHEMA = "hour_start timestamp_ntz, n_records bigint, predicted_occupied bigint, mismatches bigint"
_UPSERT_PRECEDENCE = ("n_records",)


def monitor_feature_moments(
    messages: DataFrame, folder: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each feature's running ``n_records``, ``mean`` and ``std`` over all valid messages."""
    moments_df = feature_moments(
        accepted(parse_messages(messages)), ROOM_FEATURES
    ).where("n_rows > 0")
    stats_df = unpivot_by_feature(moments_df, ROOM_FEATURES, ["mean", "std"]).select(
        "feature", F.col("n_rows").alias("n_records"), "mean", "std"
    )
    # Counts increase monotonically, so the highest count is the latest and micro-batch replays are idempotent.
    table = UpsertTable(
        messages.sparkSession,
        f"{folder}/table",
        stats_df.schema,
        key="feature",
        precedence=_UPSERT_PRECEDENCE,
    )
    writer = stats_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    run_stream(writer, folder, schedule)
    return table.read()


def monitor_mismatches(
    messages: DataFrame, model: Centers, folder: str, schedule: Schedule = AVAILABLE_NOW
) -> DataFrame:
    """Maintain a model's hourly error rate by measurement time, deduplicating resent payloads.

    Readings are counted however late they arrive, so there is no watermark: the state holds a 32-byte digest of
    every payload seen. State is partitioned evenly by that digest and stored on disk.
    """
    spark = messages.sparkSession
    hourly_table = UpsertTable(
        spark,
        f"{folder}/table",
        _HOURLY_SCHEMA,
        key="hour_start",
        precedence=_UPSERT_PRECEDENCE,
    )

    def upsert_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        if hourly_table.has(batch_id):
            # Force evaluation: Spark commits a micro-batch's state only if its rows are computed.
            batch_df.write.format("noop").mode("append").save()
            return
        counts_df = batch_df.groupBy("hour_start").agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("prediction") == OCCUPIED).alias("predicted_occupied"),
            count_mismatches(),
        )
        sum_exprs = [F.sum(name).alias(name) for name in counts_df.columns[1:]]
        hourly_table.merge(
            hourly_table.read()
            .unionByName(counts_df)
            .groupBy("hour_start")
            .agg(*sum_exprs)
        )

    valid_df = accepted(parse_labelled_lines(messages, "payload"))
    with_hour_df = with_computed_once(
        valid_df, {"hour_start": interval_start("measured_at", _HOUR_SECONDS)}
    )
    scored_df = model.transform(
        with_hour_df.where("hour_start IS NOT NULL"), ROOM_FEATURES
    ).select(
        "hour_start",
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        "prediction",
        ROOM_LABEL,
    )
    with state_on_disk(spark):
        run_stream(
            _deduplicate_stream(scored_df)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_hourly_counts),
            folder,
            schedule,
        )
    return hourly_table.read().withColumn(
        "mismatch_rate", F.col("mismatches") / F.col("n_records")
    )


def monitor_first_predictions(
    messages: DataFrame,
    model: Centers,
    folder: str,
    schedule: Schedule = AVAILABLE_NOW,
    n: int = PREVIEW_ROWS,
) -> DataFrame:
    """Maintain predictions for each batch's first ``n`` valid messages, numbered by ``preview_no``."""
    scored_df = model.transform(accepted(parse_messages(messages)), ROOM_FEATURES)
    scored_df = scored_df.select(
        "batch_start", *_ARRIVAL_ORDER, "record_key", "prediction"
    )
    candidates = VersionedTable(
        messages.sparkSession, f"{folder}/table", scored_df.schema
    )

    def limit_per_batch(df: DataFrame) -> DataFrame:
        # Spark applies the limit in each task before the shuffle, so a large batch shuffles only n rows per task.
        row_number = F.row_number().over(
            Window.partitionBy("batch_start").orderBy(*_ARRIVAL_ORDER)
        )
        return df.withColumn("preview_no", row_number).where(F.col("preview_no") <= n)

    writer = scored_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: candidates.commit(
            batch_id, limit_per_batch(batch_df)
        )
    )
    run_stream(writer, folder, schedule)
    return limit_per_batch(candidates.read_range().drop(VERSION_COLUMN))


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; partial aggregation combines them first.
    ``current_timestamp`` is constant within a micro-batch, so a row is new if its min and max timestamps are equal.
    """
    grouped = stream_df.withColumn("_seen", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )
