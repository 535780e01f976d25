"""Daily room jobs: retrain a model for each calendar day, and cluster days by their sensor profile."""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.frames import create_small_dataframe
from sensorflock.models import Centers
from sensorflock.operators.clustering import DEFAULT_SEEDS
from sensorflock.operators.evaluation import count_mismatches
from sensorflock.operators.features import filter_valid_rows
from sensorflock.operators.kmeans import fit_kmeans
from sensorflock.operators.profiles import cluster_sizes
from sensorflock.operators.rolling import DAY_COLUMN, fit_daily
from sensorflock.operators.scaling import fit_scaler
from sensorflock.operators.wide import training_vectors, predict_vector_cluster
from sensorflock.plans.rooms import ROOM_Z
from sensorflock.sensors import OCCUPIED, ROOM_FEATURES, ROOM_LABEL
from sensorflock.storage.outputs import Output

TRAINING_DAYS = 7
SLOT_HOURS = 3
_SLOTS = range(24 // SLOT_HOURS)


def refit_daily(
    readings: DataFrame,
    output: Output,
    initial_centers: Centers,
    training_days: int = TRAINING_DAYS,
) -> dict[str, DataFrame]:
    """Score each day with a model trained on the preceding days, from the same ``initial_centers`` (in z-scores).

    Returns the tables ``models`` and ``scored``, partitioned by day, and ``errors`` per day and cluster.
    """
    spark = readings.sparkSession
    dated_df = _filter_timestamped_readings(readings).withColumn(
        DAY_COLUMN, F.col("measured_at").cast("date")
    )
    models, totals = fit_daily(dated_df, ROOM_FEATURES, initial_centers, training_days)
    parameter_rows = [
        (
            day,
            j,
            int(totals.sizes[day_idx, j]),
            feature,
            models.scalers.mean[day_idx, i],
            models.scalers.std[day_idx, i],
            center[i],
        )
        for day_idx, day in enumerate(models.days)
        for (j, center), (i, feature) in product(
            enumerate(models.model.centers[day_idx]), enumerate(ROOM_FEATURES)
        )
    ]
    schema = f"{DAY_COLUMN} date, cluster_id int, train_rows bigint, feature string, mean double, std double, center_z double"
    models_df = output.write(
        "models", create_small_dataframe(spark, parameter_rows, schema), [DAY_COLUMN]
    )
    scored_df = output.write(
        "scored", models.transform(dated_df).hint("rebalance", DAY_COLUMN), [DAY_COLUMN]
    )

    join_keys = [DAY_COLUMN, "cluster_id"]
    grouped = scored_df.groupBy(DAY_COLUMN, F.col("prediction").alias("cluster_id"))
    counts_df = grouped.agg(F.count("*").alias("n_rows"), count_mismatches())
    errors_df = (
        models_df.select(*join_keys, "train_rows")
        .distinct()
        .join(counts_df, join_keys, "left")
        .fillna(0)
    )
    return {
        "models": models_df,
        "scored": scored_df,
        "errors": output.write("errors", errors_df),
    }


def cluster_room_days(
    readings: DataFrame, output: Output, k: int = 2
) -> dict[str, DataFrame]:
    """Cluster room-days by their mean z-scores in each three-hour slot, numbering clusters by ascending light level.

    Returns the tables ``profiles``, ``days`` (scored), ``centers`` (per slot and feature) and ``cluster_sizes``.
    """
    spark = readings.sparkSession
    valid_df = _filter_timestamped_readings(readings).where(
        F.col("room_id").isNotNull()
    )
    scaler, _ = fit_scaler(valid_df, ROOM_FEATURES)
    profiles_df = output.write(
        "profiles", _build_day_profiles(scaler.transform(valid_df, ROOM_FEATURES))
    )
    with training_vectors(
        profiles_df, "profile", len(_SLOTS) * len(ROOM_FEATURES)
    ) as points:
        centers = (
            fit_kmeans(points, k, DEFAULT_SEEDS["kmeans"])
            .padded(k)
            .centers.reshape(k, len(_SLOTS), -1)
        )
    sorted_centers = centers[
        np.argsort(
            centers[..., ROOM_FEATURES.index("light")].sum(axis=1), kind="stable"
        )
    ]
    prediction = predict_vector_cluster(
        "profile", Centers(sorted_centers.reshape(k, -1))
    )
    days_df = output.write(
        "days", profiles_df.withColumn("prediction", prediction).drop("profile")
    )

    raw_centers = scaler.unscale(sorted_centers)
    center_rows = [
        (j, slot * SLOT_HOURS, ROOM_FEATURES[i], z, raw_centers[j, slot, i])
        for (j, slot, i), z in np.ndenumerate(sorted_centers)
    ]
    schema = "cluster_id int, slot_hour int, feature string, center_z double, center_raw double"
    report_builders = {
        "centers": lambda: create_small_dataframe(spark, center_rows, schema),
        "cluster_sizes": lambda: cluster_sizes(days_df, k),
    }
    return {"profiles": profiles_df, "days": days_df} | output.write_all(
        spark, report_builders
    )


def _filter_timestamped_readings(readings: DataFrame) -> DataFrame:
    return filter_valid_rows(readings, ROOM_FEATURES).where(
        F.col("measured_at").isNotNull()
    )


def _build_day_profiles(scaled_df: DataFrame) -> DataFrame:
    """Build a profile vector per room-day, mean-imputing empty slots. Occupancy is reported but is not a feature."""
    slot = F.floor(F.hour("measured_at") / SLOT_HOURS)
    day = F.col("measured_at").cast("date")
    slot_stats_df = scaled_df.groupBy(
        "room_id", day.alias("measured_on"), slot.alias("slot")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(ROOM_LABEL) == OCCUPIED).alias("occupied"),
        F.count(ROOM_LABEL).alias("labelled"),
        F.array(*map(F.avg, ROOM_Z)).alias("means"),
    )
    means_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "means")))
    profile = F.concat(
        *[
            F.coalesce(means_by_slot[slot_idx], F.lit([0.0] * len(ROOM_Z)))
            for slot_idx in _SLOTS
        ]
    )
    return slot_stats_df.groupBy("room_id", "measured_on").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sqrt(F.aggregate(profile, F.lit(0.0), lambda acc, x: acc + x * x)).alias(
            "profile_norm"
        ),
        F.try_divide(F.sum("occupied"), F.sum("labelled")).alias("occupied_share"),
        profile.alias("profile"),
    )
