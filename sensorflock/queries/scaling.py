"""Feature statistics, z-scores and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.operators.drift import compute_drift
from sensorflock.operators.scaling import (
    unpivot_by_feature,
    feature_moments,
    fit_scaler,
    standardize_per_group,
)
from sensorflock.plans.roads import ROAD_Z
from sensorflock.plans.rooms import ROOM_Z
from sensorflock.queries.inputs import (
    ROOM_Z_FIELDS,
    empty_if_no_training_data,
    read_usable_roads,
    read_usable_rooms,
)
from sensorflock.sensors import ROAD_FEATURES, ROOM_FEATURES, TRAIN


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample standard deviation of each room feature per dataset."""
    moments = feature_moments(
        read_usable_rooms(spark, data_dir), ROOM_FEATURES, ["dataset"]
    )
    return unpivot_by_feature(moments, ROOM_FEATURES, ["mean", "std"]).select(
        "dataset", "feature", "n_rows", "mean", "std"
    )


@empty_if_no_training_data(f"dataset string, reading_id bigint, {ROOM_Z_FIELDS}")
def standardize_by_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all room readings using training set statistics, so drift remains visible."""
    rooms = read_usable_rooms(spark, data_dir)
    scaler, _ = fit_scaler(rooms.where(F.col("dataset") == TRAIN), ROOM_FEATURES)
    return scaler.transform(rooms, ROOM_FEATURES).select(
        "dataset", "reading_id", *ROOM_Z
    )


def standardize_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize room readings within each dataset."""
    scaled = standardize_per_group(
        read_usable_rooms(spark, data_dir), ROOM_FEATURES, "dataset"
    )
    return scaled.select("dataset", "reading_id", *ROOM_Z)


def standardize_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize road readings within each segment, so different roads are comparable."""
    scaled = standardize_per_group(
        read_usable_roads(spark, data_dir), ROAD_FEATURES, "segment_id"
    )
    return scaled.select("report_id", "segment_id", *ROAD_Z)


@empty_if_no_training_data(
    "dataset string, feature string, n_rows bigint, mean_shift double, std_ratio double, n_outside bigint"
)
def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature drift of each non-training dataset relative to the training set."""
    return compute_drift(
        read_usable_rooms(spark, data_dir), ROOM_FEATURES, "dataset", TRAIN
    )
