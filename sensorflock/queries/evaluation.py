"""Model evaluation queries: label mismatches, cluster quality, outliers and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.functions.columns import with_computed_once
from sensorflock.operators.evaluation import (
    count_mismatches,
    filter_mismatched_rows,
    label_clusters_by_majority,
    compute_pooled_mismatch_rates,
)
from sensorflock.operators.profiles import (
    feature_quantiles,
    profile_clusters,
    compute_silhouettes,
)
from sensorflock.operators.ranking import (
    flag_lowest,
    bottom_n_per_group,
    rank_descending,
)
from sensorflock.operators.scaling import (
    fit_scalers,
    standardize_with_scalers,
    standardize_per_group,
)
from sensorflock.plans.rooms import ROOM_Z
from sensorflock.queries.house_models import (
    FINE_ROAD_STATES,
    ROAD_MIXTURE,
    ROAD_STATES,
    ROAD_STATES_WITH_GRIDLOCK,
    ROOM_STATES,
    UNLABELLED_ROOM_STATES,
)
from sensorflock.queries.inputs import read_usable_roads, read_usable_rooms
from sensorflock.sensors import (
    CONGESTED,
    DATASETS,
    OCCUPIED,
    ROAD_FEATURES,
    ROOM_CLASSES,
    ROOM_FEATURES,
    ROOM_LABEL,
    TEST_SETS,
    TRAIN,
)

OUTLIERS_PER_CLUSTER = 100
ANOMALY_FRACTION = 0.01


def mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out room readings whose prediction differs from their label."""
    scored = ROOM_STATES.transform(
        _scale_per_dataset(spark, data_dir, TEST_SETS), ROOM_Z
    )
    return filter_mismatched_rows(scored).select(
        "dataset", "reading_id", "room_id", "measured_at", ROOM_LABEL, "prediction"
    )


def pooled_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mismatch rate per test set and the pooled rate, weighted by row count."""
    return compute_pooled_mismatch_rates(
        ROOM_STATES.transform(_scale_per_dataset(spark, data_dir, TEST_SETS), ROOM_Z),
        TEST_SETS,
    )


def cluster_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map arbitrary cluster ids to their majority training label and count mismatches on the test sets."""
    scored = UNLABELLED_ROOM_STATES.transform(
        _scale_per_dataset(spark, data_dir, DATASETS), ROOM_Z
    )
    return label_clusters_by_majority(
        scored, UNLABELLED_ROOM_STATES.k, F.col("dataset") == TRAIN, ROOM_CLASSES
    )


def room_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted occupancy and mismatch counts by room and day."""
    scored = _scored_rooms(spark, data_dir).where(
        "room_id IS NOT NULL AND measured_at IS NOT NULL"
    )
    occupied_count = F.count_if(F.col("prediction") == OCCUPIED)
    return scored.groupBy(
        "room_id", F.col("measured_at").cast("date").alias("measured_on")
    ).agg(
        F.count("*").alias("n_rows"),
        occupied_count.alias("predicted_occupied"),
        (occupied_count / F.count("*")).alias("occupied_share"),
        F.count(ROOM_LABEL).alias("n_labelled"),
        count_mismatches(),
    )


def cluster_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and approximate percentiles of each room feature per cluster."""
    return feature_quantiles(_scored_rooms(spark, data_dir), ROOM_FEATURES)


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 room readings in each cluster farthest from its center (likely sensor faults)."""
    score_columns = {
        "cluster_id": F.col("prediction"),
        "closeness": -F.sqrt("squared_distance"),
    }
    key_columns = ["dataset", "reading_id"]
    readings = with_computed_once(_scored_rooms(spark, data_dir), score_columns).select(
        *score_columns, *key_columns, "room_id"
    )
    ranked = bottom_n_per_group(
        readings,
        "cluster_id",
        "closeness",
        key_columns,
        OUTLIERS_PER_CLUSTER,
        "outlier_rank",
    )
    return ranked.select(
        "cluster_id",
        "outlier_rank",
        "dataset",
        "reading_id",
        "room_id",
        F.abs("closeness").alias("distance"),
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, row share, cost and feature means of five fixed traffic clusters, including empty ones."""
    return profile_clusters(
        read_usable_roads(spark, data_dir), ROAD_FEATURES, ROAD_STATES_WITH_GRIDLOCK
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for four fixed traffic clusters."""
    return compute_silhouettes(
        read_usable_roads(spark, data_dir), ROAD_FEATURES, FINE_ROAD_STATES
    )


def gmm_unlikely_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road reading's log density under a fixed GMM and flag the lowest 1% as anomalies."""
    scored = ROAD_MIXTURE.transform(read_usable_roads(spark, data_dir), ROAD_FEATURES)
    densities = scored.select("report_id", "segment_id", *ROAD_FEATURES, "log_density")
    return flag_lowest(densities, "log_density", ANOMALY_FRACTION)


def segment_congestion_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank road segments by their share of congested readings."""
    is_congested = F.col("prediction") == CONGESTED
    segment_stats = (
        ROAD_STATES.transform(read_usable_roads(spark, data_dir), ROAD_FEATURES)
        .groupBy("segment_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_congested).alias("congested_rows"),
            (F.count_if(is_congested) / F.count("*")).alias("congested_share"),
            F.avg(F.when(is_congested, F.col("avg_speed"))).alias("congested_speed"),
        )
    )
    return rank_descending(segment_stats, "congested_share", "congestion_rank")


def _scale_per_dataset(
    spark: SparkSession, data_dir: str, datasets: tuple[str, ...]
) -> DataFrame:
    rooms = read_usable_rooms(spark, data_dir)
    return standardize_with_scalers(
        rooms,
        ROOM_FEATURES,
        "dataset",
        fit_scalers(rooms, ROOM_FEATURES, "dataset", datasets),
    )


def _scored_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize room readings per dataset and score them. Supports any number of datasets."""
    return ROOM_STATES.transform(
        standardize_per_group(
            read_usable_rooms(spark, data_dir), ROOM_FEATURES, "dataset"
        ),
        ROOM_Z,
    )
