"""Queries that score readings with predefined or saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.models.mixture import MLLIB_DENSITY_FLOOR
from sensorflock.operators.backfill import split_by_time
from sensorflock.operators.imputation import impute_missing
from sensorflock.plans.roads import export_by_cluster, scored_reports, upsert_scored
from sensorflock.plans.rooms import score_with_features
from sensorflock.plans.saved_models import score_with_saved, train_room_models
from sensorflock.queries.house_models import (
    FINE_ROAD_STATES,
    ROAD_MIXTURE,
    ROAD_STATES,
    ROAD_TREE,
)
from sensorflock.queries.inputs import (
    ROOM_Z_FIELDS,
    empty_if_no_training_data,
    road_readings,
    room_readings,
    read_usable_roads,
)
from sensorflock.sensors import CONGESTED, ROAD_FEATURES, TEST_SETS
from sensorflock.storage.outputs import Output
from sensorflock.storage.scratch import scratch_path

BACKFILL_LOADS = 2


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each road reading to the nearest of four predefined centers, or null if any feature is null."""
    scored_df = FINE_ROAD_STATES.transform(
        road_readings(spark, data_dir), ROAD_FEATURES
    )
    return scored_df.select(
        "report_id", *ROAD_FEATURES, "prediction", "squared_distance"
    )


def bisecting_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each road reading to a leaf by traversing a predefined bisecting k-means tree."""
    scored_df = ROAD_TREE.transform(read_usable_roads(spark, data_dir), ROAD_FEATURES)
    return scored_df.select(
        "report_id", *ROAD_FEATURES, "prediction", "squared_distance"
    )


def gmm_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each road reading's posteriors under a predefined GMM. Extreme outliers get 0.5 for each state."""
    scored_df = ROAD_MIXTURE.transform(
        read_usable_roads(spark, data_dir), ROAD_FEATURES, MLLIB_DENSITY_FLOOR
    )
    return scored_df.select(
        "report_id", *ROAD_FEATURES, "probability_0", "probability_1", "prediction"
    )


def gmm_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each road reading's missing features and predict its state with a predefined GMM."""
    imputed_df = impute_missing(
        road_readings(spark, data_dir), ROAD_FEATURES, ROAD_MIXTURE
    )
    return imputed_df.select(
        "report_id",
        "segment_id",
        "n_missing",
        *ROAD_FEATURES,
        "probability_1",
        "prediction",
    )


@empty_if_no_training_data(
    f"dataset string, reading_id bigint, {ROOM_Z_FIELDS}, occupancy int, kmeans_prediction int, gmm_prediction int"
)
def occupancy_scored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores, label, and k-means and GMM predictions for each held-out room reading."""
    return score_with_features(
        room_readings(spark, data_dir), Output.scratch(spark, "scored_features")
    )["scored"]


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the congested road readings from an export partitioned by cluster."""
    exported_df = export_by_cluster(
        road_readings(spark, data_dir), ROAD_STATES, scratch_path(spark, "clusters")
    )
    return exported_df.where(F.col("prediction") == CONGESTED).select(
        "report_id",
        "segment_id",
        "measured_at",
        *ROAD_FEATURES,
        "sensor_status",
        "remark",
        "prediction",
        "class_name",
    )


@empty_if_no_training_data(
    "algorithm string, dataset string, reading_id bigint, prediction int"
)
def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload all three models, then score the held-out room readings with each."""
    readings_df = room_readings(spark, data_dir)
    output = Output.scratch(spark, "room_models")
    train_room_models(readings_df, output)
    scored_df = score_with_saved(
        readings_df.where(F.col("dataset").isin(*TEST_SETS)), output.folder
    )
    return scored_df.select("algorithm", "dataset", "reading_id", "prediction")


def scored_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scored road reports in batches and return the latest revision of each report."""
    table = scored_reports(spark, scratch_path(spark, "scored_reports"))
    for batch_df in split_by_time(
        road_readings(spark, data_dir), "received_at", BACKFILL_LOADS
    ):
        upsert_scored(batch_df, ROAD_STATES, table)
    return table.read()
