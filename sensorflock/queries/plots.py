"""Queries for PCA projections of room readings and plot-ready tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.functions.columns import cluster_name
from sensorflock.operators.model_tables import build_axes_table
from sensorflock.operators.projection import fit_pca_from_z_scores
from sensorflock.operators.sampling import balanced_sample
from sensorflock.plans.rooms import ROOM_Z, plot_points, scale_rooms
from sensorflock.queries.house_models import ROAD_STATES, ROOM_STATES
from sensorflock.queries.inputs import (
    empty_if_no_training_data,
    room_readings,
    read_usable_roads,
)
from sensorflock.sensors import (
    OCCUPIED,
    ROAD_CLASSES,
    ROAD_FEATURES,
    ROOM_FEATURES,
    ROOM_LABEL,
    TEST_SETS,
)

GRID_CELL_SIZE = 0.25
SAMPLES_PER_CLUSTER = 50
_SAMPLE_SEED = 1


@empty_if_no_training_data(
    "axis int, feature string, loading double, axis_variance double, variance_share double"
)
def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two principal components of the standardized training readings."""
    rooms = scale_rooms(room_readings(spark, data_dir), "train")
    return build_axes_table(
        spark, fit_pca_from_z_scores(rooms.train, ROOM_Z), ROOM_FEATURES
    )


@empty_if_no_training_data(
    "dataset string, reading_id bigint, x double, y double, residual double"
)
def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project held-out readings onto the training set's principal components and report reconstruction error."""
    return _projected_test_sets(spark, data_dir, "train").select(
        "dataset", "reading_id", "x", "y", "residual"
    )


@empty_if_no_training_data(
    "dataset string, reading_id bigint, x double, y double, prediction int, class_name string, color string"
)
def occupancy_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample scored points from each test set for a scatter plot."""
    return plot_points(
        ROOM_STATES.transform(_projected_test_sets(spark, data_dir, "own"), ROOM_Z),
        TEST_SETS,
    )


@empty_if_no_training_data(
    "dataset string, cell_x bigint, cell_y bigint, prediction int, n_rows bigint, n_occupied bigint"
)
def pca_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored test readings by dataset, PCA grid cell and prediction."""
    scored = ROOM_STATES.transform(_projected_test_sets(spark, data_dir, "own"), ROOM_Z)
    cell_columns = [
        F.floor(F.col(axis) / GRID_CELL_SIZE).alias(f"cell_{axis}")
        for axis in ("x", "y")
    ]
    return scored.groupBy("dataset", *cell_columns, "prediction").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(ROOM_LABEL) == OCCUPIED).alias("n_occupied"),
    )


def traffic_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a balanced random sample of road readings by cluster, so the minority cluster is visible in plots."""
    scored = ROAD_STATES.transform(
        read_usable_roads(spark, data_dir).select("report_id", *ROAD_FEATURES),
        ROAD_FEATURES,
    )
    return balanced_sample(scored, SAMPLES_PER_CLUSTER, _SAMPLE_SEED).select(
        "prediction",
        "draw_no",
        "cluster_rows",
        cluster_name(ROAD_CLASSES).alias("class_name"),
        "report_id",
        *ROAD_FEATURES,
    )


def _projected_test_sets(spark: SparkSession, data_dir: str, scaling: str) -> DataFrame:
    rooms = scale_rooms(room_readings(spark, data_dir), scaling)
    return fit_pca_from_z_scores(rooms.train, ROOM_Z).transform(rooms.held_out, ROOM_Z)
