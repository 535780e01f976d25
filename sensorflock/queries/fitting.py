"""Queries that fit models and return them as DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.errors import NoTrainingData
from sensorflock.frames import create_small_dataframe
from sensorflock.functions.columns import array_literal, count_literal
from sensorflock.models import ClusterTotals
from sensorflock.operators.bisecting import fit_bisecting
from sensorflock.operators.clustering import (
    DEFAULT_SEEDS,
    Clustering,
    fit_all_algorithms,
)
from sensorflock.operators.group_models import (
    fit_kmeans_per_group,
    fit_mixture_per_group,
)
from sensorflock.operators.kmeans import refine_centers
from sensorflock.operators.mixtures import fit_mixtures, refine_mixtures
from sensorflock.operators.model_tables import (
    build_centers_table,
    build_clusters_table,
    build_mixtures_table,
    build_tree_table,
)
from sensorflock.operators.points import training_points
from sensorflock.operators.scaling import fit_scaler
from sensorflock.operators.scoring import score_with_models
from sensorflock.operators.totals import cluster_totals
from sensorflock.plans.live import TOPIC_DECAY, warm_start
from sensorflock.plans.roads import ROAD_Z, road_points
from sensorflock.plans.rooms import ROOM_Z, scale_rooms
from sensorflock.queries.house_models import (
    INITIAL_ROAD_LEVELS,
    INITIAL_ROOM_MIXTURE,
    ROOM_STATES,
    INITIAL_SEGMENT_MIXTURE,
)
from sensorflock.queries.inputs import (
    ROAD_Z_FIELDS,
    ROOM_FIELDS,
    empty_if_no_training_data,
    history_lines,
    road_readings,
    room_readings,
    read_usable_roads,
    read_usable_rooms,
)
from sensorflock.sensors import ROAD_FEATURES, ROOM_FEATURES, ROOM_LABEL, TRAIN
from sensorflock.storage.scratch import scratch_path
from sensorflock.streaming.history import ModelHistory

TREE_LEVELS = 3
SEGMENT_RIDGE = 0.01
SAMPLE_FRACTION = 0.1
MIN_SAMPLE_ROWS = 1000
_SAMPLE_SEED = 1

_SUMMARY_SCHEMA = (
    f"algorithm string, k int, cluster_id int, n_rows bigint, {ROOM_FIELDS}"
)
_MIXTURE_SCHEMA = (
    "component int, feature_i string, feature_j string, weight double, mean_i double, covariance double, "
    "log_likelihood double"
)


@empty_if_no_training_data(
    "cluster_id int, feature string, center_z double, center_raw double, n_rows bigint, cluster_cost double, "
    "train_rows bigint"
)
def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the room training set and return scaled and raw centers with cluster sizes and costs."""
    rooms = scale_rooms(room_readings(spark, data_dir), "train")
    with training_points(rooms.train, ROOM_Z) as points:
        model = Clustering("kmeans").fit(points)
        (totals,) = points.cluster_totals([model])
    return build_centers_table(
        spark, model, ROOM_FEATURES, rooms.scalers[TRAIN]
    ).withColumns(
        {
            "n_rows": array_literal(totals.sizes)[F.col("cluster_id")].cast("bigint"),
            "cluster_cost": array_literal(totals.costs)[F.col("cluster_id")],
            "train_rows": count_literal(points.n_rows),
        }
    )


@empty_if_no_training_data(_SUMMARY_SCHEMA)
def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each algorithm on the room training set and return its k, cluster sizes and unscaled centers."""
    rooms = scale_rooms(room_readings(spark, data_dir), "train")
    with training_points(rooms.train, ROOM_Z) as points:
        models = fit_all_algorithms(points)
        counts = (
            score_with_models(points.rows, models, ROOM_Z, "algorithm")
            .groupBy("algorithm", "prediction")
            .count()
        )
        sizes = {
            (algorithm, cluster_id): size
            for algorithm, cluster_id, size in counts.collect()
        }
    rows = [
        (algorithm, model.k, cluster_id, sizes.get((algorithm, cluster_id), 0), *center)
        for algorithm, model in models.items()
        for cluster_id, center in enumerate(rooms.scalers[TRAIN].unscale(model.centers))
    ]
    return create_small_dataframe(spark, rows, _SUMMARY_SCHEMA)


def kmeans_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means from fixed initial centers for light, busy and jammed traffic, preserving cluster ids."""
    try:
        with road_points(road_readings(spark, data_dir)) as (points, _):
            ((model, iterations),) = refine_centers(points, [INITIAL_ROAD_LEVELS])
            (totals,) = points.cluster_totals([model])
    except NoTrainingData:
        model, iterations, totals = (
            INITIAL_ROAD_LEVELS,
            1,
            ClusterTotals.of_nothing(INITIAL_ROAD_LEVELS.centers),
        )
    return build_clusters_table(spark, model, totals, ROAD_Z).withColumn(
        "rounds", F.lit(iterations)
    )


@empty_if_no_training_data(
    f"cluster_id int, {ROAD_Z_FIELDS}, n_rows bigint, cluster_cost double, sample_rows bigint, total_rows bigint"
)
def kmeans_sampled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on a random sample of road readings to reduce training time, then evaluate on all readings."""
    roads = read_usable_roads(spark, data_dir)
    scaler, n_rows = fit_scaler(roads, ROAD_FEATURES)
    sample = roads.sample(
        min(1.0, max(SAMPLE_FRACTION, MIN_SAMPLE_ROWS / n_rows)), _SAMPLE_SEED
    )
    with training_points(sample, ROAD_FEATURES, merge_copies=True) as points:
        model = Clustering("kmeans").fit(points.scaled(scaler))
    (totals,) = cluster_totals(scaler.transform(roads, ROAD_FEATURES), ROAD_Z, [model])
    return build_clusters_table(spark, model, totals, ROAD_Z).withColumns(
        {
            "sample_rows": count_literal(points.n_rows),
            "total_rows": count_literal(n_rows),
        }
    )


@empty_if_no_training_data(
    f"cluster_id int, weight double, {ROOM_FIELDS}, history_rows bigint"
)
def kmeans_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit and return the initial streaming model: k-means centers of the unscaled history, each with weight 1."""
    output_dir = scratch_path(spark, "bootstrap")
    initial_state, warm_state = warm_start(
        history_lines(spark, data_dir), output_dir, TOPIC_DECAY
    )
    model_history = ModelHistory(spark, f"{output_dir}/model")
    model_history.commit(0, [initial_state])
    history_rows = count_literal(warm_state.batches[0].sizes.sum()).alias(
        "history_rows"
    )
    return model_history.table(ROOM_FEATURES).select(
        "cluster_id", "weight", *ROOM_FEATURES, history_rows
    )


def kmeans_per_room(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means per room and return the empty and occupied centers with cluster sizes and mismatch counts."""
    return fit_kmeans_per_group(
        read_usable_rooms(spark, data_dir),
        "room_id",
        ROOM_FEATURES,
        ROOM_LABEL,
        ROOM_STATES,
    )


@empty_if_no_training_data(
    f"node_id int, is_leaf boolean, {ROAD_Z_FIELDS}, n_rows bigint, total_rows bigint"
)
def bisecting_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-level bisecting k-means tree on road readings and return one row per node."""
    with road_points(road_readings(spark, data_dir)) as (points, _):
        tree = fit_bisecting(
            points, 2**TREE_LEVELS, DEFAULT_SEEDS["bisecting"], max_levels=TREE_LEVELS
        )
        (totals,) = points.cluster_totals([tree])
    return build_tree_table(spark, tree, totals, ROAD_Z).withColumn(
        "total_rows", count_literal(points.n_rows)
    )


@empty_if_no_training_data(f"{_MIXTURE_SCHEMA}, train_rows bigint")
def gmm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component GMM on road readings and return its weights, means and full covariances."""
    with road_points(road_readings(spark, data_dir)) as (points, _):
        fits = fit_mixtures(points, [2], DEFAULT_SEEDS["gmm"])
    return (
        build_mixtures_table(spark, fits, ROAD_FEATURES)
        .drop("k")
        .withColumn("train_rows", count_literal(points.n_rows))
    )


@empty_if_no_training_data(_MIXTURE_SCHEMA)
def gmm_from_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the room GMM for 20 iterations from a fixed initialization, preserving component ids."""
    with training_points(
        scale_rooms(room_readings(spark, data_dir), "train").train, ROOM_Z
    ) as points:
        fits = refine_mixtures(points, [INITIAL_ROOM_MIXTURE], min_gain=None)
    return build_mixtures_table(spark, fits, ROOM_FEATURES).drop("k")


def gmm_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GMM with free-flow and congested components for each road segment."""
    roads = read_usable_roads(spark, data_dir)
    profiles = fit_mixture_per_group(
        roads, "segment_id", ROAD_FEATURES, INITIAL_SEGMENT_MIXTURE, ridge=SEGMENT_RIDGE
    )
    return profiles.withColumnRenamed("n_rows", "segment_rows")
