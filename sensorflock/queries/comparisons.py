"""Queries that compare algorithms, scaling modes, cluster counts and seeds."""

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.errors import NoTrainingData
from sensorflock.frames import run_concurrently, create_small_dataframe
from sensorflock.models import Centers
from sensorflock.operators import selection
from sensorflock.operators.clustering import (
    ALGORITHMS,
    DEFAULT_SEEDS,
    SOLVERS,
    Clustering,
    fit_all_algorithms,
)
from sensorflock.operators.evaluation import count_mismatches, mismatch_rates
from sensorflock.operators.kmeans import refine_centers
from sensorflock.operators.points import training_points
from sensorflock.operators.projection import fit_pca_from_z_scores
from sensorflock.operators.scoring import (
    score_with_models,
    stack_predictions,
    with_prediction,
)
from sensorflock.plans.roads import CRITERIA_SCHEMA, road_points, sweep_components
from sensorflock.plans.rooms import ROOM_Z, SCALINGS, scale_rooms
from sensorflock.queries.house_models import ROOM_STATES, PROJECTED_ROOM_STATES
from sensorflock.queries.inputs import (
    ROAD_Z_FIELDS,
    empty_if_no_training_data,
    road_readings,
    room_readings,
    read_usable_roads,
)
from sensorflock.sensors import (
    OCCUPIED,
    ROAD_FEATURES,
    ROOM_FEATURES,
    ROOM_LABEL,
    TRAIN,
)
from sensorflock.storage.outputs import Output

SWEPT_CLUSTER_COUNTS = range(2, 9)
STABILITY_SEEDS = range(1, 6)
STABILITY_CLUSTERS = 4

_MISMATCH_RATE_SCHEMA = (
    "dataset string, n_rows bigint, mismatches bigint, mismatch_rate double"
)
_SOLVER_COST_SCHEMA = (
    "solver string, model_cost double, rand_index double, train_rows bigint"
)
_CLUSTER_SWEEP_SCHEMA = f"k int, cluster_id int, {ROAD_Z_FIELDS}, n_rows bigint, model_cost double, total_rows bigint"
_SEED_SWEEP_SCHEMA = (
    f"seed int, cluster_id int, {ROAD_Z_FIELDS}, model_cost double, is_best boolean, rand_index double, "
    "total_rows bigint"
)


@empty_if_no_training_data(
    "algorithm string, train_rows bigint, train_share_1 double, test_rows bigint, mismatches bigint, "
    "mismatch_rate double"
)
def occupancy_algorithm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled occupancy error of k-means, bisecting k-means and a Gaussian mixture on the same test sets."""
    rooms = scale_rooms(room_readings(spark, data_dir))
    with training_points(rooms.train, ROOM_Z) as points:
        models = fit_all_algorithms(points)
    return _pooled_errors(
        score_with_models(rooms.rows, models, ROOM_Z, "algorithm"), "algorithm"
    )


@empty_if_no_training_data(_SOLVER_COST_SCHEMA)
def kmeans_solver_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each k-means solver's training cost on room readings, and its Rand index against ``pyspark.ml``."""
    with training_points(
        scale_rooms(room_readings(spark, data_dir), "train").train, ROOM_Z
    ) as points:
        fits = run_concurrently(
            spark,
            *[partial(Clustering(solver=solver).fit, points) for solver in SOLVERS],
        )
        models = [Centers(fit.centers) for fit in fits]
        costs = [totals.costs.sum() for totals in points.cluster_totals(models)]
        rand_indices = selection.compare_to_baseline(
            points, models[SOLVERS.index("mllib")], models
        )
    return create_small_dataframe(
        spark,
        [(*row, points.n_rows) for row in zip(SOLVERS, costs, rand_indices)],
        _SOLVER_COST_SCHEMA,
    )


@empty_if_no_training_data(f"scaling string, {_MISMATCH_RATE_SCHEMA}")
def scaling_choice_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the occupancy error with no scaling, the training set's scaler, and each dataset's own scaler."""
    rooms = scale_rooms(room_readings(spark, data_dir))
    scaler = rooms.scalers[TRAIN]
    initial_centers = scaler.unscale(ROOM_STATES.centers)
    with training_points(rooms.train, ROOM_FEATURES) as points:
        # The "own" and "train" modes give identical z-scores on the training set, so they share a fit.
        (raw_fit,), (scaled_fit,) = run_concurrently(
            spark,
            partial(refine_centers, points, [Centers(initial_centers)]),
            partial(
                refine_centers,
                points.scaled(scaler),
                [Centers(scaler.scale(initial_centers))],
            ),
        )
    scored_df = with_prediction(rooms.held_out, "raw", raw_fit.model, ROOM_FEATURES)
    scored_df = with_prediction(scored_df, "own", scaled_fit.model, ROOM_Z)
    scored_df = with_prediction(
        scaler.transform(scored_df, ROOM_FEATURES), "train", scaled_fit.model, ROOM_Z
    )
    return mismatch_rates(
        stack_predictions(scored_df, SCALINGS, "scaling"), ["scaling", "dataset"]
    )


@empty_if_no_training_data(_MISMATCH_RATE_SCHEMA)
def pca_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy error of k-means fitted to the first two principal components only."""
    rooms = scale_rooms(room_readings(spark, data_dir))
    pca = fit_pca_from_z_scores(rooms.train, ROOM_Z)
    with training_points(pca.transform(rooms.train, ROOM_Z), ["x", "y"]) as points:
        (fit,) = refine_centers(points, [PROJECTED_ROOM_STATES])
    return mismatch_rates(
        fit.model.transform(pca.transform(rooms.held_out, ROOM_Z), ["x", "y"]),
        ["dataset"],
    )


def traffic_algorithm_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the road readings for each combination of cluster assignments from the three traffic jobs."""
    try:
        counts = _count_combinations(read_usable_roads(spark, data_dir))
    except NoTrainingData:
        counts = {}
    rows = [
        (*cluster_ids, counts.get(cluster_ids, 0), sum(counts.values()))
        for cluster_ids in product((0, 1), repeat=len(ALGORITHMS))
    ]
    cluster_fields = ", ".join(f"{algorithm}_cluster int" for algorithm in ALGORITHMS)
    return create_small_dataframe(
        spark, rows, f"{cluster_fields}, n_rows bigint, total_rows bigint"
    )


@empty_if_no_training_data(_CLUSTER_SWEEP_SCHEMA)
def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic cluster centres and model cost for each k from 2 to 8."""
    with road_points(road_readings(spark, data_dir)) as (points, _):
        fits = selection.sweep_cluster_counts(
            points, SWEPT_CLUSTER_COUNTS, DEFAULT_SEEDS["kmeans"]
        )
    rows = [
        (
            fit.model.k,
            cluster_id,
            *center,
            int(fit.totals.sizes[cluster_id]),
            fit.cost,
            points.n_rows,
        )
        for fit in fits
        for cluster_id, center in enumerate(fit.model.centers)
    ]
    return create_small_dataframe(spark, rows, _CLUSTER_SWEEP_SCHEMA)


@empty_if_no_training_data(CRITERIA_SCHEMA)
def gmm_component_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Gaussian mixtures of 1 to 4 components on road readings by the Bayesian information criterion.

    Use ``sweep_components`` to write the fitted models to a specific directory.
    """
    return sweep_components(
        road_readings(spark, data_dir), Output.scratch(spark, "component_sweep")
    )["criteria"]


@empty_if_no_training_data(_SEED_SWEEP_SCHEMA)
def kmeans_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four traffic clusters with each of five seeds, and report each Rand index against the lowest-cost fit."""
    with road_points(road_readings(spark, data_dir)) as (points, _):
        fits = selection.sweep_seeds(points, STABILITY_CLUSTERS, STABILITY_SEEDS)
        best_fit = min(fits, key=lambda fit: fit.cost)
        rand_indices = selection.compare_to_baseline(
            points, best_fit.model, [fit.model for fit in fits]
        )
    rows = [
        (
            seed,
            cluster_id,
            *center,
            fit.cost,
            fit is best_fit,
            rand_index,
            points.n_rows,
        )
        for seed, fit, rand_index in zip(STABILITY_SEEDS, fits, rand_indices)
        for cluster_id, center in enumerate(fit.model.centers)
    ]
    return create_small_dataframe(spark, rows, _SEED_SWEEP_SCHEMA)


def _pooled_errors(scored_df: DataFrame, group_column: str) -> DataFrame:
    is_train = F.col("dataset") == TRAIN
    return (
        scored_df.withColumn(ROOM_LABEL, F.when(~is_train, F.col(ROOM_LABEL)))
        .groupBy(group_column)
        .agg(
            F.count_if(is_train).alias("train_rows"),
            (
                F.count_if(is_train & (F.col("prediction") == OCCUPIED))
                / F.count_if(is_train)
            ).alias("train_share_1"),
            F.count_if(~is_train).alias("test_rows"),
            count_mismatches(),
        )
        .withColumn("mismatch_rate", F.try_divide("mismatches", "test_rows"))
    )


def _count_combinations(readings: DataFrame) -> dict[tuple[int, ...], int]:
    with training_points(readings, ROAD_FEATURES, merge_copies=True) as raw_points:
        scaled_points = raw_points.scaled(raw_points.scaler())
        points_by_algorithm = {
            algorithm: raw_points if algorithm == "kmeans" else scaled_points
            for algorithm in ALGORITHMS
        }
        fit_tasks = [
            partial(Clustering(algorithm).fit, points)
            for algorithm, points in points_by_algorithm.items()
        ]
        scored_df = scaled_points.rows
        for (algorithm, points), model in zip(
            points_by_algorithm.items(),
            run_concurrently(readings.sparkSession, *fit_tasks),
        ):
            scored_df = with_prediction(scored_df, algorithm, model, points.features)
        return {
            tuple(cluster_ids): n_rows
            for *cluster_ids, n_rows in scored_df.groupBy(*ALGORITHMS)
            .agg(F.sum(raw_points.weight))
            .collect()
        }
