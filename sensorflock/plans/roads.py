"""Road traffic jobs: cluster unlabelled readings into traffic states, and write scored readings to tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sensorflock.frames import run_concurrently, create_small_dataframe
from sensorflock.functions.columns import cluster_name
from sensorflock.models import Centers, Scaler, z_names
from sensorflock.operators.clustering import DEFAULT_SEEDS, Clustering
from sensorflock.operators.episodes import find_congestion_episodes
from sensorflock.operators.features import filter_invalid_rows, filter_valid_rows
from sensorflock.operators.mixtures import fit_mixtures
from sensorflock.operators.model_tables import build_centers_table, build_mixtures_table
from sensorflock.operators.points import ColumnPoints, training_points
from sensorflock.operators.profiles import cluster_sizes
from sensorflock.operators.sampling import sample_rows
from sensorflock.operators.selection import compute_bic, count_free_parameters
from sensorflock.sensors import CONGESTED, ROAD_CLASSES, ROAD_COLORS, ROAD_FEATURES
from sensorflock.storage.exports import replace_export
from sensorflock.storage.outputs import Output
from sensorflock.storage.upsert import UpsertTable

ROAD_Z = z_names(ROAD_FEATURES)

SWEPT_COMPONENT_COUNTS = range(1, 5)
CRITERIA_SCHEMA = "k int, n_rows bigint, n_parameters int, log_likelihood double, bic double, chosen boolean"

PLOT_POINTS = 100
_PLOT_SEED = 1
_PREVIEW_ROWS = {"kmeans": 2, "bisecting": 2, "gmm": 10}

_SCORED_REPORTS_SCHEMA = (
    "report_id bigint, segment_id bigint, measured_at timestamp_ntz, received_at timestamp_ntz, "
    "avg_measured_time int, avg_speed int, vehicle_count int, prediction int"
)
_REVISION_ORDER = ("received_at", *ROAD_FEATURES, "measured_at", "segment_id")


@contextmanager
def road_points(
    readings: DataFrame, *, scale: bool = True, merge_copies: bool = True
) -> Iterator[tuple[ColumnPoints, Scaler]]:
    """Yield the valid readings as cached training points, and their scaler, from a single table scan.

    Duplicates are merged only for integer features, which repeat often enough to justify the shuffle.
    """
    all_integral = all(
        isinstance(readings.schema[feature].dataType, IntegralType)
        for feature in ROAD_FEATURES
    )
    with training_points(
        readings, ROAD_FEATURES, merge_copies=merge_copies and all_integral
    ) as points:
        scaler = points.scaler() if scale else Scaler.identity(len(ROAD_FEATURES))
        yield points.scaled(scaler), scaler


def cluster_roads(
    readings: DataFrame,
    output: Output,
    config: Clustering = Clustering(),
    scale: bool | None = None,
) -> dict[str, DataFrame]:
    """Fit on all valid readings, score them, and write the results.

    Unless ``scale`` is set, k-means uses unscaled features and the other algorithms use z-scores.
    Returns the tables ``scored``, ``unusable``, ``centers``, ``cluster_sizes``, ``preview`` and, except for a
    Gaussian mixture, ``plot_points``.
    """
    scale = config.algorithm != "kmeans" if scale is None else scale
    invalid_df, tables = run_concurrently(
        readings.sparkSession,
        lambda: output.write("unusable", filter_invalid_rows(readings, ROAD_FEATURES)),
        lambda: _fit_and_report(readings, output, config, scale),
    )
    return tables | {"unusable": invalid_df}


def sweep_components(
    readings: DataFrame,
    output: Output,
    component_counts: Sequence[int] = SWEPT_COMPONENT_COUNTS,
) -> dict[str, DataFrame]:
    """Fit a Gaussian mixture to the z-scores for each component count, and select the one with the lowest BIC.

    Returns the tables ``mixtures`` (the weights, means and covariances of all fits) and ``criteria``.
    """
    spark = readings.sparkSession
    with road_points(readings) as (points, _):
        fits = fit_mixtures(points, component_counts, DEFAULT_SEEDS["gmm"])
    bic_scores = [compute_bic(fit, points.n_rows) for fit in fits]
    best_fit = fits[bic_scores.index(min(bic_scores))]
    rows = [
        (
            fit.model.k,
            points.n_rows,
            count_free_parameters(fit),
            fit.log_likelihood,
            bic,
            fit is best_fit,
        )
        for fit, bic in zip(fits, bic_scores)
    ]
    mixtures_df = build_mixtures_table(spark, fits, ROAD_FEATURES)
    criteria_df = create_small_dataframe(spark, rows, CRITERIA_SCHEMA)
    return output.write_all(
        spark, {"mixtures": lambda: mixtures_df, "criteria": lambda: criteria_df}
    )


def write_congestion_episodes(
    readings: DataFrame, model: Centers, output: Output
) -> DataFrame:
    """Write each segment's congestion episodes, with their start, end and speed, to ``episodes``."""
    scored_df = model.transform(
        filter_valid_rows(readings, ROAD_FEATURES), ROAD_FEATURES
    )
    return output.write("episodes", find_congestion_episodes(scored_df))


def export_by_cluster(readings: DataFrame, model: Centers, path: str) -> DataFrame:
    """Score the valid readings, export them partitioned by cluster, and return the exported table.

    A rerun overwrites the export. If the write fails, the previous export is left intact.
    """
    scored_df = model.transform(
        filter_valid_rows(readings, ROAD_FEATURES), ROAD_FEATURES
    ).drop("squared_distance")
    return replace_export(
        scored_df.withColumn("class_name", cluster_name(ROAD_CLASSES)),
        path,
        "prediction",
    )


def scored_reports(spark: SparkSession, path: str) -> UpsertTable:
    """Return the upsert table that holds each report's latest revision and its cluster."""
    return UpsertTable(
        spark, path, _SCORED_REPORTS_SCHEMA, key="report_id", precedence=_REVISION_ORDER
    )


def upsert_scored(updates: DataFrame, model: Centers, table: UpsertTable) -> None:
    """Score and upsert a batch of new, late and revised readings. Readings with a missing feature stay unscored."""
    table.merge(model.transform(updates, ROAD_FEATURES))


def _fit_and_report(
    readings: DataFrame, output: Output, config: Clustering, scale: bool
) -> dict[str, DataFrame]:
    with road_points(
        readings, scale=scale, merge_copies=config.accepts_merged_points
    ) as (points, scaler):
        model = config.fit(points)
    scored_df = model.transform(
        scaler.transform(filter_valid_rows(readings, ROAD_FEATURES), ROAD_FEATURES),
        ROAD_Z,
    )
    scored_df = scored_df.drop(*ROAD_Z, "squared_distance", "log_density").withColumn(
        "class_name", cluster_name(ROAD_CLASSES)
    )
    scored_df = output.write("scored", scored_df)

    preview_df = (
        scored_df.where(F.col("prediction") == CONGESTED)
        if config.algorithm == "kmeans"
        else scored_df
    )
    report_builders = {
        "centers": lambda: build_centers_table(
            scored_df.sparkSession, model, ROAD_FEATURES, scaler
        ),
        "cluster_sizes": lambda: cluster_sizes(scored_df, model.k),
        "preview": lambda: preview_df.limit(_PREVIEW_ROWS[config.algorithm]),
    }
    if config.algorithm != "gmm":
        plot_df = scored_df.select(
            *ROAD_FEATURES,
            "prediction",
            "class_name",
            cluster_name(ROAD_COLORS).alias("color")
        )
        report_builders["plot_points"] = lambda: sample_rows(
            plot_df, PLOT_POINTS, points.n_rows, _PLOT_SEED
        )
    return {"scored": scored_df} | output.write_all(
        scored_df.sparkSession, report_builders
    )
