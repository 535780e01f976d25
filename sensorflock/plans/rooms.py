"""Room occupancy jobs: cluster a training set into room states and evaluate on held-out test sets."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.errors import NoTrainingData
from sensorflock.frames import run_concurrently
from sensorflock.functions.columns import cluster_name
from sensorflock.models import Scaler, z_names
from sensorflock.models.mixture import probability_column_names
from sensorflock.operators.clustering import Clustering
from sensorflock.operators.evaluation import compute_pooled_mismatch_rates
from sensorflock.operators.features import filter_invalid_rows, filter_valid_rows
from sensorflock.operators.model_tables import build_centers_table
from sensorflock.operators.points import training_points
from sensorflock.operators.profiles import cluster_sizes
from sensorflock.operators.projection import fit_pca_from_points
from sensorflock.operators.ranking import bottom_n_per_group
from sensorflock.operators.sampling import limit_per_group
from sensorflock.operators.scaling import fit_scalers, standardize_with_scalers
from sensorflock.operators.scoring import stack_predictions, with_prediction
from sensorflock.sensors import (
    DATASETS,
    ROOM_CLASSES,
    ROOM_COLORS,
    ROOM_FEATURES,
    ROOM_LABEL,
    TEST_SETS,
    TRAIN,
)
from sensorflock.storage.outputs import Output

ROOM_Z = z_names(ROOM_FEATURES)

# Scaling modes: use each dataset's own statistics, use the training set's statistics, or do not scale.
SCALINGS = ("own", "train", "raw")

PREVIEW_ROWS = 5
PLOT_POINTS = 1000

# The test sets to plot for each algorithm.
_PLOTTED_DATASETS = {"kmeans": TEST_SETS, "bisecting": TEST_SETS[:1], "gmm": ()}


class ScaledRooms(NamedTuple):
    """Valid readings and the scaler for each dataset. The properties add the standardised ``z_`` columns."""

    usable: DataFrame
    scalers: dict[str, Scaler]

    @property
    def rows(self) -> DataFrame:
        return standardize_with_scalers(
            self.usable, ROOM_FEATURES, "dataset", self.scalers
        )

    @property
    def train(self) -> DataFrame:
        return self.scalers[TRAIN].transform(
            self.usable.where(F.col("dataset") == TRAIN), ROOM_FEATURES
        )

    @property
    def held_out(self) -> DataFrame:
        test_scalers = {
            dataset: scaler
            for dataset, scaler in self.scalers.items()
            if dataset in TEST_SETS
        }
        return standardize_with_scalers(
            self.usable, ROOM_FEATURES, "dataset", test_scalers
        )


def scale_rooms(readings: DataFrame, scaling: str = "own") -> ScaledRooms:
    """Standardise the three datasets. The default scales each independently, which hides drift between them."""
    if scaling not in SCALINGS:
        raise ValueError(f"scaling must be one of {SCALINGS}, not {scaling!r}")
    valid_df = filter_valid_rows(readings, ROOM_FEATURES)
    if scaling == "raw":
        scalers = {TRAIN: Scaler.identity(len(ROOM_FEATURES))}
    else:
        scalers = fit_scalers(
            valid_df,
            ROOM_FEATURES,
            "dataset",
            DATASETS if scaling == "own" else [TRAIN],
        )
    if TRAIN not in scalers:
        raise NoTrainingData(f"dataset {TRAIN} has no usable readings")
    if scaling != "own":
        scalers = dict.fromkeys(DATASETS, scalers[TRAIN])
    return ScaledRooms(valid_df, scalers)


def plot_points(
    projected_df: DataFrame, datasets: Sequence[str], n: int = PLOT_POINTS
) -> DataFrame:
    """Return the ``n`` scored readings with the lowest IDs per dataset, with PCA coordinates, class name and colour."""
    plot_df = projected_df.where(F.col("dataset").isin(*datasets)).select(
        "dataset", "reading_id", "x", "y", "prediction"
    )
    return bottom_n_per_group(
        plot_df, "dataset", "reading_id", ["reading_id"], n
    ).select(
        *plot_df.columns,
        cluster_name(ROOM_CLASSES).alias("class_name"),
        cluster_name(ROOM_COLORS).alias("color"),
    )


def cluster_rooms(
    readings: DataFrame,
    output: Output,
    config: Clustering = Clustering(),
    scaling: str = "own",
) -> dict[str, DataFrame]:
    """Fit on the training set, score all three datasets, and write the results.

    Returns the tables ``scored``, ``unusable``, ``centers``, ``cluster_sizes`` (of the training set),
    ``mismatch_rates``, ``preview`` and, except for a Gaussian mixture, ``plot_points``.
    """
    invalid_df = filter_invalid_rows(
        readings.where(F.col("dataset").isin(*DATASETS)), ROOM_FEATURES
    )
    written_invalid_df, tables = run_concurrently(
        readings.sparkSession,
        lambda: output.write("unusable", invalid_df),
        lambda: _fit_and_report(scale_rooms(readings, scaling), output, config),
    )
    return tables | {"unusable": written_invalid_df}


def score_with_features(
    readings: DataFrame, output: Output, algorithms: Sequence[str] = ("kmeans", "gmm")
) -> dict[str, DataFrame]:
    """Write each held-out reading's z-scores with its label and each algorithm's prediction.

    Returns the tables ``scored`` and ``preview`` (a few rows per test set and algorithm).
    """
    rooms = scale_rooms(readings)
    with training_points(rooms.train, ROOM_Z) as points:
        models = run_concurrently(
            points.spark,
            *[partial(Clustering(name).fit, points) for name in algorithms],
        )
    algorithm_by_column = {f"{name}_prediction": name for name in algorithms}
    test_df = rooms.held_out.select("dataset", "reading_id", *ROOM_Z, ROOM_LABEL)
    for column, model in zip(algorithm_by_column, models):
        test_df = with_prediction(test_df, column, model, ROOM_Z)
    scored_df = output.write("scored", test_df)
    preview_df = limit_per_group(
        scored_df, "dataset", TEST_SETS, PREVIEW_ROWS
    ).withColumnsRenamed(algorithm_by_column)
    return {
        "scored": scored_df,
        "preview": output.write(
            "preview", stack_predictions(preview_df, algorithms, "algorithm")
        ),
    }


def _fit_and_report(
    rooms: ScaledRooms, output: Output, config: Clustering
) -> dict[str, DataFrame]:
    spark = rooms.usable.sparkSession
    plot_datasets = _PLOTTED_DATASETS[config.algorithm]
    with training_points(rooms.train, ROOM_Z) as points:
        model, pca = run_concurrently(
            spark,
            lambda: config.fit(points),
            lambda: fit_pca_from_points(points) if plot_datasets else None,
        )
    predictions_df = model.transform(
        pca.transform(rooms.rows, ROOM_Z) if plot_datasets else rooms.rows, ROOM_Z
    )
    extra_columns = ["x", "y"] if plot_datasets else probability_column_names(model.k)
    scored_df = output.write(
        "scored",
        predictions_df.select(
            "dataset", "reading_id", ROOM_LABEL, "prediction", *extra_columns
        ),
    )
    preview_df = predictions_df.select(
        "dataset",
        "reading_id",
        *ROOM_FEATURES,
        *ROOM_Z,
        ROOM_LABEL,
        "prediction",
        *extra_columns,
    )

    report_builders = {
        "centers": lambda: build_centers_table(
            spark, model, ROOM_FEATURES, rooms.scalers[TRAIN]
        ),
        "cluster_sizes": lambda: cluster_sizes(
            scored_df.where(F.col("dataset") == TRAIN), model.k
        ),
        "mismatch_rates": lambda: compute_pooled_mismatch_rates(scored_df, TEST_SETS),
        "preview": lambda: limit_per_group(
            preview_df, "dataset", TEST_SETS, PREVIEW_ROWS
        ),
    }
    if plot_datasets:
        report_builders["plot_points"] = lambda: plot_points(scored_df, plot_datasets)
    return {"scored": scored_df} | output.write_all(spark, report_builders)
