"""Persist the version history of a streaming k-means model in a table."""

from collections.abc import Sequence
from datetime import datetime
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sensorflock.frames import create_small_dataframe
from sensorflock.models import ClusterTotals, ForgetfulCenters
from sensorflock.storage.versioned import VERSION_COLUMN, VersionedTable
from sensorflock.streaming.intervals import INTERVAL, Progress

_SCHEMA = (
    "model_version bigint, batch_start timestamp_ntz, model_no int, decay double, split_seen boolean, "
    "cluster_id int, weight double, center array<double>, n_records bigint, cost double, sums array<double>, "
    f"{INTERVAL} bigint, landed bigint, pending bigint"
)


class ModelVersion(NamedTuple):
    """A post-batch snapshot of models trained together, with the batch's cluster totals under the previous version."""

    number: int
    batch_start: datetime | None
    models: Sequence[ForgetfulCenters]
    batches: Sequence[ClusterTotals]
    progress: Progress = Progress()

    @classmethod
    def first(cls, *models: ForgetfulCenters) -> Self:
        return cls(
            0,
            None,
            models,
            [ClusterTotals.of_nothing(model.centers) for model in models],
        )

    def after(
        self,
        batch_start: datetime | None,
        batch_totals: Sequence[ClusterTotals],
        progress: Progress = Progress(),
    ) -> Self:
        models = [
            model.learned(totals).revived()
            for model, totals in zip(self.models, batch_totals, strict=True)
        ]
        return ModelVersion(
            self.number + 1, batch_start, models, batch_totals, progress
        )


class ModelHistory:
    """Model versions, stored in numbered commits.

    Commit 0 initializes the model, and each later commit holds a few consecutive versions. After a late message,
    a commit restarts at an earlier version, superseding that version and all later ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._commits = VersionedTable(spark, path, _SCHEMA)

    def has(self, commit_id: int) -> bool:
        return self._commits.has(commit_id)

    def commit(self, commit_id: int, versions: Sequence[ModelVersion]) -> None:
        rows = [
            (
                version_no,
                batch_start,
                model_no,
                model.decay,
                model.split_seen,
                j,
                model.weights[j],
                model.centers[j],
            )
            + (int(totals.sizes[j]), totals.costs[j], totals.sums[j], *progress)
            for version_no, batch_start, models, batch_totals, progress in versions
            for model_no, (model, totals) in enumerate(zip(models, batch_totals))
            for j in range(model.k)
        ]
        self._commits.commit(
            commit_id,
            create_small_dataframe(self._commits.spark, rows, self._commits.schema),
        )

    def append(self, versions: Sequence[ModelVersion]) -> None:
        self.commit(self._commits.latest() + 1, versions)

    def latest(self) -> ModelVersion:
        return _versions(self._commits.read(self._commits.latest()))[-1]

    def latest_before(self, interval: int) -> ModelVersion:
        """Return the latest non-superseded version trained only on intervals before ``interval``."""
        for commits_df in self._commits.read_backwards():
            earlier_df = commits_df.where(F.col(INTERVAL) < interval)
            if (
                commit_id := earlier_df.agg(F.max(VERSION_COLUMN)).first()[0]
            ) is not None:
                return _versions(earlier_df.where(F.col(VERSION_COLUMN) == commit_id))[
                    -1
                ]
        raise LookupError(f"{self._commits.path} has no model to start from")

    def version(self, version_no: int) -> ModelVersion:
        matches = _versions(self._rows(version_no))
        if not matches:
            raise LookupError(f"{self._commits.path} has no model version {version_no}")
        return matches[0]

    def table(
        self, features: Sequence[str], version_no: int | None = None
    ) -> DataFrame:
        """Return one row per cluster for one or all versions, with the centre expanded into feature columns."""
        return _with_named_centers(self._rows(version_no), features)

    def latest_table(self, features: Sequence[str]) -> DataFrame:
        """Return ``table`` for the latest version, reading only the last commit."""
        df = self._commits.read_range(self._commits.latest())
        return _with_named_centers(
            df.where(F.col("model_version") == self.latest().number), features
        )

    def revisions(self, features: Sequence[str]) -> DataFrame:
        """Return ``table`` including superseded versions. ``landed`` is the latest micro-batch at training time."""
        return _with_named_centers(self._commits.read_range(), features)

    def _rows(self, version_no: int | None) -> DataFrame:
        df = self._commits.read_range().where(
            F.col("model_version") <= self.latest().number
        )
        if version_no is not None:
            df = df.where(F.col("model_version") == version_no)
        latest_commit = F.max(VERSION_COLUMN).over(Window.partitionBy("model_version"))
        return (
            df.withColumn("_last", latest_commit)
            .where(F.col(VERSION_COLUMN) == F.col("_last"))
            .drop("_last")
        )


def _with_named_centers(df: DataFrame, features: Sequence[str]) -> DataFrame:
    total_weight = F.sum("weight").over(
        Window.partitionBy("model_version", VERSION_COLUMN, "model_no")
    )
    centers = {name: F.col("center")[i] for i, name in enumerate(features)}
    return df.withColumns({**centers, "total_weight": total_weight}).drop(
        "center", "sums", VERSION_COLUMN, "pending"
    )


def _versions(commit_df: DataFrame) -> list[ModelVersion]:
    rows = sorted(
        commit_df.collect(), key=attrgetter("model_version", "model_no", "cluster_id")
    )
    version_key = attrgetter(
        "model_version", "batch_start", INTERVAL, "landed", "pending"
    )
    versions = []
    for (version_no, batch_start, *progress), version_rows in groupby(
        rows, version_key
    ):
        rows_by_model = [
            list(clusters)
            for _, clusters in groupby(version_rows, attrgetter("model_no"))
        ]
        models = list(map(_model, rows_by_model))
        batch_totals = list(map(_to_cluster_totals, rows_by_model))
        versions.append(
            ModelVersion(
                version_no, batch_start, models, batch_totals, Progress(*progress)
            )
        )
    return versions


def _model(clusters: Sequence[Row]) -> ForgetfulCenters:
    centers = [row.center for row in clusters]
    weights = [row.weight for row in clusters]
    return ForgetfulCenters(centers, clusters[0].decay, weights, clusters[0].split_seen)


def _to_cluster_totals(clusters: Sequence[Row]) -> ClusterTotals:
    return ClusterTotals(
        np.array([[row.n_records, row.cost, *row.sums] for row in clusters])
    )
