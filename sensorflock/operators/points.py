"""Training points: a table's feature columns, cached for iterative model fitting."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.errors import NoTrainingData
from sensorflock.frames import cached
from sensorflock.functions.algebra import coordinates, quoted
from sensorflock.models import (
    Centers,
    ClusterTotals,
    Mixture,
    MixtureTotals,
    Scaler,
    z_names,
)
from sensorflock.operators import totals
from sensorflock.operators.blocks import PointBlock
from sensorflock.operators.features import filter_valid_rows

# Below this many points per task, task startup costs more than processing the points.
POINTS_PER_TASK = 50_000

_COUNT_COLUMN = "_copies"

BlockTask = Callable[[Iterator[PointBlock]], Iterator[pa.RecordBatch]]
BlockAggregator = Callable[[PointBlock], np.ndarray]


class Points(ABC):
    """Distributed points that can be aggregated by cluster, representing ``n_rows`` readings (at least one)."""

    n_rows: int
    merged: bool

    @property
    @abstractmethod
    def spark(self) -> SparkSession:
        """The Spark session that the points belong to."""

    @abstractmethod
    def cluster_totals(self, models: Sequence[Centers]) -> list[ClusterTotals]:
        """Compute each model's cluster totals in a single pass over all points."""

    @abstractmethod
    def map_blocks(self, func: BlockTask, schema: str) -> DataFrame:
        """Apply ``func`` to each partition, passing its points as an iterator of bounded-size blocks."""

    @abstractmethod
    def members(self, model: Centers, cluster_id: int, measured: ClusterTotals) -> Self:
        """Return the points assigned to one cluster. ``measured`` holds the model's precomputed totals."""

    def summed(self, aggregator: BlockAggregator) -> np.ndarray:
        return sum_over_blocks(self.map_blocks, aggregator)


def sum_over_blocks(
    map_blocks: Callable[[BlockTask, str], DataFrame], aggregator: BlockAggregator
) -> np.ndarray:
    """Sum the fixed-size output of ``aggregator`` over all blocks and return it as a flat array."""

    def sum_partition(blocks: Iterator[PointBlock]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.ravel(sum(map(aggregator, blocks), 0.0))
        yield pa.record_batch(
            {"slot": np.arange(len(partial_sums)), "value": partial_sums}
        )

    sums_df = (
        map_blocks(sum_partition, "slot long, value double")
        .groupBy("slot")
        .sum("value")
    )
    return np.array([value for _, value in sorted(sums_df.collect())])


def central_moments(
    moments: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sample covariance from moments about ``origin``, a point within the data's range."""
    n_rows = moments[0, 0]
    shift = moments[0, 1:] / moments[0, 0]
    return origin + shift, (moments[1:, 1:] - n_rows * np.outer(shift, shift)) / max(
        n_rows - 1, 1
    )


@dataclass(frozen=True, eq=False)
class ColumnPoints(Points):
    """Low-dimensional points stored as one column per feature. Every iteration runs inside the JVM.

    ``anchor`` is an approximate mean computed while caching. Taking moments about it avoids precision loss
    when the data is far from the origin.
    """

    rows: DataFrame
    features: Sequence[str]
    n_rows: int
    anchor: np.ndarray
    merged: bool

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def weight(self) -> str:
        """The SQL expression for the number of readings that a row represents."""
        return _COUNT_COLUMN if self.merged else totals.UNIT_WEIGHT

    def cluster_totals(self, models: Sequence[Centers]) -> list[ClusterTotals]:
        return totals.cluster_totals(self.rows, self.features, models, self.weight)

    def mixture_totals(self, mixtures: Sequence[Mixture]) -> list[MixtureTotals]:
        return totals.mixture_totals(self.rows, self.features, mixtures, self.weight)

    def mean_and_covariance(self) -> tuple[np.ndarray, np.ndarray]:
        moments = totals.moments_about(
            self.rows, self.features, self.anchor, self.weight
        )
        return central_moments(moments, self.anchor)

    def scaler(self) -> Scaler:
        mean, covariance = self.mean_and_covariance()
        return Scaler(mean, np.sqrt(np.maximum(covariance.diagonal(), 0.0)))

    def scaled(self, scaler: Scaler) -> Self:
        """Return a view of the same cached points, standardised to z-scores."""
        rows = scaler.transform(self.rows, self.features)
        return replace(
            self,
            rows=rows,
            features=z_names(self.features),
            anchor=scaler.scale(self.anchor),
        )

    def map_blocks(self, func: BlockTask, schema: str) -> DataFrame:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            matrices = (
                np.array([column.to_numpy() for column in batch.columns]).T
                for batch in batches
            )
            return func(
                PointBlock(matrix[:, :-1], matrix[:, -1]) for matrix in matrices
            )

        columns = [
            f"{expr} AS _{i}" for i, expr in enumerate(coordinates(self.features))
        ]
        return self.rows.selectExpr(
            *columns, f"double({self.weight}) AS _weight"
        ).mapInArrow(map_partition, schema)

    def members(self, model: Centers, cluster_id: int, measured: ClusterTotals) -> Self:
        scored_df = model.transform(self.rows, self.features)
        rows = scored_df.where(F.col("prediction") == cluster_id).select(
            *self.rows.columns
        )
        return replace(
            self,
            rows=rows,
            n_rows=int(measured.sizes[cluster_id]),
            anchor=model.centers[cluster_id],
        )


@contextmanager
def training_points(
    rows: DataFrame, features: Sequence[str], *, merge_copies: bool = False
) -> Iterator[ColumnPoints]:
    """Cache the feature columns of the valid rows while a model is fitted.

    With ``merge_copies``, identical points are deduplicated into one weighted point. The fit is unchanged, but for
    low-resolution readings, such as whole seconds and km/h, the cost of a pass no longer grows with the table.
    """
    # Valid rows contain no nulls. Marking the columns non-nullable avoids null checks on every pass.
    non_null_exprs = [
        f"coalesce({name}, 0) AS {name}" for name in map(quoted, features)
    ]
    points_df = filter_valid_rows(rows, features).selectExpr(*non_null_exprs)
    if merge_copies:
        points_df = points_df.groupBy(*features).agg(F.count("*").alias(_COUNT_COLUMN))
    with cached(points_df):
        n_points, n_rows, anchor = _compute_point_stats(
            points_df, features, _COUNT_COLUMN if merge_copies else totals.UNIT_WEIGHT
        )
        n_partitions = math.ceil(n_points / POINTS_PER_TASK)
        yield ColumnPoints(
            points_df.coalesce(n_partitions),
            tuple(features),
            n_rows,
            anchor,
            merge_copies,
        )


def _compute_point_stats(
    points_df: DataFrame, features: Sequence[str], weight: str
) -> tuple[int, int, np.ndarray]:
    """Return the number of points, the number of readings they represent, and their approximate mean."""
    agg_exprs = [
        f"array(min({x}), max({x}), sum({weight} * {x}))" for x in coordinates(features)
    ]
    ((n_points, n_rows, *stats),) = points_df.selectExpr(
        "count(*)", f"bigint(sum({weight}))", *agg_exprs
    ).collect()
    if not n_points:
        raise NoTrainingData("no usable rows to fit a model to")
    mins, maxs, sums = np.transpose(stats)
    # Naive sums lose precision far from zero. Clipping to the range bounds the error in the mean, and makes it
    # exact for a constant feature.
    return n_points, n_rows, np.clip(sums / n_rows, mins, maxs)
