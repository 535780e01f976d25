"""Fitting and scoring for vectors with too many dimensions to use one column per feature.

The generated code for ten 64-dimensional centres exceeds the JVM's compilation limit. Wide vectors are
processed with Arrow instead: each task multiplies its own blocks, and Spark sums the model-sized partial results.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflock.errors import NoTrainingData
from sensorflock.frames import cached
from sensorflock.functions.vectors import map_vectors
from sensorflock.models import Centers, ClusterTotals, PrincipalPlane
from sensorflock.operators.blocks import PointBlock
from sensorflock.operators.points import (
    BlockTask,
    Points,
    central_moments,
    sum_over_blocks,
)

VECTORS_PER_TASK = 10_000

# Each cached row holds a block of vectors in one buffer, which avoids per-element serialisation to Python.
# A block preserves the input's precision and is small enough to fit in the CPU cache.
_BLOCK_SCHEMA = "size long, block binary"
_VECTORS_PER_BLOCK = 1024


@dataclass(frozen=True, eq=False)
class VectorPoints(Points):
    """Training points of any dimension, packed into binary blocks."""

    blocks: DataFrame
    width: int
    n_rows: int
    merged = False

    @property
    def spark(self) -> SparkSession:
        return self.blocks.sparkSession

    def cluster_totals(self, models: Sequence[Centers]) -> list[ClusterTotals]:
        def compute_block_totals(block: PointBlock) -> np.ndarray:
            return np.vstack([totals.table for totals in block.cluster_totals(models)])

        stacked_totals = self.summed(compute_block_totals).reshape(-1, self.width + 2)
        end_offsets = np.cumsum([model.k for model in models])
        return [
            ClusterTotals(table) for table in np.split(stacked_totals, end_offsets[:-1])
        ]

    def map_blocks(self, task: BlockTask, schema: str) -> DataFrame:
        return _map_blocks(self.blocks, self.width, task, schema)

    def members(self, model: Centers, cluster: int, measured: ClusterTotals) -> Self:
        width = self.width

        def filter_to_cluster(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for vectors in _unpack_vectors(batches, width):
                yield from _pack_vectors(vectors[model.assign(vectors) == cluster])

        return replace(
            self,
            blocks=self.blocks.mapInArrow(filter_to_cluster, _BLOCK_SCHEMA),
            n_rows=int(measured.sizes[cluster]),
        )


@contextmanager
def training_vectors(
    rows: DataFrame, vector: str, width: int
) -> Iterator[VectorPoints]:
    """Cache a column of finite float or double arrays of the given width while a model is fitted."""
    blocks = _to_blocks(rows, vector, width)
    # Repartition small inputs: they have few row groups and would leave most cores idle in every pass.
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if 1 < rows.rdd.getNumPartitions() <= parallelism:
        blocks = blocks.repartition(parallelism)
    with cached(blocks):
        n_rows = blocks.agg(F.sum("size")).first()[0]
        if not n_rows:
            raise NoTrainingData("no usable vectors to fit a model to")
        yield VectorPoints(
            blocks.coalesce(math.ceil(n_rows / VECTORS_PER_TASK)), width, n_rows
        )


def fit_pca_from_vectors(rows: DataFrame, vector: str, width: int) -> PrincipalPlane:
    """Fit a two-component PCA to a column of finite arrays, in one pass and without caching."""
    first_two_rows = rows.select(vector).take(2)
    if len(first_two_rows) < 2:
        raise NoTrainingData("principal axes need at least two vectors")
    origin = np.array(first_two_rows[0][0])
    map_blocks = partial(_map_blocks, _to_blocks(rows, vector, width), width)
    moments = sum_over_blocks(map_blocks, lambda block: block.moments_about(origin))
    return PrincipalPlane.of(central_moments(moments.reshape(width + 1, -1), origin)[1])


def predict_vector_cluster(vector: str, model: Centers) -> Column:
    """Predict the cluster of each array in a column, using flat centres or a cluster tree."""
    width = model.centers.shape[1]
    return map_vectors(
        vector,
        width,
        lambda vectors: pa.array(model.assign(vectors), pa.int32()),
        "int",
    )


def project_vector(vector: str, plane: PrincipalPlane) -> Column:
    """Project each array onto the PCA plane, returning a struct of ``x`` and ``y``."""

    def project(vectors: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(list(plane.axes @ vectors.T), ["x", "y"])

    return map_vectors(vector, plane.axes.shape[1], project, "x double, y double")


def _to_blocks(rows: DataFrame, vector: str, width: int) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pack_vectors(
                batch.column(0).flatten().to_numpy().reshape(-1, width)
            )

    return rows.select(vector).mapInArrow(pack_batches, _BLOCK_SCHEMA)


def _map_blocks(
    blocks: DataFrame, width: int, task: BlockTask, schema: str
) -> DataFrame:
    return blocks.mapInArrow(
        lambda batches: task(map(PointBlock.of, _unpack_vectors(batches, width))),
        schema,
    )


def _pack_vectors(vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(vectors), _VECTORS_PER_BLOCK):
        block = vectors[start : start + _VECTORS_PER_BLOCK]
        yield pa.record_batch({"size": [len(block)], "block": [block.tobytes()]})


def _unpack_vectors(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for n_vectors, block in zip(batch["size"].to_pylist(), batch["block"]):
            yield _decode_block(n_vectors, block.as_buffer(), width)


def _decode_block(n_vectors: int, block: bytes | pa.Buffer, width: int) -> np.ndarray:
    dtype = f"f{len(block) // (n_vectors * width)}"
    return np.frombuffer(block, dtype).reshape(n_vectors, width).astype(np.float64)
