"""Run an iterative fit independently for each group, such as a room or road segment.

Most groups are small. They are shuffled once and fitted entirely within one task. In a larger group,
duplicate rows are first merged into weighted points. If it is still too large for one task, it is split into
shards, and each pass sums the shards' partial aggregates. All paths run the same routine on all rows, and no
group's state is collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from sensorflock.frames import cached
from sensorflock.functions.algebra import coordinates, quoted, sums
from sensorflock.operators.blocks import PointBlock
from sensorflock.operators.group_batches import (
    STAGE,
    GroupRoutine,
    select_states,
    run_until_done,
    to_batch,
    to_states,
)
from sensorflock.operators.joins import BROADCAST_ROWS, join_lookup
from sensorflock.storage.scratch import materialize

# Maximum number of rows from one group that a task holds in memory: about 50 MB of doubles.
MAX_TASK_ROWS = 1_000_000

# Target size of a bucket of small groups, or a shard of a large one, as a fraction of that limit. It leaves
# headroom for hash skew and increases parallelism.
_PART_OF_LIMIT = 1 / 16

# Maximum number of states (one per shard, each under a kilobyte) to broadcast. Above this, use a shuffle join.
_BROADCAST_STATES = 50_000

_SIZE = "_size"
_COPIES = "_copies"
_BUCKET = "_bucket"
_SHARD = "_shard"
_POINTS = "_points"
_TOTALS = "_totals"


@dataclass(frozen=True)
class _Groups:
    """Weighted points and per-group state for a set of groups. Each state stores its point count in ``_SIZE``."""

    points: DataFrame
    states: DataFrame
    key: str
    columns: Sequence[str]
    n_points: int = 0

    @property
    def shard_keys(self) -> list[str]:
        return [self.key, _SHARD, *([STAGE] if STAGE in self.states.columns else [])]


def fit_groups(
    rows: DataFrame,
    starts: DataFrame,
    key: str,
    columns: Sequence[str],
    routine: GroupRoutine,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Run ``routine`` on each group and return the final states.

    ``starts`` has one row for each group in ``rows``, with its key, ``n_rows`` and the routine's initial
    state columns, all non-null. The routine receives the numeric ``columns``, with nulls converted to NaN.
    """
    value_exprs = [
        f"{value} AS {quoted(name)}"
        for name, value in zip(columns, coordinates(columns))
    ]
    points = rows.selectExpr(
        f"{quoted(key)} AS {quoted(key)}", *value_exprs, f"1D AS {_COPIES}"
    )
    states = starts.withColumns({_SIZE: F.col("n_rows"), "done": F.lit(False)})
    target_size = math.ceil(max_task_rows * _PART_OF_LIMIT)

    small_groups, large_groups = _split_by_size(
        _Groups(points, states, key, columns), max_task_rows
    )
    fitted_dfs = [_fit_in_tasks(small_groups, routine, target_size)]
    if large_groups.n_points:
        small_groups, large_groups = _split_by_size(
            _merge_duplicate_points(large_groups), max_task_rows
        )
        if small_groups.n_points:
            fitted_dfs.append(_fit_in_tasks(small_groups, routine, target_size))
        if large_groups.n_points:
            fitted_dfs.extend(_fit_distributed(large_groups, routine, target_size))
    return reduce(DataFrame.unionByName, fitted_dfs).drop(_SIZE, "done")


def _split_by_size(groups: _Groups, max_points: int) -> tuple[_Groups, _Groups]:
    """Split the groups into those with at most ``max_points`` points and those with more."""
    key = groups.key
    states = materialize(groups.states)
    is_large = F.col(_SIZE) > max_points
    size_stats = states.groupBy(is_large).agg(F.count("*"), F.sum(_SIZE)).collect()
    counts = {True: (0, 0), False: (0, 0)} | {
        large: (n_groups, n_points) for large, n_groups, n_points in size_stats
    }

    def select_groups(large: bool) -> _Groups:
        selected = states.where(is_large == large)
        excluded = states.where(is_large != large)
        (n_selected, n_points), (n_excluded, _) = counts[large], counts[not large]
        if not n_excluded:
            points = groups.points
        elif min(n_selected, n_excluded) > BROADCAST_ROWS:
            points = join_lookup(groups.points, selected.select(key), key)
        else:
            keys_df, join_type = (
                (selected, "left_semi")
                if n_selected < n_excluded
                else (excluded, "left_anti")
            )
            points = groups.points.join(
                F.broadcast(keys_df.select(key)), key, join_type
            )
        return replace(groups, points=points, states=selected, n_points=n_points)

    return select_groups(False), select_groups(True)


def _merge_duplicate_points(groups: _Groups) -> _Groups:
    points = materialize(
        groups.points.groupBy(groups.key, *groups.columns).agg(
            F.sum(_COPIES).alias(_COPIES)
        )
    )
    sizes = points.groupBy(groups.key).agg(F.count("*").alias(_SIZE))
    return replace(
        groups, points=points, states=groups.states.drop(_SIZE).join(sizes, groups.key)
    )


def _fit_in_tasks(
    groups: _Groups, routine: GroupRoutine, bucket_size: int
) -> DataFrame:
    key, columns = groups.key, groups.columns

    def fit_bucket(points: pa.Table, starts: pa.Table) -> pa.Table:
        group_indices = pc.index_in(
            points[key], starts[key].combine_chunks()
        ).to_numpy()
        states = run_until_done(
            routine,
            to_states(starts),
            group_indices,
            _to_column_arrays(points, columns),
        )
        return pa.table(to_batch(states, starts.drop_columns(_BUCKET).schema))

    bucket = F.pmod(F.xxhash64(key), F.lit(groups.n_points // bucket_size + 1))
    points, states = (
        df.withColumn(_BUCKET, bucket).groupBy(_BUCKET)
        for df in (groups.points, groups.states)
    )
    return points.cogroup(states).applyInArrow(fit_bucket, groups.states.schema)


def _fit_distributed(
    groups: _Groups, routine: GroupRoutine, shard_size: int
) -> Iterator[DataFrame]:
    """Fit the groups across shards, yielding the final states of the groups that finish in each pass."""
    key = groups.key
    states = groups.states
    schema = groups.states.schema
    n_columns = len(groups.columns)

    def compute_shard_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state_batch = batch.select(schema.names)
            shard_states, totals = to_states(state_batch), []
            for i, packed in enumerate(batch[_POINTS]):
                tile = (
                    np.frombuffer(packed.as_buffer()).reshape(1, n_columns + 1, -1).mT
                )
                totals.extend(
                    routine.totals(
                        select_states(shard_states, [i]),
                        PointBlock(tile[..., :-1], tile[..., -1]),
                    )
                )
            yield state_batch.append_column(
                _TOTALS, pa.array(totals, pa.list_(pa.float64()))
            )

    def update_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            current = to_states(batch)
            yield to_batch(
                current | routine.advance(current, current[_TOTALS]),
                batch.select(schema.names).schema,
            )

    totals_schema = StructType(list(schema.fields)).add(
        _TOTALS, ArrayType(DoubleType())
    )
    n_shards = F.ceil(F.col(_SIZE) / shard_size)
    totals_agg = F.expr(
        sums(f"{_TOTALS}[{i}]" for i in range(routine.totals_size))
    ).alias(_TOTALS)
    state_agg = F.first(F.struct(*schema.names)).alias("state")
    with cached(_pack_shards(groups, shard_size)) as shards:
        while n_active_shards := states.agg(F.sum(n_shards)).first()[0]:
            replicated_states = states.withColumn(
                _SHARD, F.explode(F.sequence(F.lit(0), n_shards - 1))
            )
            replicated_states = replicated_states.hint(
                "broadcast" if n_active_shards <= _BROADCAST_STATES else "shuffle_hash"
            )
            shard_totals = shards.join(replicated_states, groups.shard_keys).mapInArrow(
                compute_shard_totals, totals_schema
            )
            group_totals = (
                shard_totals.groupBy(key)
                .agg(state_agg, totals_agg)
                .select("state.*", _TOTALS)
            )
            updated_states = materialize(group_totals.mapInArrow(update_states, schema))
            yield updated_states.where("done")
            states = updated_states.where("NOT done")


def _pack_shards(groups: _Groups, shard_size: int) -> DataFrame:
    """Return one row per shard, with its points packed into a binary buffer that is cheap to read on each pass.

    Points are assigned to shards by a hash of their values, so the assignment is deterministic across task retries.
    """
    key = groups.key
    columns = groups.columns
    shard_keys = groups.shard_keys

    def pack_shard(shard: pa.Table) -> pa.Table:
        packed = pa.array([_to_column_arrays(shard, columns).tobytes()])
        return shard.select(shard_keys).slice(0, 1).append_column(_POINTS, packed)

    joined_df = join_lookup(groups.points, groups.states.select(key, _SIZE), key)
    sharded_df = joined_df.withColumn(
        _SHARD, F.pmod(F.xxhash64(*columns), F.ceil(F.col(_SIZE) / shard_size))
    ).drop(_SIZE)
    schema = StructType([sharded_df.schema[name] for name in shard_keys]).add(
        _POINTS, "binary"
    )
    return sharded_df.groupBy(*shard_keys).applyInArrow(pack_shard, schema)


def _to_column_arrays(points: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.array([points[name].to_numpy() for name in [*columns, _COPIES]])
