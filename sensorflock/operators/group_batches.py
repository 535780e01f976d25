"""Executor-side per-group fitting, vectorized across many groups.

A group of a few hundred rows is too small to amortize NumPy's call overhead. Groups are therefore split into
fixed-length tiles, padded with zero-weight rows, and a routine processes a whole batch of tiles per call.
"""

from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorflock.operators.blocks import PointBlock

# State table columns by name. The first axis of each array indexes the group or the tile.
States = dict[str, np.ndarray]

# Routines that process rows in stages (such as days) have a state column with this name and store the stage in the
# last column of each row. Each pass then reads only the rows in each group's current stage.
STAGE = "stage"

# Padding adds at most one tile per group, so this caps the overhead at one eighth of the rows.
_TILES_PER_MEAN_GROUP = 8

# Batches of about this many rows fit in the CPU cache.
_STACK_ROWS = 16_384


class GroupRoutine(Protocol):
    """An iterative fit that alternates ``totals`` and ``advance`` until ``advance`` sets a group's ``done`` flag."""

    totals_size: int

    def totals(self, states: States, tiles: PointBlock) -> np.ndarray:
        """Return ``totals_size`` partial aggregates per tile, additive across any partitioning of a group's rows."""

    def advance(self, states: States, totals: np.ndarray) -> States:
        """Return the state columns to update, given the totals over all rows of each group."""


class Tiles(NamedTuple):
    """A batch of tiles, sorted by group index."""

    owners: np.ndarray
    stack: PointBlock

    @classmethod
    def cut(cls, group_ids: np.ndarray, columns: np.ndarray) -> Self:
        """Split columnar data into tiles by group index. The last column holds the weights. No group may be empty."""
        sizes = np.bincount(group_ids)
        tile_size = int(np.clip(sizes.mean() // _TILES_PER_MEAN_GROUP, 1, _STACK_ROWS))
        tile_counts = -(-sizes // tile_size)
        padding = tile_counts * tile_size - sizes
        positions = np.empty(len(group_ids), dtype=np.intp)
        positions[np.argsort(group_ids, kind="stable")] = np.arange(
            len(group_ids)
        ) + np.repeat(padding.cumsum() - padding, sizes)
        padded = np.zeros((len(columns), tile_counts.sum() * tile_size))
        padded[:, positions] = columns
        stack = np.moveaxis(padded.reshape(len(columns), -1, tile_size), 0, -1)
        return cls(
            np.repeat(np.arange(len(sizes)), tile_counts),
            PointBlock(stack[..., :-1], stack[..., -1]),
        )

    @classmethod
    def cut_by_stage(cls, group_ids: np.ndarray, columns: np.ndarray) -> Self:
        """Split rows into tiles like ``cut``, with each tile limited to a single stage."""
        stages, stage_ids = np.unique(columns[-2], return_inverse=True)
        composite_keys, key_ids = np.unique(
            group_ids.astype(np.int64) * len(stages) + stage_ids, return_inverse=True
        )
        tiles = cls.cut(key_ids, columns)
        return cls(composite_keys[tiles.owners] // len(stages), tiles.stack)

    def of_current_stage(self, states: States) -> Self:
        is_current = self.stack.values[:, 0, -1] == states[STAGE][self.owners]
        return Tiles(self.owners[is_current], self.stack.where(is_current))

    def totals(self, routine: GroupRoutine, states: States) -> np.ndarray:
        """Return one row of totals per group, skipping batches that contain only finished groups."""
        totals = np.zeros((len(states["done"]), routine.totals_size))
        batch_size = max(_STACK_ROWS // self.stack.weights.shape[1], 1)
        for start in range(0, len(self.owners), batch_size):
            batch = slice(start, start + batch_size)
            group_ids = self.owners[batch]
            if not states["done"][group_ids].all():
                np.add.at(
                    totals,
                    group_ids,
                    routine.totals(
                        select_states(states, group_ids), self.stack.where(batch)
                    ),
                )
        return totals


def run_until_done(
    routine: GroupRoutine, states: States, group_ids: np.ndarray, columns: np.ndarray
) -> States:
    """Fit every group to completion. Requires all rows of each group, in the format used by ``Tiles.cut``."""
    is_staged = STAGE in states
    tiles = (
        Tiles.cut_by_stage(group_ids, columns)
        if is_staged
        else Tiles.cut(group_ids, columns)
    )
    while len(active_ids := np.flatnonzero(~states["done"])):
        totals = (tiles.of_current_stage(states) if is_staged else tiles).totals(
            routine, states
        )[active_ids]
        for name, values in routine.advance(
            select_states(states, active_ids), totals
        ).items():
            states[name][active_ids] = values
    return states


def select_states(states: States, group_ids: np.ndarray | list[int]) -> States:
    return {name: values[group_ids] for name, values in states.items()}


def to_states(table: pa.Table | pa.RecordBatch) -> States:
    """Convert Arrow columns to NumPy arrays. Nested lists of doubles become extra axes, NaN-padded to equal length."""

    def to_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        if not pa.types.is_list(column.type):
            return np.array(column.to_numpy(zero_copy_only=False))
        lengths = to_array(pc.list_value_length(column))
        items = to_array(pc.list_flatten(column))
        padded = np.full((len(lengths), lengths.max(), *items.shape[1:]), np.nan)
        padded[np.arange(lengths.max()) < lengths[:, None]] = items
        return padded

    return {name: to_array(table[name]) for name in table.schema.names}


def to_batch(states: States, schema: pa.Schema) -> pa.RecordBatch:
    def to_column(values: np.ndarray) -> pa.Array:
        if values.ndim == 1:
            return pa.array(values)
        offsets = np.arange(len(values) + 1) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, to_column(values.reshape(-1, *values.shape[2:]))
        )

    return pa.record_batch(
        [to_column(states[field.name]).cast(field.type) for field in schema],
        schema=schema,
    )
