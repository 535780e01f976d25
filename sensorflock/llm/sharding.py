"""Shard by minimax contiguous partitioning: partition ordered, atomic groups to minimize the largest shard.

Binary search finds the smallest capacity at which a greedy fill fits all groups. It runs on a histogram of group
ranges, treating a range of several groups as splittable at any point. This relaxation can only underestimate the
capacity, so the result is optimal once no shard boundary falls inside such a range. Until then, another aggregation
splits the ranges around the boundaries. The histogram grows with the number of shards, not with the data.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflock.llm.columns import rank_among, unique_column_name
from sensorflock.llm.joins import find_skewed_keys
from sensorflock.llm.tables import create_literal_dataframe, save

_RANGES_PER_PASS = 2**14
_MIN_SPLIT_BITS = 4
_ROWS_PER_BUCKET = 20_000
_MIN_BUCKET_BITS = 8
_BUCKET_TYPE = "struct<shard: int, repeated: boolean, number: long, part: int>"


class _GroupRange(NamedTuple):
    """An inclusive range of group keys and its total size. Both ``low`` and ``high`` occur in the data."""

    low: int
    high: int
    size: int


@dataclass(frozen=True)
class ShardPlan:
    """The first group key of each shard after shard 0, and the capacity, which only a single-group shard may exceed."""

    cuts: tuple[int, ...]
    capacity: int

    def shard(self, group: Column) -> Column:
        return rank_among(group, self.cuts)


def assign_shards(
    rows: DataFrame,
    shards: int,
    *,
    group: Column,
    size: Column,
    id_col: str = "doc_id",
    tolerance: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its consecutive zero-based index within the shard.

    ``group`` is a key of type long, such as a hash of the text. It orders the groups, and rows with the same key share
    a shard. A group that exceeds the capacity gets its own shard, and the rest are balanced without it. With fewer
    groups than shards, the last shards stay empty. Slots are ordered by a hash of group and id, which spreads copies
    across their shard deterministically. For thousands of shards, setting ``tolerance`` reduces the number of passes:
    the largest shard may then exceed the optimum by that amount.

    A null group is treated as 0, and a size that is null or below 1 as 1. Rows with null or duplicate ids each get
    their own slot, with ties in unspecified order; heavily duplicated rows come last in their shard. Other columns are
    preserved, but the two output columns overwrite any with the same name. Empty input returns no rows.
    """
    group = F.coalesce(group.cast("long"), F.lit(0))
    sort_key = F.xxhash64(group, id_col)
    row_size = F.greatest(size.cast("long"), F.lit(1))
    sizes_df = save(
        rows.select(
            group.alias("group"), row_size.alias("size"), sort_key.alias("turn")
        ),
        "group-sizes",
    )
    plan = plan_shards(sizes_df, shards, tolerance)

    # Number each shard's rows in parallel buckets. Buckets are hash ranges, so the bucket count does not affect slots.
    bucket_bits = max(
        _MIN_BUCKET_BITS, (sizes_df.count() // (shards * _ROWS_PER_BUCKET)).bit_length()
    )

    def build_bucket_key(
        group: Column, sort_key: Column, is_skewed: bool = False
    ) -> Column:
        bucket_id = (
            sort_key if is_skewed else F.shiftrightunsigned(sort_key, 64 - bucket_bits)
        )
        salt = F.spark_partition_id() if is_skewed else F.lit(0)
        fields = {
            "shard": plan.shard(group),
            "repeated": F.lit(is_skewed),
            "number": bucket_id,
            "part": salt,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()]).cast(
            _BUCKET_TYPE
        )

    key_col, bucket_col, offset_col = (
        unique_column_name(rows, base_name)
        for base_name in ("turn", "lane", "lane_start")
    )
    skewed_keys_df = F.broadcast(
        save(find_skewed_keys(sizes_df, "turn").select("turn"), "repeated-turns")
    )
    unskewed_df, skewed_df = (
        rows.withColumn(key_col, sort_key).join(
            skewed_keys_df.toDF(key_col), key_col, how
        )
        for how in ("left_anti", "left_semi")
    )
    # Salt skewed rows by input partition. Materialize them so that counting and numbering see the same buckets.
    salted_df = save(
        skewed_df.withColumn(
            bucket_col, build_bucket_key(group, sort_key, is_skewed=True)
        ),
        "repeated-rows",
    )
    buckets_df = sizes_df.join(skewed_keys_df, "turn", "left_anti").select(
        build_bucket_key(F.col("group"), F.col("turn")).alias(bucket_col)
    )
    counts_df = (
        buckets_df.union(salted_df.select(bucket_col)).groupBy(bucket_col).count()
    )

    shard = F.col(bucket_col)["shard"]
    bucket_offset = F.sum("count").over(
        Window.partitionBy(shard).orderBy(bucket_col)
    ) - F.col("count")
    offsets_df = counts_df.select(bucket_col, bucket_offset.alias(offset_col))
    joined_df = (
        unskewed_df.withColumn(bucket_col, build_bucket_key(group, sort_key))
        .union(salted_df)
        .join(offsets_df, bucket_col)
    )
    slot = (
        F.col(offset_col)
        + F.row_number().over(Window.partitionBy(bucket_col).orderBy(key_col))
        - 1
    )
    return joined_df.withColumns({"shard": shard, "slot": slot}).drop(
        key_col, bucket_col, offset_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one ``shard=N`` directory per shard, each file holding a sorted slot range. The path must not exist."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(path, partitionBy="shard")


def plan_shards(sizes_df: DataFrame, shards: int, tolerance: int = 0) -> ShardPlan:
    """Compute optimal shard boundaries from materialized rows with a long ``group`` and a positive ``size``."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ranges = _split_ranges(sizes_df, [_GroupRange(-(2**63), 2**63 - 1, 0)])
    while True:
        range_ends = list(accumulate(group_range.size for group_range in ranges))
        splittable = [
            group_range.low < group_range.high and group_range.size > tolerance
            for group_range in ranges
        ]
        capacity, shard_ends = _find_min_capacity(range_ends, splittable, shards)
        boundary_indices = [bisect_right(range_ends, end) for end in shard_ends]
        split_indices = {
            i
            for i, end in zip(boundary_indices, shard_ends)
            if i < len(ranges) and end > _start(range_ends, i)
        }
        if not split_indices:
            return ShardPlan(
                tuple(ranges[i].low for i in boundary_indices if i < len(ranges)),
                capacity,
            )
        # The capacity will increase slightly and shift the boundaries, so split the adjacent ranges as well.
        candidate_indices = {i + offset for i in split_indices for offset in (-1, 0, 1)}
        ranges_to_split = [
            group_range
            for i, group_range in enumerate(ranges)
            if i in candidate_indices and splittable[i]
        ]
        ranges = sorted(
            set(ranges)
            .difference(ranges_to_split)
            .union(_split_ranges(sizes_df, ranges_to_split))
        )


def _split_ranges(sizes_df: DataFrame, ranges: list[_GroupRange]) -> list[_GroupRange]:
    """Split ranges into non-empty subranges: at most ``_RANGES_PER_PASS``, or 17 per input range if that is more."""
    split_bits = max(
        _MIN_SPLIT_BITS, (_RANGES_PER_PASS // len(ranges)).bit_length() - 2
    )
    range_rows = [
        (i, r.high, max((r.high - r.low).bit_length() - split_bits, 0))
        for i, r in enumerate(ranges, 1)
    ]
    ranges_df = F.broadcast(
        create_literal_dataframe(
            sizes_df.sparkSession, range_rows, "cell int, high long, shift int"
        )
    )
    indexed_df = sizes_df.withColumn(
        "cell", rank_among(F.col("group"), [r.low for r in ranges])
    )
    in_range_df = indexed_df.join(ranges_df, "cell").where(
        F.col("group") <= F.col("high")
    )
    subranges = in_range_df.groupBy(
        "cell", F.call_function("shiftright", F.col("group"), F.col("shift"))
    )
    return sorted(
        _GroupRange(*row[2:])
        for row in subranges.agg(
            F.min("group"), F.max("group"), F.sum("size")
        ).collect()
    )


def _find_min_capacity(
    range_ends: list[int], splittable: list[bool], shards: int
) -> tuple[int, list[int]]:
    """Return the smallest capacity at which the greedy fill fits all groups, and each shard's cumulative end offset."""
    total_size = _start(range_ends, len(range_ends))
    capacity = bisect_left(
        range(total_size),
        True,
        key=lambda candidate: _greedy_fill(range_ends, splittable, shards, candidate)[
            -1
        ]
        == total_size,
    )
    return capacity, _greedy_fill(range_ends, splittable, shards, capacity)


def _greedy_fill(
    range_ends: list[int], splittable: list[bool], shards: int, capacity: int
) -> list[int]:
    shard_ends, assigned_size = [], 0
    for _ in range(shards):
        range_index = bisect_right(range_ends, assigned_size + capacity)
        if range_index < len(range_ends) and splittable[range_index]:
            assigned_size += capacity
        elif (
            range_index < len(range_ends)
            and _start(range_ends, range_index) == assigned_size
        ):
            assigned_size = range_ends[range_index]
        else:
            assigned_size = _start(range_ends, range_index)
        shard_ends.append(assigned_size)
    return shard_ends


def _start(range_ends: list[int], range_index: int) -> int:
    return range_ends[range_index - 1] if range_index else 0
