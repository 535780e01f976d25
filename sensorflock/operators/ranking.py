"""Top-N selection, ranking and quantile flagging, without sorting a whole table or cluster in one task."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflock.frames import collect_at_most, create_small_dataframe
from sensorflock.operators.joins import BROADCAST_ROWS, join_lookup
from sensorflock.operators.sketches import lane, merged_sketch
from sensorflock.storage.scratch import materialize

# Maximum number of clusters or datasets that can be ranked or sampled together.
MAX_GROUPS = 256

_BUCKETS_PER_RANK = 8

# KLL sketch size. Keeps the threshold's rank error below 0.02% of the rows with 99% confidence.
_TAIL_SKETCH_SIZE = 16_000


def bottom_n_per_group(
    rows: DataFrame,
    group_col: str,
    value_col: str,
    key_cols: Sequence[str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the ``n`` rows with the lowest ``value_col`` per group, for up to ``MAX_GROUPS`` groups.

    Rows in a group are deduplicated on ``key_cols``, which also break ties. ``rank_col`` holds the 1-based rank.

    To avoid shuffling and sorting the whole table, a first pass hashes the keys into buckets and takes each
    bucket's minimum. The ``n`` lowest minima belong to ``n`` distinct readings, so rows above the ``n``-th
    cannot be in the result and are filtered out before ranking.
    """
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(_BUCKETS_PER_RANK * n))
    bounds_df = (
        rows.groupBy(group_col, bucket)
        .agg(F.min(value_col).alias("_lowest"))
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(group_col).orderBy("_lowest")),
        )
        .groupBy(group_col)
        .agg(F.max(F.when(F.col("_place") == n, F.col("_lowest"))).alias("_bound"))
    )
    group_filters = [
        (F.col(group_col) == group)
        & (F.lit(True) if bound is None else F.col(value_col) <= bound)
        for group, bound in collect_at_most(bounds_df, MAX_GROUPS, "groups")
    ]
    return (
        rows.where(reduce(or_, group_filters, F.lit(False)))
        .dropDuplicates([group_col, *key_cols])
        .withColumn(
            rank_col,
            F.row_number().over(
                Window.partitionBy(group_col).orderBy(value_col, *key_cols)
            ),
        )
        .where(F.col(rank_col) <= n)
    )


def rank_descending(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a global descending rank: 1 plus the number of rows with a strictly higher non-null ``value_col``.

    The distinct values are range-partitioned. Each partition is ranked independently and offset by the row
    count of the partitions with higher values.
    """
    rows = materialize(rows)
    value_counts_df = materialize(
        rows.groupBy(value_col)
        .agg(F.count("*").alias("_size"))
        .repartitionByRange(F.desc(value_col))
        .withColumn("_range", F.spark_partition_id())
    )
    sizes = dict(
        sorted(
            collect_at_most(
                value_counts_df.groupBy("_range").sum("_size"),
                BROADCAST_ROWS,
                "partitions",
            )
        )
    )
    offsets = zip(sizes, accumulate(sizes.values(), initial=0))
    offsets_df = create_small_dataframe(
        rows.sparkSession, offsets, "_range int, _above bigint"
    )
    running_count = F.sum("_size").over(
        Window.partitionBy("_range").orderBy(F.desc(value_col))
    )
    ranks_df = value_counts_df.join(F.broadcast(offsets_df), "_range").select(
        value_col,
        (F.col("_above") + running_count - F.col("_size") + 1).alias(rank_col),
    )
    return join_lookup(rows, ranks_df, value_col).select(*rows.columns, rank_col)


def flag_lowest(
    rows: DataFrame, value_col: str, quantile: float, flag_col: str = "flagged"
) -> DataFrame:
    """Flag rows whose ``value_col`` is at or below the given global ``quantile``, estimated with a KLL sketch."""
    sketch = F.kll_sketch_agg_double(value_col, _TAIL_SKETCH_SIZE).alias("sketch")
    sketch_df = (
        rows.withColumn("_lane", lane())
        .groupBy("_lane")
        .agg(sketch)
        .agg(merged_sketch("sketch").alias("sketch"))
    )
    ((threshold,),) = sketch_df.select(
        F.kll_sketch_get_quantile_double("sketch", F.lit(quantile))
    ).collect()
    return rows.withColumn(flag_col, F.col(value_col) <= F.lit(threshold))
