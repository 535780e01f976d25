"""Small samples of scored rows, for previews and plots."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflock.frames import collect_at_most
from sensorflock.functions.columns import count_literal
from sensorflock.operators.ranking import MAX_GROUPS


def limit_per_group(
    rows: DataFrame, group_col: str, groups: Sequence[str], n: int
) -> DataFrame:
    """Return up to ``n`` arbitrary rows from each listed group. Rows are unsorted, so tasks can stop reading early."""
    return reduce(
        DataFrame.unionByName,
        [rows.where(F.col(group_col) == group).limit(n) for group in groups],
    )


def sample_rows(rows: DataFrame, n: int, n_rows: int, seed: int) -> DataFrame:
    """Sample ``n`` of the table's ``n_rows`` rows uniformly without replacement, or all if there are fewer."""
    return (
        _prefilter_by_random_key(rows, n, F.lit(n_rows), seed)
        .orderBy("_lot")
        .limit(n)
        .drop("_lot")
    )


def balanced_sample(scored_df: DataFrame, n: int, seed: int) -> DataFrame:
    """Uniformly sample ``n`` rows per cluster, or all if it has fewer, adding ``draw_no`` and ``cluster_rows``."""
    sizes = dict(
        collect_at_most(scored_df.groupBy("prediction").count(), MAX_GROUPS, "clusters")
    )
    size_lookup = F.array(
        *[count_literal(sizes.get(j, 0)) for j in range(max(sizes, default=0) + 1)]
    )
    with_sizes_df = scored_df.withColumn(
        "cluster_rows", size_lookup[F.col("prediction")]
    )
    return (
        _prefilter_by_random_key(with_sizes_df, n, F.col("cluster_rows"), seed)
        .withColumn(
            "draw_no",
            F.row_number().over(Window.partitionBy("prediction").orderBy("_lot")),
        )
        .where(F.col("draw_no") <= n)
        .drop("_lot")
    )


def _prefilter_by_random_key(
    rows: DataFrame, n: int, population_size: Column, seed: int
) -> DataFrame:
    """Add a random sort key, ``_lot``, and keep the rows whose key is likely to be among the ``n`` lowest.

    The threshold keeps ``4 n + 200`` rows on average, and fewer than ``n`` with a probability below 1e-60.
    """
    return rows.withColumn("_lot", F.rand(seed)).where(
        F.col("_lot") * population_size < 4 * n + 200
    )
