"""Feature drift metrics for each dataset relative to a baseline dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.errors import NoTrainingData
from sensorflock.operators.scaling import unpivot_by_feature, moment_columns


def compute_drift(
    df: DataFrame, features: Sequence[str], group_col: str, baseline: str
) -> DataFrame:
    """Compute drift metrics from valid rows, returning one row per feature and non-baseline group.

    ``mean_shift`` and ``std_ratio`` are in units of the baseline standard deviation, and are null if it is 0.
    ``n_outside`` counts the rows outside the baseline's min/max range. Every row is read once.
    """
    range_aggs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in features
        for agg_fn in (F.min, F.max)
    ]
    (base_stats,) = (
        df.where(F.col(group_col) == baseline)
        .agg(*moment_columns(features), *range_aggs)
        .collect()
    )
    if not base_stats.n_rows:
        raise NoTrainingData(f"{baseline} has no usable rows")

    out_of_range_aggs = [
        F.count_if(
            ~F.col(name).between(base_stats[f"min_{name}"], base_stats[f"max_{name}"])
        ).alias(f"n_outside_{name}")
        for name in features
    ]
    stats_df = (
        df.where(F.col(group_col) != baseline)
        .groupBy(group_col)
        .agg(*moment_columns(features), *out_of_range_aggs)
    )
    base_cols = {
        f"base_{m}_{name}": F.lit(base_stats[f"{m}_{name}"])
        for name in features
        for m in ("mean", "std")
    }
    metrics = ["mean", "std", "base_mean", "base_std", "n_outside"]
    return unpivot_by_feature(
        stats_df.withColumns(base_cols), features, metrics
    ).select(
        group_col,
        "feature",
        "n_rows",
        F.try_divide(F.col("mean") - F.col("base_mean"), "base_std").alias(
            "mean_shift"
        ),
        F.try_divide("std", "base_std").alias("std_ratio"),
        "n_outside",
    )
