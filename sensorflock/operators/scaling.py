"""Feature statistics and z-scores, for a whole table, a few named datasets or any number of groups."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sensorflock.errors import NoTrainingData
from sensorflock.functions.algebra import (
    array_of,
    coordinates,
    apply_steps_without_temp_columns,
    quoted,
)
from sensorflock.models import Scaler
from sensorflock.models.scaler import z_score_step
from sensorflock.operators.joins import join_lookup


def moment_columns(features: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for ``n_rows`` and each feature's ``mean_`` and sample ``std_``.

    Constant features are detected by ``min = max``. Merging partial means can give them a standard deviation
    of 1e-16, which would amplify rounding errors into z-scores of order one.
    """
    columns = [F.count("*").alias("n_rows")]
    for name, expr in zip(features, coordinates(features)):
        is_constant = f"min({expr}) = max({expr})"
        columns.append(
            F.expr(
                f"IF({is_constant}, min({expr}), avg({expr})) AS {quoted(f'mean_{name}')}"
            )
        )
        columns.append(
            F.expr(
                f"IF({is_constant}, 0D, stddev_samp({expr})) AS {quoted(f'std_{name}')}"
            )
        )
    return columns


def feature_moments(
    rows: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate valid rows into one row of ``moment_columns`` per group. Also supports streaming DataFrames."""
    return rows.groupBy(*group_cols).agg(*moment_columns(features))


def unpivot_by_feature(
    wide_df: DataFrame, features: Sequence[str], stats: Sequence[str]
) -> DataFrame:
    """Unpivot ``<stat>_<feature>`` columns into one row per ``feature`` with one column per statistic."""
    structs = [
        F.struct(
            F.lit(name).alias("feature"),
            *[F.col(f"{stat}_{name}").alias(stat) for stat in stats],
        )
        for name in features
    ]
    stat_cols = {f"{stat}_{name}" for stat in stats for name in features}
    return wide_df.select(
        *[name for name in wide_df.columns if name not in stat_cols],
        F.inline(F.array(*structs)),
    )


def fit_scaler(rows: DataFrame, features: Sequence[str]) -> tuple[Scaler, int]:
    """Fit a scaler to valid rows and return it with the row count."""
    (moments,) = feature_moments(rows, features).collect()
    if not moments.n_rows:
        raise NoTrainingData("no usable rows to fit a scaler to")
    return _scaler_from_moments(moments, features), moments.n_rows


def fit_scalers(
    rows: DataFrame, features: Sequence[str], group_col: str, groups: Sequence[str]
) -> dict[str, Scaler]:
    """Fit a scaler for each non-empty group in ``groups``, in a single pass."""
    moments_df = feature_moments(
        rows.where(F.col(group_col).isin(*groups)), features, [group_col]
    )
    return {
        row[group_col]: _scaler_from_moments(row, features)
        for row in sorted(moments_df.collect())
    }


def standardize_with_scalers(
    rows: DataFrame,
    features: Sequence[str],
    group_col: str,
    scalers: Mapping[str, Scaler],
) -> DataFrame:
    """Add ``z_`` columns using each group's scaler, without a join. Groups that have no scaler are dropped."""
    if not scalers:
        return Scaler.identity(len(features)).transform(
            rows.where(F.lit(False)), features
        )
    group_index = F.coalesce(
        *[F.when(F.col(group_col) == group, i) for i, group in enumerate(scalers)]
    )
    means = [
        f"{array_of(values)}[_group]"
        for values in np.transpose([s.mean for s in scalers.values()])
    ]
    divisors = [
        f"{array_of(values)}[_group]"
        for values in np.transpose([s.divisors for s in scalers.values()])
    ]
    indexed_df = rows.where(F.col(group_col).isin(*scalers)).withColumn(
        "_group", group_index
    )
    return apply_steps_without_temp_columns(
        indexed_df, [z_score_step(features, means, divisors)]
    ).drop("_group")


def standardize_per_group(
    rows: DataFrame, features: Sequence[str], group_col: str
) -> DataFrame:
    """Add ``z_`` columns using per-group statistics. Handles high-cardinality and skewed group keys."""
    moments_df = feature_moments(rows, features, [group_col]).drop("n_rows")
    means = [quoted(f"mean_{name}") for name in features]
    divisors = [
        f"IF({std} > 0, {std}, double('Infinity'))"
        for std in (quoted(f"std_{name}") for name in features)
    ]
    scaled_df = apply_steps_without_temp_columns(
        join_lookup(rows, moments_df, group_col),
        [z_score_step(features, means, divisors)],
    )
    return scaled_df.drop(*moments_df.drop(group_col).columns)


def _scaler_from_moments(moments: Row, features: Sequence[str]) -> Scaler:
    return Scaler(
        [moments[f"mean_{name}"] for name in features],
        [moments[f"std_{name}"] for name in features],
    )
