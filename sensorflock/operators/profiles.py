"""Unsupervised cluster profiling: sizes, feature means, quantiles and silhouette scores."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.frames import double_fields_ddl, create_small_dataframe
from sensorflock.functions import algebra
from sensorflock.models import Centers
from sensorflock.operators.evaluation import fill_missing_clusters
from sensorflock.operators.scaling import unpivot_by_feature
from sensorflock.operators.sketches import lane, merged_sketch
from sensorflock.operators.totals import cluster_totals

# KLL quantile sketch size. Keeps a percentile's rank error below 0.15% of the rows with 99% confidence.
_SKETCH_SIZE = 2000


def cluster_sizes(scored_df: DataFrame, k: int) -> DataFrame:
    """Return ``cluster_id``, ``k`` and ``n_rows`` for each of the ``k`` clusters, including empty ones."""
    counts_df = scored_df.groupBy(F.col("prediction").alias("cluster_id")).agg(
        F.count("*").alias("n_rows")
    )
    return fill_missing_clusters(counts_df, k).select(
        "cluster_id", F.lit(k).alias("k"), "n_rows"
    )


def profile_clusters(
    rows: DataFrame, features: Sequence[str], model: Centers
) -> DataFrame:
    """Return the size, row share, cost and feature means of each cluster, including empty ones."""
    (totals,) = cluster_totals(rows, features, [model])
    n_rows = totals.sizes.sum()
    profiles = [
        (
            j,
            model.k,
            int(size),
            size / n_rows if n_rows else None,
            cost,
            *[s / size if size else None for s in sums],
        )
        for j, (size, cost, sums) in enumerate(
            zip(totals.sizes, totals.costs, totals.sums)
        )
    ]
    mean_fields = double_fields_ddl(f"mean_{name}" for name in features)
    schema = f"cluster_id int, k int, n_rows bigint, row_share double, cluster_cost double, {mean_fields}"
    return create_small_dataframe(rows.sparkSession, profiles, schema)


def feature_quantiles(scored_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the exact range and approximate 5th, 50th and 95th percentiles per non-empty cluster and feature."""
    stat_templates = {
        "min_value": "min({})",
        "max_value": "max({})",
        "sketch": f"kll_sketch_agg_double({{}}, {_SKETCH_SIZE})",
    }
    partial_aggs = [
        F.expr(template.format(expr)).alias(f"{stat}_{name}")
        for name, expr in zip(features, algebra.coordinates(features))
        for stat, template in stat_templates.items()
    ]
    partial_df = (
        scored_df.withColumn("_lane", lane())
        .groupBy("prediction", "_lane")
        .agg(F.count("*").alias("n"), *partial_aggs)
    )
    merge_funcs = dict(zip(stat_templates, [F.min, F.max, merged_sketch]))
    final_aggs = [
        merge(f"{stat}_{name}").alias(f"{stat}_{name}")
        for name in features
        for stat, merge in merge_funcs.items()
    ]
    wide_df = partial_df.groupBy(F.col("prediction").alias("cluster_id")).agg(
        F.sum("n").alias("n_rows"), *final_aggs
    )
    percentiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p:02}")
        for p in (5, 50, 95)
    ]
    return unpivot_by_feature(wide_df, features, list(stat_templates)).select(
        "cluster_id", "feature", "n_rows", "min_value", "max_value", *percentiles
    )


def compute_silhouettes(
    rows: DataFrame, features: Sequence[str], model: Centers
) -> DataFrame:
    """Compute the mean squared-distance silhouette for each non-empty cluster and across all rows.

    A row's mean squared distance to a cluster's rows equals its squared distance to their mean plus their
    variance. Two passes therefore give the exact value without computing pairwise distances. With only one
    non-empty cluster the silhouettes are null.
    """
    schema = (
        "cluster_id int, n_rows bigint, silhouette double, overall_silhouette double"
    )
    (totals,) = cluster_totals(rows, features, [model])
    sizes = totals.sizes
    non_empty_ids = np.flatnonzero(totals.sizes)
    if len(non_empty_ids) < 2:
        return create_small_dataframe(
            rows.sparkSession,
            [(j, int(sizes[j]), None, None) for j in non_empty_ids],
            schema,
        )

    means = totals.means(if_empty=model.centers)
    variances = totals.costs / np.maximum(sizes, 1) - (
        (means - model.centers) ** 2
    ).sum(axis=1)
    steps = _silhouette_steps(
        algebra.coordinates(features), sizes, means, np.maximum(variances, 0.0)
    )
    scored_df = algebra.apply_steps(model.transform(rows, features), steps)
    sums = dict(scored_df.groupBy("prediction").sum("_silhouette").collect())
    overall = sum(sums.values()) / sizes.sum()
    return create_small_dataframe(
        rows.sparkSession,
        [(j, int(sizes[j]), sums[j] / sizes[j], overall) for j in non_empty_ids],
        schema,
    )


def _silhouette_steps(
    point: algebra.Terms, sizes: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> list[algebra.ProjectionStep]:
    names = [f"_mean_to_{j}" for j in range(len(sizes))]
    mean_distances = [
        f"{algebra.squared_distance(point, mean)} + {variance}"
        for mean, variance in zip(algebra.literals(means), algebra.literals(variances))
    ]
    # Exclude the row itself from its intra-cluster distance, which is undefined for a singleton cluster.
    intra_cluster = [
        f"{name} * {algebra.literal(n / (n - 1))}" if n > 1 else "NULL"
        for name, n in zip(names, sizes)
    ]
    inter_cluster = [
        algebra.least([other for other, n in zip(names, sizes) if n and other != name])
        for name in names
    ]
    return [
        dict(zip(names, mean_distances)),
        {
            "_own": algebra.term_at("prediction", intra_cluster),
            "_other": algebra.term_at("prediction", inter_cluster),
        },
        {
            "_silhouette": "IF(_own <> _other, (_other - _own) / greatest(_own, _other), 0D)"
        },
    ]
