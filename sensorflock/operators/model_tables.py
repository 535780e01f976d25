"""Convert fitted models to small DataFrames for reporting."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from sensorflock.frames import double_fields_ddl, create_small_dataframe
from sensorflock.models import (
    Centers,
    ClusterTotals,
    ClusterTree,
    PrincipalPlane,
    Scaler,
)
from sensorflock.operators.clustering import ClusterModel
from sensorflock.operators.mixtures import FittedMixture


def build_centers_table(
    spark: SparkSession, model: ClusterModel, features: Sequence[str], scaler: Scaler
) -> DataFrame:
    """Return one row per centre and feature, as fitted (``center_z``) and in sensor units (``center_raw``)."""
    unscaled = scaler.unscale(model.centers)
    rows = [
        (j, name, model.centers[j, i], unscaled[j, i])
        for j in range(model.k)
        for i, name in enumerate(features)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "cluster_id int, feature string, center_z double, center_raw double",
    )


def build_clusters_table(
    spark: SparkSession, model: Centers, totals: ClusterTotals, features: Sequence[str]
) -> DataFrame:
    """Return one row per cluster with its centre (one column per feature), ``n_rows`` and ``cluster_cost``."""
    rows = [
        (j, *model.centers[j], int(totals.sizes[j]), totals.costs[j])
        for j in range(model.k)
    ]
    schema = f"cluster_id int, {double_fields_ddl(features)}, n_rows bigint, cluster_cost double"
    return create_small_dataframe(spark, rows, schema)


def build_tree_table(
    spark: SparkSession,
    tree: ClusterTree,
    totals: ClusterTotals,
    features: Sequence[str],
) -> DataFrame:
    """Return one row per node with ``is_leaf``, its centre, and the row count of its subtree (``n_rows``)."""
    rows = [
        (
            node,
            node in tree.leaves,
            *center,
            int(totals.sizes[tree.clusters_under(node)].sum()),
        )
        for node, center in tree.nodes.items()
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"node_id int, is_leaf boolean, {double_fields_ddl(features)}, n_rows bigint",
    )


def build_mixtures_table(
    spark: SparkSession, fits: Sequence[FittedMixture], features: Sequence[str]
) -> DataFrame:
    """Return one row per mixture (identified by ``k``), component and ordered pair of features."""
    rows = [
        (
            model.k,
            c,
            feature_i,
            feature_j,
            model.weights[c],
            model.centers[c, i],
            model.covariances[c, i, j],
            log_likelihood,
        )
        for model, log_likelihood in fits
        for c in range(model.k)
        for (i, feature_i), (j, feature_j) in product(enumerate(features), repeat=2)
    ]
    schema = (
        "k int, component int, feature_i string, feature_j string, "
        "weight double, mean_i double, covariance double, log_likelihood double"
    )
    return create_small_dataframe(spark, rows, schema)


def build_axes_table(
    spark: SparkSession, plane: PrincipalPlane, features: Sequence[str]
) -> DataFrame:
    """Return each PCA axis's loadings and explained variance. Empty if no feature varies, as the axes are arbitrary."""
    rows = [
        (axis_number, name, loading, variance, variance / plane.total_variance)
        for axis_number, (axis, variance) in enumerate(
            zip(plane.axes, plane.variances), start=1
        )
        for name, loading in zip(features, axis)
        if plane.total_variance > 0
    ]
    schema = "axis int, feature string, loading double, axis_variance double, variance_share double"
    return create_small_dataframe(spark, rows, schema)
