"""Clustering and PCA queries on high-dimensional feature vectors."""

from pyspark.sql import DataFrame, SparkSession

from sensorflock.functions.columns import cluster_name
from sensorflock.functions.vectors import is_finite_vector
from sensorflock.models.tree import path_to
from sensorflock.operators.bisecting import fit_bisecting
from sensorflock.operators.clustering import DEFAULT_SEEDS
from sensorflock.operators.kmeans import fit_kmeans
from sensorflock.operators.wide import (
    fit_pca_from_vectors,
    training_vectors,
    predict_vector_cluster,
    project_vector,
)
from sensorflock.queries.inputs import empty_if_no_training_data
from sensorflock.sources.tables import read_table

VECTOR_COLUMN = "embedding"
VECTOR_DIM = 64
N_CLUSTERS = 10
N_LEAVES = 6


@empty_if_no_training_data("vec_id bigint, prediction int")
def wide_vector_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with ten clusters and return each vector's cluster."""
    vectors_df = _read_usable_vectors(spark, data_dir)
    with training_vectors(vectors_df, VECTOR_COLUMN, VECTOR_DIM) as points:
        model = fit_kmeans(points, N_CLUSTERS, DEFAULT_SEEDS["kmeans"])
    return vectors_df.select(
        "vec_id", predict_vector_cluster(VECTOR_COLUMN, model).alias("prediction")
    )


@empty_if_no_training_data("vec_id bigint, leaf_path string")
def wide_vector_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bisecting k-means with six leaves and return each vector's root-to-leaf path."""
    vectors_df = _read_usable_vectors(spark, data_dir)
    with training_vectors(vectors_df, VECTOR_COLUMN, VECTOR_DIM) as points:
        tree = fit_bisecting(points, N_LEAVES, DEFAULT_SEEDS["bisecting"])
    scored_df = vectors_df.withColumn(
        "prediction", predict_vector_cluster(VECTOR_COLUMN, tree)
    )
    return scored_df.select(
        "vec_id",
        cluster_name([path_to(leaf) for leaf in tree.leaves]).alias("leaf_path"),
    )


@empty_if_no_training_data("vec_id bigint, x double, y double")
def wide_vector_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each vector onto the first two principal components for plotting."""
    vectors_df = _read_usable_vectors(spark, data_dir)
    pca_model = fit_pca_from_vectors(vectors_df, VECTOR_COLUMN, VECTOR_DIM)
    return vectors_df.withColumn(
        "position", project_vector(VECTOR_COLUMN, pca_model)
    ).select("vec_id", "position.*")


def _read_usable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").where(
        is_finite_vector(VECTOR_COLUMN, VECTOR_DIM)
    )
