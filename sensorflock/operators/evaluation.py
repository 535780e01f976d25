"""Evaluate predictions against observed labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.frames import create_small_dataframe
from sensorflock.functions.columns import with_computed_once
from sensorflock.sensors import ROOM_LABEL

POOLED = "pooled"


def count_mismatches(label_col: str = ROOM_LABEL) -> Column:
    """Return an aggregate expression counting rows whose non-null label differs from the prediction."""
    return F.count_if(F.col(label_col) != F.col("prediction")).alias("mismatches")


def filter_mismatched_rows(
    scored_df: DataFrame, label_col: str = ROOM_LABEL
) -> DataFrame:
    """Return the rows whose non-null label differs from the prediction."""
    return (
        with_computed_once(
            scored_df, {"_wrong": F.col(label_col) != F.col("prediction")}
        )
        .where("_wrong")
        .drop("_wrong")
    )


def mismatch_rates(
    scored_df: DataFrame, group_cols: Sequence[str], label_col: str = ROOM_LABEL
) -> DataFrame:
    """Compute ``n_rows``, ``mismatches`` and ``mismatch_rate`` per group. Unlabeled rows count only in ``n_rows``."""
    return _add_mismatch_rate(
        scored_df.groupBy(*group_cols).agg(
            F.count("*").alias("n_rows"), count_mismatches(label_col)
        )
    )


def compute_pooled_mismatch_rates(
    scored_df: DataFrame, datasets: Sequence[str], label_col: str = ROOM_LABEL
) -> DataFrame:
    """Compute the mismatch rate of each given dataset, including empty ones, plus an overall ``pooled`` rate."""
    counts_df = mismatch_rates(
        scored_df.where(F.col("dataset").isin(*datasets)), ["dataset"], label_col
    )
    zeros_df = create_small_dataframe(
        scored_df.sparkSession,
        [(name, 0, 0) for name in datasets],
        "dataset string, n_rows long, mismatches long",
    )
    return _add_mismatch_rate(
        zeros_df.unionByName(counts_df.drop("mismatch_rate"))
        .withColumn("dataset", F.explode(F.array("dataset", F.lit(POOLED))))
        .groupBy("dataset")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("mismatches").alias("mismatches"))
    )


def label_clusters_by_majority(
    scored_df: DataFrame,
    k: int,
    is_training: Column,
    class_names: Sequence[str],
    label_col: str = ROOM_LABEL,
) -> DataFrame:
    """Label each of ``k`` clusters with its majority training class (0 or 1) and evaluate on the test rows.

    Ties resolve to class 0. Test errors for both possible labels are counted in the same pass as the training labels.
    """
    label = F.col(label_col)
    counts_df = scored_df.groupBy(F.col("prediction").alias("cluster_id")).agg(
        F.count_if(is_training & (label == 0)).alias("train_empty"),
        F.count_if(is_training & (label == 1)).alias("train_occupied"),
        F.count_if(~is_training).alias("test_rows"),
        F.count_if(~is_training & (label != 0)).alias("not_0"),
        F.count_if(~is_training & (label != 1)).alias("not_1"),
    )
    is_class_1 = F.col("train_occupied") > F.col("train_empty")
    return fill_missing_clusters(counts_df, k).select(
        "cluster_id",
        "train_empty",
        "train_occupied",
        F.when(is_class_1, class_names[1])
        .otherwise(class_names[0])
        .alias("class_name"),
        "test_rows",
        F.when(is_class_1, F.col("not_1"))
        .otherwise(F.col("not_0"))
        .alias("mismatches"),
    )


def fill_missing_clusters(counts_df: DataFrame, k: int) -> DataFrame:
    """Add a row of zeros for each of the ``k`` clusters missing from a table of counts by ``cluster_id``."""
    count_cols = [name for name in counts_df.columns if name != "cluster_id"]
    counts_df = counts_df.select("cluster_id", *count_cols)
    zeros_df = create_small_dataframe(
        counts_df.sparkSession,
        [(j, *[0] * len(count_cols)) for j in range(k)],
        counts_df.schema,
    )
    return (
        counts_df.unionByName(zeros_df)
        .groupBy("cluster_id")
        .agg(*[F.sum(c).alias(c) for c in count_cols])
    )


def _add_mismatch_rate(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("mismatch_rate", F.try_divide("mismatches", "n_rows"))
