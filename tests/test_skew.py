"""Test the code paths for hot keys and lookups too large to broadcast by lowering their thresholds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sensorflock.operators import per_group
from sensorflock.operators.group_models import (
    fit_kmeans_per_group,
    fit_mixture_per_group,
)
from sensorflock.operators.joins import join_lookup
from sensorflock.operators.kmeans import StoppingCriteria
from sensorflock.operators.ranking import bottom_n_per_group, rank_descending
from sensorflock.operators.sampling import balanced_sample
from sensorflock.queries.house_models import ROOM_STATES, INITIAL_SEGMENT_MIXTURE
from sensorflock.queries.inputs import read_usable_roads, read_usable_rooms
from tests.tables import ROAD_FEATURES, ROOM_FEATURES, assert_same_rows


def test_large_lookup_join_matches_inner_join_without_shuffling_hot_keys(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    lookup_df = spark.range(990).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, "key", broadcast_rows=50)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 5000
    )


def test_sharded_room_kmeans_matches_unsharded(spark, tables):
    args = (
        read_usable_rooms(spark, str(tables.folder)),
        "room_id",
        ROOM_FEATURES,
        "occupancy",
        ROOM_STATES,
    )
    sharded_df = fit_kmeans_per_group(
        *args, stopping=StoppingCriteria(max_iterations=4), max_task_rows=60
    )
    assert_same_rows(
        sharded_df,
        fit_kmeans_per_group(*args, stopping=StoppingCriteria(max_iterations=4)),
    )


def test_segment_mixtures_are_unchanged_with_broadcast_disabled(
    spark, tables, monkeypatch
):
    args = (
        read_usable_roads(spark, str(tables.folder)),
        "segment_id",
        ROAD_FEATURES,
        INITIAL_SEGMENT_MIXTURE,
    )
    expected = fit_mixture_per_group(*args, iterations=3).toArrow()
    monkeypatch.setattr(per_group, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(per_group, "_BROADCAST_STATES", 0)
    assert_same_rows(
        fit_mixture_per_group(*args, iterations=3, max_task_rows=16), expected
    )


@pytest.mark.parametrize("n", [1, 20, 5000])
def test_bottom_n_per_group_is_exact_with_ties_and_duplicates(spark, n):
    rng = np.random.default_rng(0)
    readings = pd.DataFrame(
        {"g": rng.choice(3, 3000, p=[0.9, 0.099, 0.001]), "id": range(3000)}
    )
    readings["value"] = rng.integers(0, 400, len(readings))
    duplicates = readings.nsmallest(1, "value").sample(1500, replace=True)
    expected = readings.sort_values(["value", "id"]).groupby("g").head(n)
    actual = bottom_n_per_group(
        spark.createDataFrame(pd.concat([readings, duplicates])),
        "g",
        "value",
        ["id"],
        n,
    )
    expected = expected.assign(rank=expected.groupby("g").cumcount() + 1)
    assert_same_rows(actual.select(*expected.columns), expected)


def test_ranks_are_global_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(5000).selectExpr(
        "id", "IF(id % 3 = 0, 0.5D, (id * 7919 % 701) / 701) AS share"
    )
    expected = df.toPandas()
    expected["rank"] = expected.share.rank(method="min", ascending=False).astype(int)
    assert_same_rows(rank_descending(df, "share", "rank"), expected)


def test_balanced_sample_keeps_small_cluster_and_downsamples_large_cluster(spark):
    scored_df = spark.range(100_000).selectExpr("id", "int(id < 7) AS prediction")
    sample = balanced_sample(scored_df, 50, seed=3).toPandas()
    assert sample.groupby(["prediction", "cluster_rows"]).id.nunique().to_dict() == {
        (0, 99_993): 50,
        (1, 7): 7,
    }
