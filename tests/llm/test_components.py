import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from sensorflock.llm.columns import rank_among, prefix_sums
from sensorflock.llm.components import find_connected_components
from sensorflock.llm.joins import (
    iter_member_pairs,
    self_join_in_blocks,
    filter_to_duplicate_keys,
)
from tests.llm.corpus import components, table


def test_finds_connected_components_of_chains_and_hub_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(1).sample(range(-5000, 5000), 700)
    edges = [
        *pairwise(nodes[:40]),
        *[(nodes[40], leaf) for leaf in nodes[41:600]],
        *zip(nodes[600::2], nodes[601::2]),
    ]
    result = find_connected_components(
        table(spark, [*edges, *edges[:9], (7000, 7000)], "node long, other long")
    ).collect()
    assert sorted(map(tuple, result)) == sorted(
        pair for pair in components(nodes, edges).items() if pair[0] != pair[1]
    )


def test_hot_key_is_balanced_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_key = F.when(F.col("id") < 20_000, -1).otherwise(F.floor(F.col("id") / 2))
    duplicates_df = filter_to_duplicate_keys(
        spark.range(60_001).withColumn("key", skewed_key), "key", "id"
    )
    partition_sizes = [
        row["count"]
        for row in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 1.3 * 60_000 / 8


@pytest.mark.parametrize("core_size", [0, 50, 70])
def test_block_self_join_emits_each_bucket_pair_once_excluding_core_pairs(
    spark, core_size
):
    buckets = {0: range(70), 1: range(70, 73), 2: range(73, 74), 3: range(74, 83)}
    entries = table(
        spark,
        [(key, node) for key, nodes in buckets.items() for node in nodes],
        "bucket int, node long",
    )
    pair_counts = Counter()
    core = F.col("node") < core_size, F.when(F.col("bucket") == 0, core_size).otherwise(
        0
    )
    blocks = self_join_in_blocks(
        filter_to_duplicate_keys(entries, "bucket", "node"), F.col("node"), 8, core
    )
    for batch in blocks.toArrow().to_batches():
        members = batch["members"].flatten().to_numpy()
        assert max(batch["members"].value_lengths().to_pylist()) < 35
        for left, right in iter_member_pairs(batch, at_once=50):
            pair_counts.update(
                map(frozenset, zip(members[left].tolist(), members[right].tolist()))
            )
    all_pairs = [pair for nodes in buckets.values() for pair in combinations(nodes, 2)]
    assert pair_counts == Counter(
        frozenset(pair) for pair in all_pairs if max(pair) >= core_size
    )


def test_rank_among_and_prefix_sums(spark):
    ranks = (
        spark.range(-1, 10).select(rank_among(F.col("id"), [0, 2, 3, 5, 8])).collect()
    )
    assert [rank for rank, in ranks] == [0, 1, 1, 2, 3, 3, 4, 4, 4, 5, 5]
    lengths = [0, 1, 255, 256, 257, 600]
    totals = (
        spark.range(1)
        .select(*[prefix_sums(F.array_repeat(F.lit(2), length)) for length in lengths])
        .first()
    )
    assert list(totals) == [list(range(0, 2 * length + 1, 2)) for length in lengths]
