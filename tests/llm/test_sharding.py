import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflock.llm.queries import balanced_shards
from sensorflock.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)


def compute_min_shard_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum feasible shard capacity, using dynamic programming over all split points."""
    prefix_sums = np.array([0, *accumulate(sizes)])
    min_capacities = prefix_sums
    for _ in range(num_shards - 1):
        min_capacities = np.array(
            [
                np.maximum(min_capacities[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return min_capacities[-1]


def count_required_shards(sizes: list[int], capacity: int) -> int:
    num_shards, load = 1, 0
    for size in sizes:
        num_shards, load = (
            (num_shards + 1, size)
            if load + size > capacity
            else (num_shards, load + size)
        )
    return num_shards


def assert_contiguous_slots(rows: list) -> None:
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_balances_corpus_across_eight_shards_and_colocates_duplicates(
    run_on_corpus, documents
):
    rows = run_on_corpus(balanced_shards)
    contents = {
        doc_id: (row["text"] or "").encode() for doc_id, row in documents.items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in sorted(contents.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    shard_sizes = Counter()
    group_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += row.size
        group_sizes[contents[row.doc_id]] += row.size
        shards_by_text[contents[row.doc_id]].add(row.shard)
    assert sorted(shard_sizes) == list(range(8)) and all(
        len(shard_ids) == 1 for shard_ids in shards_by_text.values()
    )
    assert max(shard_sizes.values()) <= shard_sizes.total() / 8 + max(
        group_sizes.values()
    )
    assert_contiguous_slots(rows)


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_shard_boundaries_are_optimal_for_clustered_keys(spark, shards):
    rng = random.Random(shards)
    keys = sorted(
        {
            rng.choice([-(2**63), 0, 2**40, 2**63 - 999]) + rng.randrange(999)
            for _ in range(500)
        }
    )
    sizes = [int(rng.paretovariate(1.2) * 10) for _ in keys]
    plan = plan_shards(table(spark, zip(keys, sizes), "group long, size long"), shards)
    shard_sizes = np.bincount(
        np.searchsorted(np.array(plan.cuts, np.int64), keys, side="right"), sizes
    )
    assert len(
        shard_sizes
    ) <= shards and shard_sizes.max() == compute_min_shard_capacity(sizes, shards)


def test_capacity_is_minimal_when_groups_far_outnumber_buckets(spark):
    groups_df = spark.range(300_000).select(
        F.xxhash64("id").alias("group"), (F.col("id") % 97 + 1).alias("size")
    )
    sizes = groups_df.orderBy("group").toArrow()["size"].to_pylist()
    capacity = plan_shards(groups_df, 8).capacity
    assert (
        count_required_shards(sizes, capacity)
        <= 8
        < count_required_shards(sizes, capacity - 1)
    )
    approx_plan = plan_shards(groups_df, 8, tolerance=5000)
    assert (
        groups_df.groupBy(approx_plan.shard(F.col("group")))
        .sum("size")
        .agg(F.max("sum(size)"))
        .first()[0]
        <= capacity + 5000
    )


def test_isolates_oversized_group_and_assigns_slots_to_null_rows(spark, tmp_path):
    rows = [(doc_id, 50, 10) for doc_id in range(300)] + [
        (doc_id, doc_id, 6) for doc_id in range(101) if doc_id != 50
    ]
    rows += [(None, None, None), (None, None, None)]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, family long, weight long")
    )
    sharded_df = assign_shards(input_df, 5, group=F.col("family"), size=F.col("weight"))
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row.shard for row in written_rows) == {
        0: 27,
        1: 25,
        2: 300,
        3: 25,
        4: 25,
    }
    assert_contiguous_slots(written_rows)
    assert_conflicting_columns_preserved(written_rows)
