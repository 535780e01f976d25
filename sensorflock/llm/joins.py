"""Joins that handle data skew, where a single key accounts for a large share of the rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.llm.tables import save

# Salt only the most frequent keys. This bounds the broadcast size, and no other key can exceed 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 128
MAX_SALTS = 8192

JOIN_BLOCK_SIZE = 512


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized lookup table that has one row per key, with the key's row count in ``rows``.

    Rows with a skewed key are distributed across tasks by hashing ``salt_by``, and the lookup row is replicated to each.
    """
    salted, replicated = salt_both_sides(
        df, lookup, F.broadcast(_top_skewed_keys(lookup, key)), salt_by
    )
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def partition_aware_salt(column: str) -> Column:
    """Return a ``salt_by`` expression that includes the partition id, so rows with equal values are also spread out."""
    return F.hash(column, F.spark_partition_id())


def find_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Return up to ``MAX_SALTED_KEYS`` skewed keys, with each key's number of salt values in the ``salt`` column."""
    return _top_skewed_keys(df.groupBy(key).agg(F.count("*").alias("rows")), key)


def salt_both_sides(
    df: DataFrame, lookup: DataFrame, skewed_keys: DataFrame, salt_by: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each row of ``df`` and replicate each ``lookup`` row for every salt of its key.

    ``skewed_keys`` has two columns: the join key and its number of salts.
    """
    key, salt_col = skewed_keys.columns
    n_salts = F.coalesce(salt_col, F.lit(1))
    salted = df.join(skewed_keys, key, "left").withColumn(
        salt_col, F.pmod(F.hash(salt_by), n_salts)
    )
    return salted, lookup.join(skewed_keys, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )


def _top_skewed_keys(key_counts: DataFrame, key: str) -> DataFrame:
    n_salts = F.least(F.ceil(F.col("rows") / ROWS_PER_SALT), F.lit(MAX_SALTS)).cast(
        "int"
    )
    top_keys = (
        key_counts.where(F.col("rows") > ROWS_PER_SALT)
        .orderBy(F.desc("rows"), key)
        .limit(MAX_SALTED_KEYS)
    )
    return top_keys.select(key, n_salts.alias("salt"))


def filter_to_duplicate_keys(
    df: DataFrame, key: str, salt_by: Column | str
) -> DataFrame:
    """Keep the rows whose key occurs more than once, and add the key's row count as ``rows``."""
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)
    )
    return join_salted(df, save(duplicate_keys, "shared-keys"), key, salt_by)


def self_join_in_blocks(
    entries: DataFrame,
    member: Column,
    block_size: int = JOIN_BLOCK_SIZE,
    core: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Self-join (``bucket``, ``rows``, ``node``) entries on ``bucket``, one block of members at a time.

    Each bucket is hash-partitioned into blocks of about ``block_size`` members. An output row holds the ``members``
    of one block, or of two concatenated blocks with the second starting at offset ``seam``. Every pair in a bucket
    therefore occurs in exactly one row, large buckets are spread across tasks, and pairs are never materialized as
    separate rows. Use ``iter_member_pairs`` to read the result.

    ``core`` identifies the entries of a bucket that need not be paired with each other. It is a tuple of two columns:
    whether the entry is in that group, and the size of the group.
    """
    in_core, core_rows = core or (F.lit(False), F.lit(0))
    n_non_core_blocks, n_core_blocks = (
        F.ceil(count / block_size) for count in (F.col("rows") - core_rows, core_rows)
    )
    node_hash = F.xxhash64("node")
    block_id = F.when(
        in_core, n_non_core_blocks + F.pmod(node_hash, n_core_blocks)
    ).otherwise(F.pmod(node_hash, n_non_core_blocks))
    n_partners = F.when(in_core, n_non_core_blocks).otherwise(
        n_non_core_blocks + n_core_blocks
    )
    grouped = entries.where(n_non_core_blocks > 0).groupBy(
        "bucket", block_id.alias("block"), n_partners.alias("partners")
    )
    blocks = grouped.agg(F.collect_list(member).alias("members"))
    block_pairs = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    block, other = F.col("block"), F.col("other")
    left = block_pairs.where(block < other).select(
        "bucket", block.alias("low"), other.alias("high"), "members"
    )
    right = block_pairs.where(block > other).select(
        "bucket",
        other.alias("low"),
        block.alias("high"),
        F.col("members").alias("others"),
    )
    cross_block = left.join(right, ["bucket", "low", "high"]).select(
        "bucket",
        F.concat("members", "others").alias("members"),
        F.size("members").alias("seam"),
    )
    within_block = blocks.where(block < F.col("partners")).select(
        "bucket", "members", F.lit(0).alias("seam")
    )
    return within_block.unionByName(cross_block)


def iter_member_pairs(
    batch: pa.RecordBatch, at_once: int = 2**18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in a ``self_join_in_blocks`` batch as bounded chunks of indices into its flattened members."""
    sizes = batch["members"].value_lengths().to_numpy()
    row_ends = np.cumsum(sizes)
    split_offsets = batch["seam"].to_numpy()
    indices = np.arange(sizes.sum())
    ends = np.repeat(row_ends, sizes)
    splits = np.repeat(row_ends - sizes + split_offsets, sizes)
    right_starts = np.where(
        np.repeat(split_offsets == 0, sizes),
        indices + 1,
        np.where(indices < splits, splits, ends),
    )
    pair_counts = ends - right_starts
    chunk_ids = np.cumsum(pair_counts) // at_once
    for left_indices in np.split(indices, np.flatnonzero(np.diff(chunk_ids)) + 1):
        counts = pair_counts[left_indices]
        offsets = right_starts[left_indices] - (np.cumsum(counts) - counts)
        yield np.repeat(left_indices, counts), np.arange(counts.sum()) + np.repeat(
            offsets, counts
        )
