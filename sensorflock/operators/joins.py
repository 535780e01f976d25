"""Skew-aware lookup joins for large tables in which one key may account for most of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.storage.scratch import materialize

# A lookup row is a key and a few numbers, so this limit keeps a broadcast within a few tens of megabytes.
BROADCAST_ROWS = 250_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Inner join ``df`` with a narrow lookup table that has one row per key.

    A lookup of at most ``broadcast_rows`` rows is broadcast. Otherwise only the entries for skewed keys are
    broadcast; the remaining rows use a shuffle join, where no key is frequent enough to cause a straggler task.
    """
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= broadcast_rows:
        return df.join(F.broadcast(lookup_df), join_key)
    skewed_keys = F.broadcast(_find_skewed_keys(df, join_key, broadcast_rows))
    skewed_joined_df = df.join(
        F.broadcast(lookup_df.join(skewed_keys, join_key)), join_key
    )
    return skewed_joined_df.unionByName(
        df.join(skewed_keys, join_key, "left_anti").join(lookup_df, join_key)
    )


def _find_skewed_keys(df: DataFrame, join_key: str, max_keys: int) -> DataFrame:
    """Return the keys with more than ``1 / max_keys`` of the rows. There are always fewer than ``max_keys``."""
    key_counts = materialize(df.groupBy(join_key).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    return key_counts.where(F.col("count") > total_rows / max_keys).select(join_key)
