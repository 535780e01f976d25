"""Split historical data into consecutive batches for backfilling."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.functions.columns import timestamp_ntz_literal


def split_by_time(df: DataFrame, time_col: str, n_batches: int) -> list[DataFrame]:
    """Split rows into ``n_batches`` equal time ranges on a non-null ``timestamp_ntz`` column, earliest first."""
    ((min_ts, max_ts),) = df.agg(F.min(time_col), F.max(time_col)).collect()
    if min_ts is None:
        return [df]
    starts = [
        timestamp_ntz_literal(min_ts + (max_ts - min_ts) * i / n_batches)
        for i in range(n_batches)
    ]
    timestamp = F.col(time_col)
    predicates = [
        (timestamp >= start) & (timestamp < end) for start, end in pairwise(starts)
    ]
    return [df.where(predicate) for predicate in [*predicates, timestamp >= starts[-1]]]
