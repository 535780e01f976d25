"""A Parquet table with one row per key, maintained by upserts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorflock.frames import Schema, as_struct
from sensorflock.storage import filesystem
from sensorflock.storage.versioned import VersionedTable

_SINCE_COLUMN = "since"

# Once this many similarly sized runs accumulate, the next merge compacts them.
_COMPACTION_THRESHOLD = 4


def deduplicate_by_key(df: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """Keep the highest-ranked row per key, comparing the ``precedence`` columns in order with nulls lowest.

    Partial aggregation runs before the shuffle, so even a skewed key shuffles only one row per task.
    """
    other_columns = [
        name for name in df.columns if name != key and name not in precedence
    ]
    deduplicated_df = df.groupBy(key).agg(
        F.max(F.struct(*precedence, *other_columns)).alias("winner")
    )
    return deduplicated_df.select(key, "winner.*").select(*df.columns)


class _Run(NamedTuple):
    """A directory with one row per key upserted from version ``since`` through the run's own version."""

    since: int
    folder: str


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest ``precedence`` ever merged for each key.

    Merges are therefore idempotent and order-independent. Each merge commits a new version, so an
    interrupted merge leaves the previous version readable and can be retried.

    A merge writes only its own keys, as a *run*, and reads deduplicate across runs. To limit the number of runs,
    merges periodically compact the newest ones, stopping at any run much larger than the newer runs combined.
    Each row is thus rewritten a logarithmic number of times, and small upserts never rewrite a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        *,
        key: str,
        precedence: Sequence[str]
    ):
        self._spark = spark
        self._key = key
        self._precedence = precedence
        self._columns = as_struct(schema).names
        stored_schema = StructType(list(as_struct(schema).fields)).add(
            _SINCE_COLUMN, "long"
        )
        self._versions = VersionedTable(spark, path, stored_schema, [_SINCE_COLUMN])

    def has(self, version: int) -> bool:
        """Return whether the given version is committed. Versions are numbered from 0."""
        return self._versions.has(version)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at version ``as_of``."""
        runs = self._runs(self._versions.latest() if as_of is None else as_of)
        base_df = self._rows(runs[:1])
        if len(runs) < 2:
            return base_df
        # Most rows are in the oldest run, and only those whose keys also appear in newer runs need deduplication.
        delta_df = self._rows(runs[1:])
        updated_keys_df = delta_df.select(F.col(self._key).alias("_revised")).distinct()
        join_condition = F.col(self._key).eqNullSafe(F.col("_revised"))
        candidates_df = base_df.join(
            updated_keys_df, join_condition, "left_semi"
        ).unionByName(delta_df)
        return base_df.join(updated_keys_df, join_condition, "left_anti").unionByName(
            self._winners(candidates_df)
        )

    def merge(self, updates_df: DataFrame, onto: int | None = None) -> int:
        """Upsert rows and return the new version. Merging ``onto`` an earlier version rolls back later merges."""
        version = self._versions.latest() + 1
        onto = version - 1 if onto is None else onto
        runs_to_compact = self._piled_up(self._runs(onto))
        merged_df = self._winners(
            self._rows(runs_to_compact).unionByName(updates_df.select(*self._columns))
        )
        since = F.lit(runs_to_compact[0].since if runs_to_compact else onto + 1).cast(
            "long"
        )
        self._versions.commit(
            version, merged_df.hint("rebalance").withColumn(_SINCE_COLUMN, since)
        )
        return version

    def superseded(self) -> list[str]:
        """List directories that the latest snapshot no longer references, for a retention job to expire."""
        latest = self._versions.latest()
        written_paths = {
            path
            for version in range(latest)
            for path in self._versions.partitions(version).values()
        }
        return sorted(written_paths - {run.folder for run in self._runs(latest)})

    def _runs(self, version: int) -> list[_Run]:
        """Return the runs that make up a version, oldest first. A merge that wrote no rows has no run."""
        runs = []
        while version >= 0:
            version_runs = [
                _Run(*run) for run in self._versions.partitions(version).items()
            ]
            runs = version_runs + runs
            version = (version_runs[0].since if version_runs else version) - 1
        return runs

    def _piled_up(self, runs: list[_Run]) -> list[_Run]:
        run_count = total_size = 0
        for run in reversed(runs):
            size = filesystem.size(self._spark, run.folder)
            if run_count and size > 2 * total_size:
                break
            run_count = run_count + 1
            total_size = total_size + size
        return runs[-run_count:] if run_count >= _COMPACTION_THRESHOLD else []

    def _rows(self, runs: Sequence[_Run]) -> DataFrame:
        return self._versions.read_folders([run.folder for run in runs]).select(
            *self._columns
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self._key, self._precedence)
