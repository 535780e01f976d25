"""An append-only Parquet table with atomic, versioned commits."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorflock.frames import Schema, as_struct, create_small_dataframe
from sensorflock.storage import filesystem

VERSION_COLUMN = "version"

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_MAX_RANGE_LENGTH = 1024


class VersionedTable:
    """A table where each write goes to a new ``version=N/attempt=...`` directory, committed by its ``_SUCCESS`` marker.

    A failed write leaves no marker, so readers never see it. Committed versions are never rewritten, which makes
    micro-batch replays idempotent. Versions are numbered consecutively from 0, so only those being read need to be
    listed. Nothing is deleted. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = as_struct(schema)
        self.partition_by = list(partition_by)
        self._known = -1

    def has(self, version: int) -> bool:
        return bool(self._marks(version))

    def latest(self) -> int:
        """Return the latest committed version, or -1 if none, using exponential search from the last known version."""
        step = 1
        while self.has(self._known + step):
            self._known, step = self._known + step, 2 * step
        self._known += bisect_left(
            range(1, step), True, key=lambda offset: not self.has(self._known + offset)
        )
        return self._known

    def partitions(self, version: int) -> dict[int, str]:
        """Return a version's partition paths, keyed by the first partition column, which must be an integer."""
        paths = filesystem.glob(
            self.spark, f"{self._folder(version)}/{self.partition_by[0]}=*"
        )
        return {int(path.rpartition("=")[2]): path for path in paths}

    def commit(self, version: int, df: DataFrame) -> None:
        """Write a version, unless it is already committed."""
        if not self.has(version):
            attempt_path = (
                f"{self.path}/{VERSION_COLUMN}={version}/attempt=a{uuid.uuid4().hex}"
            )
            writer = df.select(*self.schema.names).write.option(
                _SUCCESS_MARKER_CONF, "true"
            )
            writer.parquet(attempt_path, partitionBy=self.partition_by or None)

    def read(self, version: int) -> DataFrame:
        """Read a single version."""
        return self.read_folders([self._folder(version)]).drop(VERSION_COLUMN)

    def read_range(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read an inclusive range of versions (all by default), including the ``version`` column."""
        last = self.latest() if last is None else last
        return self.read_folders(
            [self._folder(version) for version in range(first, last + 1)]
        )

    def read_backwards(self) -> Iterator[DataFrame]:
        """Yield all versions in ranges of doubling length, newest first, for searches that usually exit early."""
        last, length = self.latest(), 2
        while last >= 0:
            yield self.read_range(max(last - length + 1, 0), last)
            last = last - length
            length = min(2 * length, _MAX_RANGE_LENGTH)

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given table directories, including the ``version`` column."""
        schema = StructType(list(self.schema.fields)).add(VERSION_COLUMN, "long")
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _marks(self, version: int) -> list[str]:
        return filesystem.glob(
            self.spark, f"{self.path}/{VERSION_COLUMN}={version}/attempt=*/_SUCCESS"
        )

    def _folder(self, version: int) -> str:
        if not (success_markers := self._marks(version)):
            raise LookupError(f"{self.path} has no version {version}")
        return success_markers[0].removesuffix("/_SUCCESS")
