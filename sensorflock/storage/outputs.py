"""The output directory of a batch job, with one Parquet table per result."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sensorflock.frames import run_concurrently
from sensorflock.storage.scratch import scratch_path


@dataclass(frozen=True)
class Output:
    """A job's output directory. Writing to an existing table fails instead of overwriting it."""

    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> Self:
        """Return a new output directory in the cluster's shared scratch space."""
        return cls(scratch_path(spark, name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table as Parquet and read it back."""
        df.write.parquet(
            self.path(name),
            mode="errorifexists",
            partitionBy=list(partition_by) or None,
        )
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def write_all(
        self, spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently, and return the written tables by name."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    spark, *[partial(build_and_write, name) for name in builders]
                ),
            )
        )
