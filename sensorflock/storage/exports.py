"""Partitioned Parquet exports for downstream consumers, fully replaced on each run."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from sensorflock.storage import filesystem


def replace_export(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Replace all ``path/<partition_by>=...`` partitions with ``df`` and read the result back.

    Data is written to a staging directory first, so a failed write leaves the previous export intact. Partitions
    are then swapped by renaming; readers should not list them during the swap. The previous export is archived
    under ``_exports``, which Parquet readers ignore. Concurrent writers are not supported.
    """
    spark = df.sparkSession
    staging_dir = (
        f"{path}/_exports/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    df.write.parquet(f"{staging_dir}/new", partitionBy=partition_by)
    for source, target in [
        (path, f"{staging_dir}/replaced"),
        (f"{staging_dir}/new", path),
    ]:
        for partition_dir in filesystem.glob(spark, f"{source}/{partition_by}=*"):
            filesystem.move_into(spark, partition_dir, target)
    return spark.read.schema(df.schema).parquet(path)
