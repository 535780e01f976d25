"""Helpers for the input and intermediate tables of corpus jobs."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sensorflock.frames import Schema, as_struct
from sensorflock.sources.tables import table_path
from sensorflock.storage.scratch import scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def save(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the cluster's shared scratch directory and read it back.

    The table survives executor loss, so shuffle file cleanup is enabled for the write to free those files immediately.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, name)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from local rows, embedded as a query plan literal to avoid using Python workers."""
    struct = as_struct(schema)
    records_json = json.dumps(
        [dict(zip(struct.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(struct)))
    )
