"""Batch and streaming readers for text files, with one row per line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflock.operators.joins import join_lookup
from sensorflock.sources.tables import BATCH_BYTES, stream_files
from sensorflock.storage.scratch import materialize

# Split on line feeds only, so carriage returns are preserved in the text.
_LINE_FEED = "\n"


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under a path as ``file_path`` and ``line_text``."""
    return _with_file_metadata(spark.read.text(path, lineSep=_LINE_FEED)).drop(
        "block_start"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under a path as ``file_id``, ``line_no``, ``file_path`` and ``line_text``."""
    return number_lines(_with_file_metadata(spark.read.text(path, lineSep=_LINE_FEED)))


def stream_text(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream lines in micro-batches of whole files, suitable for ``number_lines``."""
    reader = spark.readStream.format("text").option("lineSep", _LINE_FEED)
    return _with_file_metadata(stream_files(spark, reader, path, batch_bytes))


def number_lines(df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file, even when a file is split across tasks.

    Each task numbers its own block, which is then offset by the line count of the preceding blocks. Block
    boundaries depend on the available executors, so the numbered blocks are materialized before counting.
    """
    block_key = F.struct(F.xxhash64("file_path").alias("file_id"), "block_start")
    lines_df = materialize(
        df.withColumns({"block": block_key, "serial": F.monotonically_increasing_id()})
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("block.file_id").orderBy("block.block_start")
    )
    offsets_df = (
        lines_df.groupBy("block")
        .agg(F.count("*").alias("size"), F.max("serial").alias("last"))
        .select("block", (cumulative_count - F.col("last")).alias("shift"))
    )
    return join_lookup(lines_df, offsets_df, "block").select(
        "block.file_id",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        "file_path",
        "line_text",
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block_start",
        "value AS line_text",
    )
