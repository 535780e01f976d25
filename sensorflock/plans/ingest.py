"""Ingest raw input into typed tables. Rejected rows are quarantined, never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.operators.features import assemble_vectors
from sensorflock.operators.headed_csv import drop_header_lines, load_by_header
from sensorflock.operators.room_lines import (
    parse_feature_lines,
    parse_keyed_lines,
    parse_room_records,
)
from sensorflock.sensors import ROOM_FEATURES
from sensorflock.sources.csv_files import ROAD_COLUMNS
from sensorflock.storage.outputs import Output
from sensorflock.storage.quarantine import ValidationResult, write_with_quarantine


def load_room_csv(
    lines: DataFrame,
    output: Output,
    *,
    required: tuple[str, ...] = ("reading_id",),
    strict: bool = False
) -> ValidationResult:
    """Load lines from room CSV files with headers into ``room_readings``, partitioned by dataset.

    Fields are parsed by position, so a header that is missing a column name does not misalign them.
    """
    validated_df = parse_room_records(drop_header_lines(lines), required)
    result = write_with_quarantine(
        validated_df,
        output,
        "room_readings",
        evidence=["line_text"],
        partition_by=["dataset"],
        strict=strict,
    )
    # Partition paths do not distinguish empty strings from nulls. A dataset is never null, so restore "".
    return ValidationResult(
        *[df.withColumn("dataset", F.coalesce("dataset", F.lit(""))) for df in result]
    )


def load_road_csv(
    lines: DataFrame, output: Output, *, strict: bool = False
) -> ValidationResult:
    """Load lines from road CSV files into ``road_readings``, matching each file's columns by header name."""
    validated_df = load_by_header(lines, ROAD_COLUMNS, required=["report_id"])
    return write_with_quarantine(
        validated_df, output, "road_readings", evidence=["line_text"], strict=strict
    )


def load_feature_lines(
    lines: DataFrame, output: Output, *, strict: bool = False
) -> ValidationResult:
    """Parse features from headerless room lines and write them to ``history``."""
    validated_df = parse_feature_lines(lines)
    return write_with_quarantine(
        validated_df,
        output,
        "history",
        evidence=["line_text", "field_no"],
        strict=strict,
    )


def load_keyed_lines(
    lines: DataFrame, output: Output, *, strict: bool = False
) -> ValidationResult:
    """Parse keys and features from headerless room lines and write them to ``keyed_records``."""
    validated_df = parse_keyed_lines(lines)
    return write_with_quarantine(
        validated_df,
        output,
        "keyed_records",
        evidence=["line_text", "field_no"],
        strict=strict,
    )


def load_room_vectors(
    readings: DataFrame, output: Output, *, strict: bool = False
) -> ValidationResult:
    """Write each valid reading's feature vector to ``vectors``, and quarantine the rest with their raw values."""
    validated_df = assemble_vectors(
        readings.select("dataset", "reading_id", *ROOM_FEATURES), ROOM_FEATURES
    )
    return write_with_quarantine(
        validated_df, output, "vectors", evidence=ROOM_FEATURES, strict=strict
    )
