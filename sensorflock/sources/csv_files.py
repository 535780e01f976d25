"""Readers for room and road CSV files with headers, using an explicit or inferred schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflock.functions import csv
from sensorflock.functions.algebra import quoted
from sensorflock.functions.text import STRICT_TYPES, is_blank, parse_field
from sensorflock.operators.headed_csv import CsvColumn, load_by_header
from sensorflock.operators.room_lines import LINE_COLUMNS
from sensorflock.sensors import ROAD_FEATURES, ROOM_FEATURES
from sensorflock.sources.text_files import read_numbered_lines
from sensorflock.storage.quarantine import REASON_COLUMN

# Column definitions for room and road files: table column name, CSV header name, data type.
ROOM_COLUMNS = (
    CsvColumn("reading_id", "id", "bigint"),
    CsvColumn("measured_at", "date", "timestamp_ntz"),
    CsvColumn("temperature", "Temperature", "double"),
    CsvColumn("humidity", "Humidity", "double"),
    CsvColumn("light", "Light", "double"),
    CsvColumn("co2", "CO2", "double"),
    CsvColumn("humidity_ratio", "HumidityRatio", "double"),
    CsvColumn("occupancy", "Occupancy", "int"),
)
ROAD_COLUMNS = (
    CsvColumn("report_id", "id", "bigint"),
    CsvColumn("segment_id", "segmentId", "bigint"),
    CsvColumn("measured_at", "measuredAt", "timestamp_ntz"),
    CsvColumn("avg_measured_time", "avgMeasuredTime", "double"),
    CsvColumn("avg_speed", "avgSpeed", "double"),
    CsvColumn("vehicle_count", "vehicleCount", "double"),
    CsvColumn("remark", "remark", "string"),
)

# Corrupt record column for lines that do not match the file's schema. All other columns are null, so jobs skip them.
MALFORMED_COLUMN = "malformed_line"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
}


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    *,
    check_headers: bool = False,
) -> DataFrame:
    """Read CSV files that share a schema, regardless of file extension.

    ``column_types`` defines the columns by position. If omitted, names come from the header and types are
    inferred from a full scan. If the header has one field fewer than most rows, a leading ``id`` column is
    assumed, since every column would otherwise be misaligned. Values that fail to parse become null. With
    ``check_headers``, the read fails if a file's header does not match the expected columns.
    """
    column_types = column_types or _infer_column_types(spark, path)
    raw_df = _read_strings(spark, path, list(column_types), check_headers)
    return raw_df.withColumns(
        {
            name: _parse_field(F.col(quoted(name)), dtype)
            for name, dtype in column_types.items()
        }
    )


def read_room_csv(
    spark: SparkSession, paths: Mapping[str, str], *, infer_types: bool = False
) -> DataFrame:
    """Read and union the room readings of all datasets. ``paths`` maps each dataset name to its path."""
    dfs = [
        _conform_to_schema(
            read_csv(spark, path, None if infer_types else LINE_COLUMNS), ROOM_COLUMNS
        ).withColumn("dataset", F.lit(dataset))
        for dataset, path in paths.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def read_room_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each dataset's files as numbered lines with a ``dataset`` column."""
    dfs = [
        read_numbered_lines(spark, path).withColumn("dataset", F.lit(name))
        for name, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def read_road_csv(
    spark: SparkSession, path: str, *, infer_types: bool = False
) -> DataFrame:
    """Read road readings from CSV files with headers.

    With ``infer_types``, all files must have the same header, and extra columns are passed through. Otherwise
    the ``ROAD_COLUMNS`` schema is used, and each file may contain a different set of columns in any order.
    """
    if infer_types:
        return _conform_to_schema(
            read_csv(spark, path, check_headers=True), ROAD_COLUMNS
        )
    is_valid = F.col(REASON_COLUMN).isNull()
    return load_by_header(read_numbered_lines(spark, path), ROAD_COLUMNS).select(
        *[
            F.when(is_valid, F.col(column.name)).alias(column.name)
            for column in ROAD_COLUMNS
        ],
        F.when(~is_valid, F.col("line_text")).alias(MALFORMED_COLUMN),
    )


def _read_strings(
    spark: SparkSession, path: str, names: list[str], check_headers: bool = False
) -> DataFrame:
    # Disable column pruning so the reader detects lines with too many fields.
    reader = spark.read.options(
        **_CSV_OPTIONS, columnPruning=False, enforceSchema=not check_headers
    )
    schema = ", ".join(f"{quoted(name)} string" for name in [*names, MALFORMED_COLUMN])
    raw_df = reader.csv(path, schema, columnNameOfCorruptRecord=MALFORMED_COLUMN)
    return raw_df.withColumns(
        {
            name: F.when(F.col(MALFORMED_COLUMN).isNull(), F.col(quoted(name)))
            for name in names
        }
    )


def _parse_field(field: Column, data_type: str) -> Column:
    return (
        parse_field(field, data_type)
        if data_type in STRICT_TYPES
        else field.try_cast(data_type)
    )


def _infer_column_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Infer the narrowest type for each column from all well-formed rows."""
    columns = {name: F.col(quoted(name)) for name in _column_names(spark, path)}
    raw_df = _read_strings(spark, path, list(columns))
    type_masks_df = raw_df.select(
        *[
            csv.compatible_type_mask(column).alias(name)
            for name, column in columns.items()
        ]
    )
    inferred_types = (
        type_masks_df.distinct().agg(*map(csv.narrowest_type, columns.values())).first()
    )
    return {
        name: "timestamp_ntz" if dtype == "timestamp" else dtype
        for name, dtype in zip(columns, inferred_types)
    }


def _column_names(spark: SparkSession, path: str) -> list[str]:
    """Return the header names, prepending ``id`` if that matches the field count of more data rows across all files."""
    names = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    line = F.col("value")
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    field_count = F.size(csv.split_fields(csv.strip_bom_and_cr(line))).alias("width")
    lines_df = (
        spark.read.text(path)
        .where(~is_blank(line))
        .select("_metadata.file_path", position, field_count)
    )
    widths_df = lines_df.groupBy("file_path", "width").agg(
        F.count("*").alias("lines"), F.min("place").alias("first")
    )
    has_header = F.col("first") == F.min("first").over(Window.partitionBy("file_path"))
    data_df = widths_df.select(
        "width", (F.col("lines") - has_header.cast("int")).alias("lines")
    )
    counts = dict(
        data_df.where(F.col("width").isin(len(names), len(names) + 1))
        .groupBy("width")
        .sum("lines")
        .collect()
    )
    return (
        ["id", *names]
        if counts.get(len(names) + 1, 0) > counts.get(len(names), 0)
        else names
    )


def _conform_to_schema(df: DataFrame, columns: tuple[CsvColumn, ...]) -> DataFrame:
    """Rename and cast the known columns, then append any extra columns. Only feature columns are required."""
    unmatched = {name.lower(): name for name in df.columns}
    known_columns = []
    for column in columns:
        by_header = unmatched.pop(column.header.lower(), None)
        by_name = unmatched.pop(column.name, None)
        source_name = by_header or by_name
        if source_name is None and column.name in ROOM_FEATURES + ROAD_FEATURES:
            raise ValueError(
                f"the files have no column {column.header}, only {df.columns}"
            )
        value = F.col(quoted(source_name)) if source_name else F.lit(None)
        convert = (
            _parse_field if (source_name, "string") in df.dtypes else Column.try_cast
        )
        known_columns.append(convert(value, column.data_type).alias(column.name))
    return df.select(*known_columns, *map(quoted, unmatched.values()))
