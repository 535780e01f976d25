"""Parse many CSV files at once, each with its own header and schema.

Spark's CSV reader applies one header to all files. These operators take the files as a DataFrame of
``file_id``, ``line_no`` and ``line_text`` and use each file's first line as its header. A file whose header is
missing or has malformed quoting has no columns.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.functions import csv
from sensorflock.functions.columns import finite_or_null, with_computed_once
from sensorflock.functions.text import trim_whitespace, parse_field
from sensorflock.operators.joins import join_lookup
from sensorflock.storage.quarantine import REASON_COLUMN


class CsvColumn(NamedTuple):
    """A column to load: its output name, its name in the CSV header, and its data type."""

    name: str
    header: str
    data_type: str


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file."""
    return lines.where(F.col("line_no") > 1)


def load_by_header(
    lines: DataFrame, columns: Sequence[CsvColumn], required: Sequence[str] = ()
) -> DataFrame:
    """Parse ``columns`` from every data line, matching headers regardless of case, order and surrounding whitespace.

    Missing columns, empty fields and unparseable values become null. For an invalid row, ``reason`` is
    ``no_header``, ``bad_quoting``, ``field_count``, or ``bad_<column>`` for a null ``required`` column.
    """
    # Requested names are ASCII. Lowercasing only ASCII letters avoids loading Unicode case tables on each executor.
    lowercase_names = F.transform(
        "names", lambda name: F.translate(name, ascii_uppercase, ascii_lowercase)
    )
    headers = _parse_headers(lines).withColumn("names", lowercase_names)
    layouts = headers.select(
        "file_id",
        F.size("names").alias("_width"),
        *[
            _header_index(column.header).alias(f"_at_{column.name}")
            for column in columns
        ],
    )
    all_layouts = lines.select("file_id").distinct().join(layouts, "file_id", "left")
    fields_df = _add_fields(
        join_lookup(drop_header_lines(lines), all_layouts, "file_id")
    )
    raw_df = fields_df.withColumns(
        {f"_raw_{c.name}": F.get("_fields", F.col(f"_at_{c.name}")) for c in columns}
    )
    unquoted_df = raw_df.withColumns(
        {f"_raw_{c.name}": csv.unquoted(F.col(f"_raw_{c.name}")) for c in columns}
    )
    malformed_reason = (
        F.when(F.col("_width").isNull(), "no_header")
        .when(F.col("_fields").isNull(), "bad_quoting")
        .when(F.size("_fields") != F.col("_width"), "field_count")
    )
    parsed_cols = {
        c.name: _parse_value(F.col(f"_raw_{c.name}"), c.data_type) for c in columns
    }
    null_reasons = [F.when(F.col(name).isNull(), f"bad_{name}") for name in required]
    return (
        with_computed_once(unquoted_df, parsed_cols | {REASON_COLUMN: malformed_reason})
        .withColumns(
            {c.name: finite_or_null(c.name) for c in columns if c.data_type == "double"}
        )
        .select(
            *lines.columns,
            *parsed_cols,
            F.coalesce(F.col(REASON_COLUMN), *null_reasons).alias(REASON_COLUMN),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count the non-empty values and infer the narrowest compatible type for each column of each file.

    Only lines with valid quoting and the same field count as their header are included. Values are aggregated
    by field count before the join with the headers, so the lines themselves are never joined or shuffled.
    """
    summaries = (
        _add_fields(drop_header_lines(lines))
        .select("file_id", F.size("_fields").alias("width"), "_fields")
        .select(
            "file_id", "width", F.posexplode_outer("_fields").alias("position", "field")
        )
        .withColumn("value", trim_whitespace(csv.unquoted(F.col("field"))))
        .transform(
            with_computed_once, {"types": csv.compatible_type_mask(F.col("value"))}
        )
        .groupBy("file_id", "width", "position")
        .agg(
            F.count("types").alias("n_values"),
            csv.narrowest_type(F.col("types")).alias("inferred_type"),
        )
    )
    header_fields = _parse_headers(lines).select(
        "file_id",
        F.size("names").alias("width"),
        F.posexplode("names").alias("position", "column_name"),
    )
    join_keys = ["file_id", "width", "position"]
    # A null-safe join stops Spark from pushing not-null filters down into the scan, which would parse lines twice.
    join_condition = [
        F.col(f"header.{key}").eqNullSafe(F.col(f"summary.{key}")) for key in join_keys
    ]
    return (
        header_fields.alias("header")
        .join(summaries.alias("summary"), join_condition, "left")
        .select(
            "header.file_id",
            (F.col("header.position") + 1).alias("field_no"),
            "column_name",
            F.coalesce("n_values", F.lit(0)).alias("n_values"),
            F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"),
        )
    )


def _add_fields(lines: DataFrame) -> DataFrame:
    cleaned_df = lines.withColumn("_line", csv.strip_bom_and_cr(F.col("line_text")))
    return cleaned_df.withColumn("_fields", csv.split_fields(F.col("_line")))


def _parse_headers(lines: DataFrame) -> DataFrame:
    names = F.transform("_fields", lambda field: trim_whitespace(csv.unquoted(field)))
    headers = _add_fields(lines.where(F.col("line_no") == 1)).where(
        F.col("_fields").isNotNull()
    )
    return headers.select("file_id", names.alias("names"))


def _header_index(header: str) -> Column:
    """Return the zero-based index of the first match for ``header`` in the lowercased names, or -1 if absent."""
    return (F.array_position("names", header.lower()) - 1).cast("int")


def _parse_value(raw_value: Column, data_type: str) -> Column:
    return (
        F.when(raw_value != "", raw_value)
        if data_type == "string"
        else parse_field(raw_value, data_type)
    )
