"""Parse and format room readings as comma-separated lines: ``key, time, features..., label``.

Quotes do not escape delimiters in this format. Parsers keep every line and mark invalid ones with a ``reason``.
They support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.functions.columns import all_finite, finite_or_null, with_computed_once
from sensorflock.functions.text import (
    is_blank,
    is_cast_safe,
    trim_whitespace,
    parse_field,
    parse_optionally_quoted_field,
)
from sensorflock.sensors import ROOM_FEATURES, ROOM_LABEL
from sensorflock.storage.quarantine import REASON_COLUMN

# Field names and types, in the order they appear in a line.
LINE_COLUMNS = {
    "reading_id": "bigint",
    "measured_at": "timestamp_ntz",
    **dict.fromkeys(ROOM_FEATURES, "double"),
    ROOM_LABEL: "int",
}

_FIELDS, _PLAIN = "_fields", "_plain"


def parse_feature_lines(
    rows: DataFrame, text: str = "line_text", features: Sequence[str] = ROOM_FEATURES
) -> DataFrame:
    """Parse the feature columns by position, ignoring the contents of the key, time and label fields.

    ``reason`` is the first failed check among ``empty``, ``field_count`` and ``bad_feature``. ``field_no``
    is the 1-based position of the first parsed field that is not a finite number.
    """
    return _parse_lines(rows, text, features, keyed=False).drop(_FIELDS, _PLAIN)


def parse_keyed_lines(
    rows: DataFrame, text: str = "line_text", features: Sequence[str] = ROOM_FEATURES
) -> DataFrame:
    """Parse like ``parse_feature_lines``, adding a numeric, optionally quoted ``record_key``.

    A missing or invalid key sets ``reason`` to ``bad_key``.
    """
    return _parse_lines(rows, text, features, keyed=True).drop(_FIELDS, _PLAIN)


def parse_labelled_lines(
    rows: DataFrame, text: str = "line_text", features: Sequence[str] = ROOM_FEATURES
) -> DataFrame:
    """Parse like ``parse_keyed_lines``, adding ``measured_at`` and a 0/1 label. Each is null if unparseable."""
    label = trim_whitespace(_get_field(len(features) + 3))
    return (
        _parse_lines(rows, text, features, keyed=True)
        .withColumns(
            {
                "measured_at": parse_optionally_quoted_field(
                    _get_field(2), "timestamp_ntz"
                ),
                ROOM_LABEL: F.when(label == "0", 0).when(label == "1", 1),
            }
        )
        .drop(_FIELDS, _PLAIN)
    )


def parse_room_records(
    rows: DataFrame, required: Sequence[str], text: str = "line_text"
) -> DataFrame:
    """Parse all of ``LINE_COLUMNS``. Any field may be quoted, and malformed fields become null.

    ``reason`` is ``empty``, ``field_count``, or ``bad_<column>`` for the first null ``required`` column.
    """
    columns = {
        name: parse_optionally_quoted_field(
            _get_field(pos), data_type, plain=F.col(_PLAIN)
        )
        for pos, (name, data_type) in enumerate(LINE_COLUMNS.items(), start=1)
    }
    parsed_df = _split_and_extract(rows, text, len(LINE_COLUMNS), columns).drop(
        _FIELDS, _PLAIN
    )
    cleaned_df = parsed_df.withColumns(
        {name: finite_or_null(name) for name in ROOM_FEATURES}
    )
    null_reasons = [F.when(F.col(name).isNull(), f"bad_{name}") for name in required]
    return cleaned_df.withColumn(
        REASON_COLUMN, F.coalesce(F.col(REASON_COLUMN), *null_reasons)
    )


def format_room_line() -> Column:
    """Format a typed reading as an unquoted line. Null and non-finite values become empty fields."""
    overrides = {name: finite_or_null(name) for name in ROOM_FEATURES}
    # Avoid date_format: it converts through the session time zone, shifting times in a daylight-saving gap.
    overrides["measured_at"] = F.substring_index(
        F.col("measured_at").cast("string"), ".", 1
    )
    fields = [overrides.get(name, F.col(name)).cast("string") for name in LINE_COLUMNS]
    return F.array_join(F.array(*fields), ",", null_replacement="")


def _get_field(pos: int) -> Column:
    return F.get(_FIELDS, pos - 1)


def _parse_lines(
    rows: DataFrame, text: str, features: Sequence[str], keyed: bool
) -> DataFrame:
    positions = {name: pos for pos, name in enumerate(features, start=3)}
    columns = {
        name: parse_field(_get_field(pos), "double", plain=F.col(_PLAIN))
        for name, pos in positions.items()
    }
    if keyed:
        positions = {"record_key": 1} | positions
        key = parse_optionally_quoted_field(
            _get_field(1), "double", plain=F.col(_PLAIN), padded_inside=True
        )
        columns = {"record_key": key} | columns
    first_invalid_pos = F.coalesce(
        *[
            F.when(all_finite(name), None).otherwise(pos)
            for name, pos in positions.items()
        ]
    )
    field_no = F.col("field_no")
    return (
        _split_and_extract(rows, text, len(features) + 3, columns)
        .withColumn(
            "field_no", F.when(F.col(REASON_COLUMN).isNull(), first_invalid_pos)
        )
        .withColumn(
            REASON_COLUMN,
            F.when(field_no == 1, "bad_key")
            .when(field_no > 1, "bad_feature")
            .otherwise(F.col(REASON_COLUMN)),
        )
    )


def _split_and_extract(
    rows: DataFrame, text: str, n_fields: int, columns: dict[str, Column]
) -> DataFrame:
    """Split each line and add ``columns``, setting ``reason`` if it is blank or has the wrong field count."""
    line = F.col(text).cast("string")
    reason = (
        F.when(F.size(_FIELDS) == n_fields, None)
        .when(is_blank(line), "empty")
        .otherwise("field_count")
    )
    split_df = rows.withColumns(
        {_FIELDS: F.split(line, ","), _PLAIN: is_cast_safe(line)}
    )
    return with_computed_once(split_df, columns | {REASON_COLUMN: reason})
