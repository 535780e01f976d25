"""Strict parsing of text fields into typed values. Malformed fields yield null instead of raising an error.

Spark's casts alone are too lenient for sensor logs: they accept ``1d``, ``0x1p3`` and ``inf`` as doubles
and ``2025`` as a timestamp. Each field is therefore validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"

# The accepted format for each type.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
STRICT_TYPES = tuple(_TYPE_PATTERNS)
_PADDING_PATTERN = r"[ \t\r\n]*+"


def trim_whitespace(field: Column) -> Column:
    return F.btrim(field, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return text.isNull() | text.rlike(rf"\A{_PADDING_PATTERN}\z")


def is_cast_safe(line: Column) -> Column:
    """Check whether a line contains only digits, punctuation, exponent markers and whitespace.

    Such a line cannot contain any of the invalid numeric formats that a cast would accept, so checking
    the line once avoids validating each numeric field.
    """
    return line.rlike(r"\A[ -:eE\t\r\n]*+\z")


def matches_type_pattern(field: Column, data_type: str) -> Column:
    """Check whether a field matches the pattern for ``data_type``, ignoring surrounding whitespace."""
    return field.rlike(
        rf"\A{_PADDING_PATTERN}{_TYPE_PATTERNS[data_type]}{_PADDING_PATTERN}\z"
    )


def parse_field(
    field: Column, data_type: str, *, plain: Column | None = None
) -> Column:
    """Parse a field as ``data_type``, ignoring surrounding whitespace. Out-of-range doubles overflow to infinity.

    ``plain`` is the result of ``is_cast_safe`` for the field's line, if available.
    """
    is_well_formed = matches_type_pattern(field, data_type)
    return F.when(
        (
            plain | is_well_formed
            if _can_cast_directly(data_type, plain)
            else is_well_formed
        ),
        field.try_cast(data_type),
    )


def parse_optionally_quoted_field(
    field: Column,
    data_type: str,
    *,
    plain: Column | None = None,
    padded_inside: bool = False,
) -> Column:
    """Parse a field like ``parse_field``, also allowing one pair of enclosing double quotes."""
    inner_padding = _PADDING_PATTERN if padded_inside else ""
    pattern = rf'\A{_PADDING_PATTERN}("?){inner_padding}{_TYPE_PATTERNS[data_type]}{inner_padding}\1{_PADDING_PATTERN}\z'
    value = F.when(
        field.rlike(pattern), F.replace(field, F.lit('"')).try_cast(data_type)
    )
    if _can_cast_directly(data_type, plain):
        return F.when(
            plain & ~field.contains('"'), field.try_cast(data_type)
        ).otherwise(value)
    return value


def _can_cast_directly(data_type: str, plain: Column | None) -> bool:
    return plain is not None and data_type != "timestamp_ntz"
