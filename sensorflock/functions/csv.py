"""Single-line CSV parsing with RFC 4180 quoting, and column type inference."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorflock.functions.text import matches_type_pattern, parse_field

# A quoted or unquoted field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

_NON_FINITE = ("NaN", "Infinity", "-Infinity")

# One bit flag per type, narrowest first. String needs no flag because it accepts every value.
_INT, _BIGINT, _DOUBLE, _TIMESTAMP = 1, 2, 4, 8
_TYPE_NAMES = {
    _INT: "int",
    _BIGINT: "bigint",
    _DOUBLE: "double",
    _TIMESTAMP: "timestamp",
}


def strip_bom_and_cr(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    return F.when(
        line.startswith("\ufeff") | line.endswith("\r"),
        F.regexp_replace(line, r"\A\ufeff|\r\z", ""),
    ).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def unquoted(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field returned by ``split_fields``."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types compatible with a trimmed value, or null if it is null or empty."""
    # A range check on the 64-bit value is much cheaper than a failed 32-bit cast.
    is_int = F.abs(parse_field(value, "bigint") + 0.5) < 2**31
    integer_mask = is_int.cast("int") * _INT + _BIGINT + _DOUBLE
    return F.when(
        value != "",
        F.coalesce(
            integer_mask,
            F.when(
                matches_type_pattern(value, "double") | value.isin(*_NON_FINITE),
                _DOUBLE,
            ),
            F.when(parse_field(value, "timestamp_ntz").isNotNull(), _TIMESTAMP),
            F.lit(0),
        ),
    )


def narrowest_type(fitting: Column) -> Column:
    """Aggregate ``compatible_type_mask`` values into the narrowest common type, falling back to ``string``."""
    common_mask = F.bit_and(fitting)
    candidate_types = [
        F.when(common_mask.bitwiseAND(bit) != 0, name)
        for bit, name in _TYPE_NAMES.items()
    ]
    return F.coalesce(*candidate_types, F.lit("string"))
