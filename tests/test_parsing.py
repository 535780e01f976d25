"""Compare the parsers with plain Python on all short strings of edge-case characters."""

import csv as python_csv
import io
import re
from datetime import datetime
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflock.frames import create_small_dataframe
from sensorflock.functions import csv
from sensorflock.functions.columns import interval_start
from sensorflock.operators.room_lines import (
    parse_feature_lines,
    parse_keyed_lines,
    parse_room_records,
)
from tests.tables import number, without_quotes


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def create_lines_df(spark, lines):
    return create_small_dataframe(
        spark, [(line,) for line in lines], "line_text string"
    )


def parse_csv_fields(spark, lines):
    fields = F.transform(csv.split_fields(F.col("line_text")), csv.unquoted)
    return create_lines_df(spark, lines).select(fields).toArrow()[0].to_pylist()


def test_numeric_parsing_matches_python(spark):
    fields = generate_strings('1.e-+ "d\x00', 4) + generate_strings('1\t\r\n/:"', 3)
    lines_df = create_lines_df(
        spark, [f"{field},,{field},0,0,0,0,{field}" for field in fields]
    )
    keyed = parse_keyed_lines(lines_df).toArrow()
    typed = parse_room_records(lines_df, required=[]).toArrow()
    np.testing.assert_array_equal(
        keyed["temperature"], [number(field) for field in fields]
    )
    np.testing.assert_array_equal(
        keyed["record_key"], [number(without_quotes(field)) for field in fields]
    )
    integers = [
        int(text) if re.fullmatch(r"[+-]?\d+", text) else None
        for text in map(without_quotes, fields)
    ]
    assert typed["reading_id"].to_pylist() == typed["occupancy"].to_pylist() == integers


def test_parser_supports_any_feature_count(spark):
    parsed_df = parse_feature_lines(
        create_lines_df(spark, ["k,t,1,2,x", "k,t,1,no,x", "k,t,1,x"]),
        features=["a", "b"],
    )
    assert parsed_df.select("reason", "field_no").collect() == [
        (None, None),
        ("bad_feature", 4),
        ("field_count", None),
    ]


def test_csv_parses_valid_quoting_and_returns_null_for_malformed_lines(spark):
    values = generate_strings('a",', 5)
    encoded_to_value = {'"' + value.replace('"', '""') + '"': value for value in values}
    encoded_to_value |= {value: value for value in generate_strings("a", 7)}
    valid_lines = {
        encoded: [value]
        for encoded, value in encoded_to_value.items()
        if len(encoded) <= 7
    }
    for _ in range(7):
        valid_lines |= {
            f"{line},{encoded}": [*fields, value]
            for line, fields in valid_lines.items()
            for encoded, value in encoded_to_value.items()
            if len(line) + len(encoded) < 7
        }
    lines = generate_strings('a",', 7)
    assert parse_csv_fields(spark, lines) == [valid_lines.get(line) for line in lines]


def test_long_csv_line_is_parsed_without_truncation(spark):
    fields = ['"' * 50_000, *["a,b"] * 50_000]
    buffer = io.StringIO()
    python_csv.writer(buffer, lineterminator="").writerow(fields)
    assert parse_csv_fields(spark, [buffer.getvalue()]) == [fields]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["2147483647", "-2147483648", "+007", ""], "int"),
        (["1", "2147483648"], "bigint"),
        (["-2147483649", "-9223372036854775808"], "bigint"),
        (["1", "9223372036854775808"], "double"),
        (["1e999", "NaN", "-Infinity"], "double"),
        (["2024-02-29 23:59:59"], "timestamp"),
        (["2025-02-29 23:59:59"], "string"),
        (["2025-01-01 23:59:60"], "string"),
        (["1", "2024-02-29 23:59:59"], "string"),
        (["inf"], "string"),
        ([None, ""], "string"),
    ],
)
def test_infers_narrowest_compatible_type(spark, values, expected):
    inferred_type = csv.narrowest_type(csv.compatible_type_mask(F.col("line_text")))
    assert create_lines_df(spark, values).agg(inferred_type).first()[0] == expected


def test_interval_start_ignores_session_time_zone(spark):
    expected_starts = {
        datetime(2025, 3, 9, 2, 30, 9, 999_999): datetime(2025, 3, 9, 2, 30, 5),
        datetime(2025, 11, 2, 1, 30, 10): datetime(2025, 11, 2, 1, 30, 10),
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 59, 55),
    }
    df = create_small_dataframe(
        spark, [(timestamp,) for timestamp in expected_starts], "time timestamp_ntz"
    )
    assert (
        dict(df.select("time", interval_start("time", 5)).collect()) == expected_starts
    )
