"""DuckDB reference SQL for the loading queries."""

from sensorflock.queries.shared_sql import (
    DECIMAL_PATTERN,
    HAS_FEATURES,
    MESSAGES,
    ROOM_FEATURES,
    VALID_HISTORY,
    VALID_MESSAGES,
    format_each,
    parse_integer,
    number,
    parsed_lines,
    timestamp,
    trim,
    unquote,
)

OCCUPANCY_CSV_LOAD = f"""
    SELECT file_id, line_no, dataset, {parse_integer("f[1]", "BIGINT")} AS reading_id, {timestamp("f[2]")} AS measured_at,
        {format_each(ROOM_FEATURES, number("f[{i} + 3]") + " AS {f}")}, {parse_integer("f[8]", "INT")} AS occupancy
    FROM (
        SELECT *, [{unquote(trim("x"))} FOR x IN string_split(line_text, ',')] AS f
        FROM occupancy_csv WHERE line_no > 1
    )
    WHERE len(f) = 8 AND reading_id IS NOT NULL"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_HEADERS_AND_RECORDS = f"""
    cleaned AS (SELECT *, regexp_replace(line_text, '^\\x{{FEFF}}|\\r$', '', 'g') || ',' AS line FROM traffic_csv),
    sound AS (
        SELECT file_id, line_no,
            [replace({unquote("x")}, '""', '"') FOR x IN regexp_extract_all(line, '{_FIELD_PATTERN},', 1)] AS f
        FROM cleaned WHERE regexp_full_match(line, '({_FIELD_PATTERN},)+')
    ),
    headers AS (SELECT file_id, [{trim("x")} FOR x IN f] AS names FROM sound WHERE line_no = 1),
    records AS (SELECT * FROM sound JOIN headers USING (file_id) WHERE line_no > 1 AND len(f) = len(names))"""


def _field_by_header(header: str) -> str:
    return f"f[list_position([lower(x) FOR x IN names], '{header}')]"


TRAFFIC_CSV_LOAD = f"""
    WITH {_HEADERS_AND_RECORDS}
    SELECT file_id, line_no,
        {parse_integer(trim(_field_by_header("id")), "BIGINT")} AS report_id,
        {parse_integer(trim(_field_by_header("segmentid")), "BIGINT")} AS segment_id,
        {timestamp(trim(_field_by_header("measuredat")))} AS measured_at,
        {number(trim(_field_by_header("avgmeasuredtime")))} AS avg_measured_time,
        {number(trim(_field_by_header("avgspeed")))} AS avg_speed,
        {number(trim(_field_by_header("vehiclecount")))} AS vehicle_count,
        nullif({_field_by_header("remark")}, '') AS remark
    FROM records WHERE report_id IS NOT NULL"""

CSV_TYPE_INFERENCE = f"""
    WITH {_HEADERS_AND_RECORDS},
    named AS (
        SELECT file_id, generate_subscripts(names, 1)::INT AS field_no, unnest(names) AS column_name FROM headers
    ),
    cells AS (SELECT file_id, generate_subscripts(f, 1)::INT AS field_no, {trim("unnest(f)")} AS v FROM records)
    SELECT file_id, field_no, column_name, count(v) AS n_values,
        CASE WHEN count(v) = 0 THEN 'string'
            WHEN count({parse_integer("v", "INT")}) = count(v) THEN 'int'
            WHEN count({parse_integer("v", "BIGINT")}) = count(v) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '{DECIMAL_PATTERN}|NaN|-?Infinity')) THEN 'double'
            WHEN count({timestamp("v")}) = count(v) THEN 'timestamp'
            ELSE 'string' END AS inferred_type
    FROM named LEFT JOIN (FROM cells WHERE v <> '') USING (file_id, field_no)
    GROUP BY file_id, field_no, column_name"""

PARSE_FEATURES = f"SELECT file_id, line_no, {format_each(ROOM_FEATURES, '{f}')} FROM ({VALID_HISTORY})"

PARSE_KEYED = f"""
    SELECT file_id, line_no, record_key, {format_each(ROOM_FEATURES, "{f}")}
    FROM ({parsed_lines("replay_lines", "line_text")}) WHERE {HAS_FEATURES} AND record_key IS NOT NULL"""

ASSEMBLE_FEATURES = f"""
    SELECT dataset, reading_id, bad = '' AS usable,
        {format_each(ROOM_FEATURES, "CASE WHEN bad = '' THEN {f} END AS f{i}")}, nullif(bad, '') AS bad_features
    FROM (
        SELECT *, concat_ws(',', {format_each(ROOM_FEATURES, "CASE WHEN isfinite({f}) IS NOT TRUE THEN '{f}' END")}) AS bad
        FROM occupancy_readings
    )"""

TOPIC_LANDING = f"SELECT partition_id, msg_offset, arrived_at, record_key, {format_each(ROOM_FEATURES, '{f}')} FROM ({VALID_MESSAGES})"

TOPIC_DEAD_LETTERS = f"""
    SELECT partition_id, msg_offset,
        CASE WHEN payload IS NULL OR (len(fields) = 1 AND {trim("fields[1]")} = '') THEN 'empty'
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN record_key IS NULL THEN 'bad_key'
            ELSE 'bad_feature' END AS reason,
        CASE WHEN len(fields) IS DISTINCT FROM 8 THEN NULL
            WHEN record_key IS NULL THEN 1
            {format_each(ROOM_FEATURES, "WHEN {f} IS NULL THEN {i} + 3", " ")} END AS field_no,
        octet_length(payload)::INT AS payload_bytes
    FROM ({MESSAGES}) WHERE ({HAS_FEATURES} AND record_key IS NOT NULL) IS NOT TRUE"""
