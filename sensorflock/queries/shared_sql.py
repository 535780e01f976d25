"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define each query's expected result over views named after the input tables. They share no code
with the Spark jobs, so tests can use them as an independent reference implementation.
"""

from functools import reduce

ROOM_FEATURES = ("temperature", "humidity", "light", "co2", "humidity_ratio")
ROAD_FEATURES = ("avg_measured_time", "avg_speed", "vehicle_count")
ROOM_Z = tuple(f"z_{name}" for name in ROOM_FEATURES)

ROOM_CENTERS = [[-0.5] * 5, [1.5] * 5]
LIVE_CENTERS = [[20, 27, 50, 500, 0.004], [22, 30, 350, 800, 0.005]]
ROAD_CENTERS = [[70, 68, 4], [200, 25, 19]]
FINE_ROAD_CENTERS = [[60, 75, 3], [80, 55, 5], [160, 28, 18], [240, 20, 22]]

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def format_each(names, template: str, separator: str = ", ") -> str:
    """Render the template for each name and join the results. ``{f}`` is the name, ``{i}`` its zero-based index."""
    return separator.join(
        template.replace("{f}", name).replace("{i}", str(i))
        for i, name in enumerate(names)
    )


def trim(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def unquote(expr: str) -> str:
    return f"""regexp_replace({expr}, '(?s)^"(.*)"$', '\\1')"""


def number(expr: str) -> str:
    parsed = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') AND isfinite({parsed}) THEN {parsed} END"


def parse_integer(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def timestamp(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def squared_distance(features, center) -> str:
    return (
        "("
        + " + ".join(
            f"pow({name} - ({c})::DOUBLE, 2)" for name, c in zip(features, center)
        )
        + ")"
    )


def assign_nearest_center(source: str, features, centers) -> str:
    """Build SQL that adds the nearest center's ``prediction`` and ``squared_distance`` to ``source``."""
    distances = ", ".join(squared_distance(features, center) for center in centers)
    return f"""
        SELECT * EXCLUDE (distances), list_min(distances) AS squared_distance,
            CASE WHEN distances[1] IS NOT NULL
                THEN (list_position(distances, list_min(distances)) - 1)::INT END AS prediction
        FROM (SELECT *, [{distances}] AS distances FROM ({source}))"""


def z_scores(source: str, features, partition_by: str) -> str:
    template = (
        "CASE WHEN min({f}) OVER g = max({f}) OVER g THEN 0 "
        "ELSE ({f} - avg({f}) OVER g) / stddev_samp({f}) OVER g END AS z_{f}"
    )
    return f"SELECT *, {format_each(features, template)} FROM ({source}) WINDOW g AS (PARTITION BY {partition_by})"


def unpivot_features(source: str, id_columns: str) -> str:
    """Build SQL that unpivots the room features into ``feature`` and ``value`` columns."""
    return f"SELECT {id_columns}, unnest({list(ROOM_FEATURES)}) AS feature, unnest([{format_each(ROOM_FEATURES, '{f}')}]) AS value FROM ({source})"


def _weighted_density(weight, mean, covariance) -> str:
    """Build SQL for a weighted 3D Gaussian density, inverting the covariance matrix using cofactors."""

    def cofactor(i: int, j: int) -> int:
        (a, b), (c, d) = (
            [covariance[(i + r) % 3][(j + s) % 3] for s in (1, 2)] for r in (1, 2)
        )
        return a * d - b * c

    determinant = sum(covariance[0][j] * cofactor(0, j) for j in range(3))
    centered = [f"({name} - {m})::DOUBLE" for name, m in zip(ROAD_FEATURES, mean)]
    quad_form = " + ".join(
        f"({cofactor(i, j)}) * {centered[i]} * {centered[j]}"
        for i in range(3)
        for j in range(3)
    )
    return f"{weight} * exp(-({quad_form}) / {2 * determinant}) / sqrt(pow(2 * pi(), 3) * {determinant})"


def road_posteriors(source: str) -> str:
    free_flow = _weighted_density(
        0.8, (70, 68, 4), ((150, -40, 0), (-40, 120, 0), (0, 0, 8))
    )
    congested = _weighted_density(
        0.2, (190, 27, 18), ((3000, -300, 100), (-300, 80, -20), (100, -20, 36))
    )
    return f"""
        SELECT *, s0 / (s0 + s1) AS probability_0, s1 / (s0 + s1) AS probability_1, (s1 > s0)::INT AS prediction
        FROM (SELECT *, {free_flow} + pow(2, -52) AS s0, {congested} + pow(2, -52) AS s1 FROM ({source}))"""


def parsed_lines(source: str, line_expr: str) -> str:
    """Build SQL that adds ``fields``, ``record_key`` and features to ``source``. Invalid numbers become null."""
    features = ", ".join(
        f"{number(trim(f'fields[{i}]'))} AS {name}"
        for i, name in enumerate(ROOM_FEATURES, start=3)
    )
    return f"""
        SELECT *, {number(trim(unquote(trim("fields[1]"))))} AS record_key, {features}
        FROM (SELECT *, string_split({line_expr}, ',') AS fields FROM {source})"""


STD = "CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_samp(value) END"
HAS_FEATURES = (
    f"len(fields) = 8 AND {format_each(ROOM_FEATURES, '{f} IS NOT NULL', ' AND ')}"
)

USABLE_ROOMS = f"SELECT * FROM occupancy_readings WHERE {format_each(ROOM_FEATURES, 'isfinite({f})', ' AND ')}"
USABLE_ROADS = f"SELECT * FROM traffic_readings WHERE {format_each(ROAD_FEATURES, '{f} IS NOT NULL', ' AND ')}"
SCALED_ROOMS = z_scores(USABLE_ROOMS, ROOM_FEATURES, "dataset")
SCORED_ROOMS = assign_nearest_center(SCALED_ROOMS, ROOM_Z, ROOM_CENTERS)

# Casting bytes to VARCHAR escapes anything that is not plain ASCII. Only whitespace and quotes need unescaping.
_PAYLOAD = reduce(
    lambda expr, code: f"replace({expr}, '\\x{code:02X}', chr({code}))",
    b'\t\n\r"',
    "payload::VARCHAR",
)

MESSAGES = parsed_lines("topic_messages WHERE topic = 'test'", _PAYLOAD)
VALID_MESSAGES = (
    f"SELECT * FROM ({MESSAGES}) WHERE {HAS_FEATURES} AND record_key IS NOT NULL"
)
VALID_HISTORY = (
    f"SELECT * FROM ({parsed_lines('history_lines', 'line_text')}) WHERE {HAS_FEATURES}"
)
