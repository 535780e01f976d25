"""DuckDB reference SQL for the scoring queries."""

from sensorflock.queries.shared_sql import (
    FINE_ROAD_CENTERS,
    ROAD_FEATURES,
    ROAD_CENTERS,
    USABLE_ROADS,
    format_each,
    assign_nearest_center,
    road_posteriors,
    squared_distance,
)

_FEATURES = format_each(ROAD_FEATURES, "{f}")

KMEANS_ASSIGN = f"""
    SELECT report_id, {_FEATURES}, prediction, squared_distance
    FROM ({assign_nearest_center("FROM traffic_readings", ROAD_FEATURES, FINE_ROAD_CENTERS)})"""

_FREE_FLOWING = f"{squared_distance(ROAD_FEATURES, ROAD_CENTERS[0])} <= {squared_distance(ROAD_FEATURES, ROAD_CENTERS[1])}"

BISECTING_ASSIGN = f"""
    SELECT report_id, {_FEATURES}, prediction, squared_distance
    FROM ({assign_nearest_center(f"{USABLE_ROADS} AND {_FREE_FLOWING}", ROAD_FEATURES, FINE_ROAD_CENTERS[:2])})
    UNION ALL
    SELECT report_id, {_FEATURES}, prediction + 2, squared_distance
    FROM ({assign_nearest_center(f"{USABLE_ROADS} AND NOT {_FREE_FLOWING}", ROAD_FEATURES, FINE_ROAD_CENTERS[2:])})"""

GMM_PROBABILITIES = f"""
    SELECT report_id, {_FEATURES}, probability_0, probability_1, prediction FROM ({road_posteriors(USABLE_ROADS)})"""

CLUSTER_MEMBERS = f"""
    SELECT report_id, segment_id, measured_at, {_FEATURES}, sensor_status, remark, prediction, 'Traffic' AS class_name
    FROM ({assign_nearest_center(USABLE_ROADS, ROAD_FEATURES, ROAD_CENTERS)}) WHERE prediction = 1"""

SCORED_TRAFFIC_UPSERT = f"""
    SELECT report_id, segment_id, measured_at, received_at, {_FEATURES}, prediction
    FROM ({assign_nearest_center("FROM traffic_readings", ROAD_FEATURES, ROAD_CENTERS)})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY report_id
        ORDER BY {format_each(("received_at", *ROAD_FEATURES, "measured_at", "segment_id"), "{f} DESC NULLS LAST")}
    )"""
