"""DuckDB reference SQL for the streaming queries whose results are order-independent."""

from sensorflock.queries.shared_sql import (
    LIVE_CENTERS,
    ROAD_FEATURES,
    ROOM_FEATURES,
    STD,
    USABLE_ROADS,
    VALID_HISTORY,
    VALID_MESSAGES,
    format_each,
    unpivot_features,
    assign_nearest_center,
    road_posteriors,
    timestamp,
    trim,
    unquote,
)

_BATCH_START = "time_bucket(INTERVAL 5 SECOND, arrived_at)"
_SCORED = assign_nearest_center(VALID_MESSAGES, ROOM_FEATURES, LIVE_CENTERS)

STREAM_KMEANS_PREDICT = (
    f"SELECT partition_id, msg_offset, record_key, prediction FROM ({_SCORED})"
)

_LEARNED_CENTERS = [
    [f"SELECT {name} FROM centers WHERE cluster_id = {j}" for name in ROOM_FEATURES]
    for j in (0, 1)
]

STREAM_BATCH_REPORT = f"""
    WITH centers AS (
        SELECT cluster_id,
            {format_each(ROOM_FEATURES, "(0.1 * start[{i} + 1] + coalesce(sum({f}), 0)) / (0.1 + count(prediction)) AS {f}")}
        FROM (VALUES (0, {LIVE_CENTERS[0]}::DOUBLE[]), (1, {LIVE_CENTERS[1]}::DOUBLE[])) AS starts(cluster_id, start)
        LEFT JOIN ({assign_nearest_center(VALID_HISTORY, ROOM_FEATURES, LIVE_CENTERS)}) ON prediction = cluster_id
        GROUP BY cluster_id, start
    ),
    scored AS (SELECT partition_id, msg_offset, prediction FROM ({assign_nearest_center(VALID_MESSAGES, ROOM_FEATURES, _LEARNED_CENTERS)}))
    SELECT {_BATCH_START} AS batch_start, cluster_id, count(*) FILTER (prediction = cluster_id) AS n_records,
        count(*) FILTER (prediction IS NULL) AS n_invalid, {format_each(ROOM_FEATURES, "{f}")}
    FROM topic_messages LEFT JOIN scored USING (partition_id, msg_offset), centers
    WHERE topic = 'test' GROUP BY ALL"""

STREAM_PREVIEW = f"""
    SELECT {_BATCH_START} AS batch_start,
        row_number() OVER (PARTITION BY {_BATCH_START} ORDER BY arrived_at, partition_id, msg_offset)::INT AS preview_no,
        partition_id, msg_offset, record_key, prediction
    FROM ({_SCORED}) QUALIFY preview_no <= 10"""

STREAM_MISMATCH_MONITOR = f"""
    SELECT date_trunc('hour', measured_at) AS hour_start, count(*) AS n_records,
        count(*) FILTER (prediction = 1) AS predicted_occupied,
        count(*) FILTER (label = (1 - prediction)::VARCHAR) AS mismatches, mismatches / n_records AS mismatch_rate
    FROM (
        SELECT DISTINCT payload, prediction, {trim("fields[8]")} AS label,
            {timestamp(unquote(trim("fields[2]")))} AS measured_at
        FROM ({_SCORED})
    )
    WHERE measured_at IS NOT NULL GROUP BY hour_start"""

STREAM_SCALER_STATS = f"""
    SELECT feature, count(*) AS n_records, avg(value) AS mean, {STD} AS std
    FROM ({unpivot_features(VALID_MESSAGES, "msg_offset")}) GROUP BY feature"""

STREAM_SEGMENT_STATE = f"""
    SELECT segment_id, report_id, measured_at, probability_1, prediction
    FROM ({road_posteriors(USABLE_ROADS)}) WHERE measured_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY segment_id ORDER BY {format_each(("measured_at", "received_at", "report_id", *ROAD_FEATURES), "{f} DESC")}
    )"""
