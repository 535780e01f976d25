"""DuckDB reference SQL for the evaluation queries that have an exact result."""

from sensorflock.queries.shared_sql import (
    FINE_ROAD_CENTERS,
    ROAD_FEATURES,
    ROAD_CENTERS,
    ROOM_Z,
    SCALED_ROOMS,
    SCORED_ROOMS,
    USABLE_ROADS,
    format_each,
    assign_nearest_center,
)

_HELD_OUT = f"SELECT * FROM ({SCORED_ROOMS}) WHERE dataset IN ('test1', 'test2')"

MISMATCH_ROWS = f"""
    SELECT dataset, reading_id, room_id, measured_at, occupancy, prediction
    FROM ({_HELD_OUT}) WHERE occupancy <> prediction"""

POOLED_MISMATCH_RATE = f"""
    SELECT name AS dataset, count(prediction) AS n_rows, count(*) FILTER (occupancy <> prediction) AS mismatches,
        mismatches / nullif(n_rows, 0) AS mismatch_rate
    FROM (VALUES ('test1'), ('test2'), ('pooled')) AS names(name)
    LEFT JOIN ({_HELD_OUT}) AS scored ON name IN (scored.dataset, 'pooled')
    GROUP BY name"""

CLUSTER_NAMES = f"""
    WITH scored AS ({assign_nearest_center(SCALED_ROOMS, ROOM_Z, [[level] * 5 for level in (1.7, -1, 0.7, -0.3)])}),
    votes AS (
        SELECT id::INT AS cluster_id,
            count(*) FILTER (occupancy = 0) AS train_empty, count(*) FILTER (occupancy = 1) AS train_occupied
        FROM range(4) AS ids(id) LEFT JOIN scored ON prediction = id AND dataset = 'train' GROUP BY id
    )
    SELECT cluster_id, train_empty, train_occupied,
        if(train_occupied > train_empty, 'Occupied', 'Not Occupied') AS class_name, count(prediction) AS test_rows,
        count(*) FILTER (occupancy <> (train_occupied > train_empty)::INT) AS mismatches
    FROM votes LEFT JOIN scored ON prediction = cluster_id AND dataset IN ('test1', 'test2')
    GROUP BY cluster_id, train_empty, train_occupied"""

ROOM_DAILY_OCCUPANCY = f"""
    SELECT room_id, measured_at::DATE AS measured_on, count(*) AS n_rows,
        count(*) FILTER (prediction = 1) AS predicted_occupied, predicted_occupied / n_rows AS occupied_share,
        count(occupancy) AS n_labelled, count(*) FILTER (occupancy <> prediction) AS mismatches
    FROM ({SCORED_ROOMS}) WHERE room_id IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY room_id, measured_on"""

DISTANCE_OUTLIERS = f"""
    SELECT cluster_id,
        row_number() OVER (PARTITION BY cluster_id ORDER BY distance DESC, dataset, reading_id)::INT AS outlier_rank,
        dataset, reading_id, room_id, distance
    FROM (
        SELECT prediction AS cluster_id, dataset, reading_id, room_id, sqrt(max(squared_distance)) AS distance
        FROM ({SCORED_ROOMS}) GROUP BY ALL
    )
    QUALIFY outlier_rank <= 100"""

CLUSTER_PROFILES = f"""
    WITH scored AS ({assign_nearest_center(USABLE_ROADS, ROAD_FEATURES, [*FINE_ROAD_CENTERS, [1800, 0, 60]])})
    SELECT id::INT AS cluster_id, 5 AS k, count(prediction) AS n_rows,
        count(prediction) / (SELECT nullif(count(*), 0) FROM scored) AS row_share,
        coalesce(sum(squared_distance), 0) AS cluster_cost, {format_each(ROAD_FEATURES, "avg({f}) AS mean_{f}")}
    FROM range(5) AS ids(id) LEFT JOIN scored ON prediction = id GROUP BY id"""

CLUSTER_SILHOUETTE = f"""
    WITH scored AS (SELECT *, row_number() OVER () AS row_no FROM ({assign_nearest_center(USABLE_ROADS, ROAD_FEATURES, FINE_ROAD_CENTERS)})),
    clusters AS (
        SELECT prediction AS other, count(*) AS size, {format_each(ROAD_FEATURES, "sum({f}::DOUBLE) AS sum_{f}")},
            sum({format_each(ROAD_FEATURES, "pow({f}, 2)", " + ")}) AS squares
        FROM scored GROUP BY prediction
    ),
    distances AS (
        SELECT *, squares + {format_each(ROAD_FEATURES, "size * pow({f}, 2) - 2 * sum_{f} * {f}", " + ")} AS summed
        FROM scored, clusters
    ),
    per_row AS (
        SELECT prediction, max(summed / nullif(size - 1, 0)) FILTER (other = prediction) AS a,
            min(summed / size) FILTER (other <> prediction) AS b,
            CASE WHEN b IS NULL THEN NULL WHEN a <> b THEN (b - a) / greatest(a, b) ELSE 0 END AS s
        FROM distances GROUP BY row_no, prediction
    )
    SELECT prediction AS cluster_id, count(*) AS n_rows, avg(s) AS silhouette,
        (SELECT avg(s) FROM per_row) AS overall_silhouette
    FROM per_row GROUP BY prediction"""

SEGMENT_CONGESTION_RANKING = f"""
    SELECT *, rank() OVER (ORDER BY congested_share DESC) AS congestion_rank
    FROM (
        SELECT segment_id, count(*) AS n_rows, count(*) FILTER (prediction = 1) AS congested_rows,
            congested_rows / n_rows AS congested_share, avg(avg_speed) FILTER (prediction = 1) AS congested_speed
        FROM ({assign_nearest_center(USABLE_ROADS, ROAD_FEATURES, ROAD_CENTERS)}) GROUP BY segment_id
    )"""
