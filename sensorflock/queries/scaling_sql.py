"""DuckDB reference SQL for the scaling queries."""

from sensorflock.queries.shared_sql import (
    ROAD_FEATURES,
    ROOM_FEATURES,
    SCALED_ROOMS,
    STD,
    USABLE_ROADS,
    USABLE_ROOMS,
    format_each,
    unpivot_features,
    z_scores,
)

_FEATURE_VALUES = unpivot_features(USABLE_ROOMS, "dataset")

SCALER_FIT = f"""
    SELECT dataset, feature, count(*) AS n_rows, avg(value) AS mean, {STD} AS std
    FROM ({_FEATURE_VALUES}) GROUP BY dataset, feature"""

_TRAIN_Z_SCORE_TEMPLATE = (
    "CASE WHEN (SELECT min({f}) = max({f}) FROM train) THEN 0 "
    "ELSE ({f} - (SELECT avg({f}) FROM train)) / (SELECT stddev_samp({f}) FROM train) END AS z_{f}"
)

STANDARDIZE_BY_TRAINING = f"""
    WITH rooms AS ({USABLE_ROOMS}), train AS (FROM rooms WHERE dataset = 'train')
    SELECT dataset, reading_id, {format_each(ROOM_FEATURES, _TRAIN_Z_SCORE_TEMPLATE)} FROM rooms WHERE EXISTS (FROM train)"""

STANDARDIZE_PER_DATASET = f"SELECT dataset, reading_id, {format_each(ROOM_FEATURES, 'z_{f}')} FROM ({SCALED_ROOMS})"

STANDARDIZE_PER_SEGMENT = f"""
    SELECT report_id, segment_id, {format_each(ROAD_FEATURES, "z_{f}")} FROM ({z_scores(USABLE_ROADS, ROAD_FEATURES, "segment_id")})"""

DATASET_DRIFT = f"""
    WITH cells AS ({_FEATURE_VALUES}),
    train AS (
        SELECT feature, avg(value) AS mean, nullif({STD}, 0) AS std, min(value) AS low, max(value) AS high
        FROM cells WHERE dataset = 'train' GROUP BY feature
    )
    SELECT dataset, feature, count(*) AS n_rows, (avg(value) - mean) / std AS mean_shift, {STD} / std AS std_ratio,
        count(*) FILTER (value < low OR value > high) AS n_outside
    FROM cells JOIN train USING (feature) WHERE dataset <> 'train'
    GROUP BY dataset, feature, mean, std"""
