"""Small test cases with hand-computed expected results. All rows, including invalid ones, are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from sensorflock.frames import create_small_dataframe
from sensorflock.models import Centers
from sensorflock.operators.profiles import compute_silhouettes
from sensorflock.queries import evaluation, loading, scaling, scoring
from tests.tables import ROAD_FEATURES, ROOM_FEATURES

EARLY = datetime(2025, 1, 1)
LATE = datetime(2025, 1, 2)


@pytest.fixture
def answer(spark, sample_tables, tmp_path):
    """Return a function that runs a query on one small input table and collects the result."""

    def run_query(query, table_name, rows):
        pq.write_table(
            pa.Table.from_pylist(rows, sample_tables.arrow(table_name).schema),
            tmp_path / f"{table_name}.parquet",
        )
        return query(spark, str(tmp_path)).collect()

    return run_query


def make_road_reading(report_id, values, segment_id=1, received=EARLY):
    return {
        "report_id": report_id,
        "segment_id": segment_id,
        "received_at": received,
    } | dict(zip(ROAD_FEATURES, values))


def make_room_reading(dataset, reading_id, value, label=None):
    return {
        "dataset": dataset,
        "reading_id": reading_id,
        "occupancy": label,
    } | dict.fromkeys(ROOM_FEATURES, float(value))


def test_silhouette_scores_for_five_1d_points(spark):
    # Mean squared distances (own cluster, nearest other): 0 -> (4, 148), 2 -> (4, 104), 10 -> (16, 82), 14 -> (16, 170).
    silhouette_0 = (144 / 148 + 100 / 104) / 2
    silhouette_1 = (66 / 82 + 154 / 170) / 2
    points_df = create_small_dataframe(
        spark, zip([0.0, 2.0, 10.0, 14.0, 100.0]), "x double"
    )
    rows = compute_silhouettes(
        points_df, ["x"], Centers([[0], [11], [50], [90]])
    ).collect()
    assert [row[:3] for row in rows] == [
        (0, 2, approx(silhouette_0)),
        (1, 2, approx(silhouette_1)),
        (3, 1, 0),
    ]
    assert rows[0].overall_silhouette == approx(
        (2 * silhouette_0 + 2 * silhouette_1) / 5
    )


def test_upsert_keeps_latest_revision_and_breaks_ties_by_greatest_values(answer):
    rows = [
        make_road_reading(1, (200, 25, 19)),
        make_road_reading(1, (70, 68, 4), received=LATE),
    ]
    rows += [
        make_road_reading(2, (70, 99, 4)),
        make_road_reading(2, (199, 20, 19)),
        make_road_reading(2, (199, 25, 3)),
        make_road_reading(2, (None, 99, 99)),
    ]
    rows += [
        make_road_reading(3, (70, 68, 4)),
        make_road_reading(3, (70, None, 4), received=LATE),
        make_road_reading(4, (70, 68, 4), 8),
        make_road_reading(4, (70, 68, 4)),
    ]
    result = sorted(answer(scoring.scored_traffic_upsert, "traffic_readings", rows))
    assert [(row.segment_id, *row[4:]) for row in result] == [
        (1, 70, 68, 4, 0),
        (1, 199, 25, 3, 1),
        (1, 70, None, 4, None),
        (8, 70, 68, 4, 0),
    ]


def test_dead_letters_report_first_validation_error(answer):
    payloads = [
        b"1,t,1,2,3,4,5,0",
        None,
        b" \n",
        b"1,t,1,2",
        b"x,t,1,NA,3,4,5,0",
        b'"1",t,1,NA,3,NaN,5,0',
    ]
    metadata = {"topic": "test", "partition_id": 0, "arrived_at": EARLY}
    rows = [
        metadata | {"msg_offset": offset, "payload": payload}
        for offset, payload in enumerate(payloads)
    ]
    dead_letters = sorted(answer(loading.topic_dead_letters, "topic_messages", rows))
    assert [(row.msg_offset, row.reason, row.field_no) for row in dead_letters] == [
        (1, "empty", None),
        (2, "empty", None),
        (3, "field_count", None),
        (4, "bad_key", 1),
        (5, "bad_feature", 4),
    ]


def test_z_scores_use_training_set_sample_stddev(answer):
    rows = [
        make_room_reading("train", 1, 1),
        make_room_reading("train", 2, 3),
        make_room_reading("train", 3, 5),
        make_room_reading("test1", 4, 9),
        make_room_reading("train", 5, "nan"),
    ]
    scaled = answer(scaling.standardize_by_training, "occupancy_readings", rows)
    assert {row.reading_id: row.z_light for row in scaled} == {1: -1, 2: 0, 3: 1, 4: 3}


def test_pooled_mismatch_rate_weights_test_sets_by_row_count(answer):
    # Z-scores are -1, 0 and 1 in test1 and -0.71 and 0.71 in test2. Readings above 0.5 are predicted as occupied.
    rows = [
        make_room_reading("test1", 1, 1, 1),
        make_room_reading("test1", 2, 3, None),
        make_room_reading("test1", 3, 5, 1),
    ]
    rows += [make_room_reading("test2", 1, 10, 1), make_room_reading("test2", 2, 20, 0)]
    rates = answer(evaluation.pooled_mismatch_rate, "occupancy_readings", rows)
    assert {row.dataset: row.mismatch_rate for row in rates} == {
        "test1": 1 / 3,
        "test2": 1,
        "pooled": 3 / 5,
    }


def test_kmeans_assigns_nearest_center_and_breaks_ties_by_lowest_index(answer):
    rows = [
        make_road_reading(1, (70, 65, 4)),
        make_road_reading(2, (243, 24, 22)),
        make_road_reading(3, (70, None, 4)),
    ]
    scored = sorted(answer(scoring.kmeans_assign, "traffic_readings", rows))
    assert [(row.prediction, row.squared_distance) for row in scored] == [
        (0, 201),
        (3, 25),
        (None, None),
    ]


def test_gmm_imputes_mixture_mean_when_all_features_are_missing(answer):
    (imputed_row,) = answer(
        scoring.gmm_fill_missing, "traffic_readings", [make_road_reading(1, ())]
    )
    assert imputed_row[2:] == approx((3, 94, 59.8, 6.8, 0.2, 0))
