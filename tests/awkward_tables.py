"""Copies of the sample tables with edge-case rows added. All added rows and malformed text are synthetic."""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from sensorflock.sources.tables import SCHEMAS
from tests.tables import ROAD_FEATURES, ROOM_FEATURES, Tables

FILES_PER_TABLE = 3

# Simulate skew by assigning every third ID to one hot key. Selecting by ID keeps duplicate rows identical.
HOT_KEYS = {
    "occupancy_readings": ("reading_id", "room_id", 101),
    "traffic_readings": ("report_id", "segment_id", 7001),
}

# 02:30 on this day falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 0, 250_000)

ROOM_CSV_LINES = [
    '"1","2025-03-09 02:30:00",21.5,26.0,410,900,0.0045,1',
    ' "2" , 2025-01-09 08:15:40 , +21. ,\t.26e2,4.1E+2,900 ,45e-4, 1 \r',
    '" 3 ",2025-02-30 08:00:00,21,26,0,450,0.004,0',
    "-4.5e1,2025-01-09 24:00:00,21,26,-0,450,0.004,2",
    '5,2025-1-9 08:00:00,21,28.5,200,650,0.0045,"1"',
    "9223372036854775808,,21,26,0,450,0.004,2147483648",
    "+7,2025-01-09T08:00:00,21,26,0,450,0.004,+1",
    '"8,2025-01-09 08:00:00,21,26,0,450,0.004,0',
    '""9"",2025-01-09 08:00:00,21,26,0,450,0.004,0',
    '10,2025-01-09 08:00:00,"21",26,0,450,0.004,0',
    "11,2025-01-09 08:00:00,21d,0x1p3,1e400,inf,١٢,0",
    "12,2025-01-09 08:00:00,21,26,1e400,450,0.004,0",
    "13,2025-01-09 08:00:00,21,26,0,450,\x0b0.004,0",
    "1e999,2025-01-09 08:00:00,21,26,0,450,0.004,0",
    "15,2025-01-09 08:00:00,21,26,0,450,0.004",
    "16,2025-01-09 08:00:00,21,26,0,450,0.004,0,",
    ",,,,,,,",
    " \t\r",
    "",
    "17," * 5000,
]

ROAD_CSV_FILES = {
    9001: [
        '\ufeff" ID ",remark,AVGSPEED,id,measuredAt\r',
        '1,"a, ""b""",  50.5 ,2,2025-03-09 02:30:00\r',
        '" +2 ", padded ,1e999,x,2025-02-30 00:00:00',
        '3,"",NaN,,',
        f'4,"{"long, text " * 3000}",-Infinity,,',
        '5,b"ad,1,,',
        '6,"cut,1,,',
        '7, "padded quote",1,,',
        "8,too,few",
        "9223372036854775808,beyond 64 bits,1,,",
    ],
    9002: ['id,"avgSpeed', "1,50"],
    9003: ["id,spare"],
    9004: ["id", "", "2147483648", "-2147483648"],
    9005: [
        "avgSpeed,when",
        "5,2025-01-01 00:00:00",
        "2025-01-01 00:00:00,2025-01-01 00:00:01",
    ],
    9006: [None, "1,50"],
}


def write_empty_tables(source: Tables, folder: Path) -> Tables:
    for name in SCHEMAS:
        pq.write_table(source.arrow(name).slice(0, 0), folder / f"{name}.parquet")
    return Tables(folder)


def write_edge_case_tables(source: Tables, folder: Path) -> Tables:
    rng = np.random.default_rng(0)
    for name, extra_rows in _build_edge_case_rows().items():
        table = source.arrow(name)
        if name in HOT_KEYS:
            id_col, key_col, hot_key = HOT_KEYS[name]
            keys = [
                hot_key if row[id_col] % 3 == 0 else row[key_col]
                for row in table.to_pylist()
            ]
            table = table.set_column(
                table.schema.get_field_index(key_col), key_col, pa.array(keys)
            )
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        (folder / f"{name}.parquet").mkdir()
        for part, row_indices in enumerate(
            np.array_split(rng.permutation(table.num_rows), FILES_PER_TABLE)
        ):
            pq.write_table(
                table.take(row_indices),
                folder / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return Tables(folder)


def _build_edge_case_rows() -> dict[str, list[dict]]:
    dataset_by_file_id = {
        9001: "train",
        9002: "test1",
        9003: "",
        9004: "007",
        9005: "a/b=c %é ",
    }
    return {
        "occupancy_readings": _build_room_readings(),
        "traffic_readings": _build_road_readings(),
        "occupancy_csv": [
            line | {"dataset": dataset}
            for file_id, dataset in dataset_by_file_id.items()
            for line in _build_line_rows(file_id, [ROOM_CSV_LINES[0], *ROOM_CSV_LINES])
        ],
        "traffic_csv": [
            line
            for file_id, lines in ROAD_CSV_FILES.items()
            for line in _build_line_rows(file_id, lines)
        ],
        "history_lines": _build_line_rows(9001, ROOM_CSV_LINES),
        "replay_lines": _build_line_rows(9001, ROOM_CSV_LINES),
        "topic_messages": _build_messages(),
        "topic_deliveries": [
            message | {"delivery_no": 2 + i % 2 * 97}
            for i, message in enumerate(_build_messages())
        ],
        "embeddings": _build_embedding_rows(),
    }


def _build_line_rows(file_id: int, lines: list[str | None]) -> list[dict]:
    numbered_lines = enumerate(lines, start=1)
    return [
        {"file_id": -file_id, "line_no": i, "line_text": line}
        for i, line in numbered_lines
        if line is not None
    ]


def _build_room_readings() -> list[dict]:
    def make_reading(
        row_no, dataset, room_id, features, label=0, measured_at=DST_GAP_TIME
    ):
        metadata = {
            "reading_id": -row_no,
            "dataset": dataset,
            "room_id": room_id,
            "measured_at": measured_at,
            "occupancy": label,
        }
        return metadata | dict(zip(ROOM_FEATURES, features))

    baseline = (21.1, 27.3, 0.0, 450.7, 0.0041)
    return [
        *[make_reading(1, "test1", 1, (24.0, 39.0, 1500.0, 1900.0, 0.007), label=2)]
        * 150,
        make_reading(2, "test2", None, baseline, label=None, measured_at=None),
        make_reading(3, "train", 2, (None, nan, inf, -inf, 0.004)),
        make_reading(4, "Train", 3, baseline),
        make_reading(5, "only unusable", 4, (nan, *baseline[1:])),
        *[
            make_reading(
                10 + i, "constant", 5, (*baseline[:2], 10.0 * i, *baseline[3:])
            )
            for i in range(7)
        ],
    ]


def _build_road_readings() -> list[dict]:
    def make_reading(
        row_no, segment_id, features, measured_at=DST_GAP_TIME, remark=None
    ):
        received_at = datetime(2025, 1, 20, 23, 59, 59, 999_999)
        metadata = {
            "report_id": -row_no,
            "segment_id": segment_id,
            "measured_at": measured_at,
            "received_at": received_at,
        }
        return (
            metadata
            | dict(zip(ROAD_FEATURES, features))
            | {"remark": remark, "sensor_status": " ok "}
        )

    return [
        make_reading(1, 1, (70, 65, 4)),
        make_reading(2, 2, (130, 40, 12)),
        make_reading(3, 3, (520, 170, 0), remark='a, "b" \\ é\n'),
        *[
            make_reading(4, 4, features)
            for features in [(None, 90, 9), (60, None, 9), (60, None, None)]
        ],
        *[
            make_reading(5, segment_id, (60, 70, 3), measured_at)
            for segment_id, measured_at in [(6, None), (5, DST_GAP_TIME)]
        ],
        *[make_reading(2**40, 7, (210, 20, 20), measured_at=None)] * 20,
    ]


def _build_messages() -> list[dict]:
    start = datetime(2025, 2, 6, 9, 0, 5)
    payloads = [line.encode() for line in ROOM_CSV_LINES * 2]
    payloads += [
        None,
        b"\xff\xfe",
        b"1,\xe2,21,26,0,450,0.004,\xf0",
        b"1,x,21\xe2,26,0,450,0.004,0",
    ]
    events = [(start, payload) for payload in payloads] + [
        (start + timedelta(minutes=5), b"a batch of nothing valid")
    ]
    return [
        {
            "topic": topic,
            "partition_id": 99,
            "msg_offset": offset,
            "arrived_at": arrived_at,
            "payload": payload,
        }
        for topic in ("test", "Test", "test ")
        for offset, (arrived_at, payload) in enumerate(events)
    ]


def _build_embedding_rows() -> list[dict]:
    prefix = [0.125] * 63
    vectors = [
        None,
        [],
        prefix,
        [*prefix, 1.0, 1.0],
        *([*prefix, last] for last in (None, nan, inf, -inf, 0.0, 0.0)),
    ]
    return [
        {"vec_id": -i, "embedding": vector} for i, vector in enumerate(vectors, start=1)
    ]
