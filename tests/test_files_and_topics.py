from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sensorflock.frames import create_small_dataframe
from sensorflock.plans.publishing import publish
from sensorflock.sources.csv_files import read_csv, read_road_csv, read_room_csv
from sensorflock.sources.text_files import read_numbered_lines
from sensorflock.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from sensorflock.storage.outputs import Output

SHORT_HEADER = (
    '"date","Temperature","Humidity","Light","CO2","HumidityRatio","Occupancy"\n'
)
ROOM_LINE = '"7","2025-03-09 02:30:00",21.5,26,410,900,0.0045,1\n'


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    for name, n_lines in [("long file.txt", 3000), ("short.txt", 2)]:
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, n_lines + 1))
        )
    lines = read_numbered_lines(spark, str(tmp_path)).toPandas()
    assert (len(lines), lines.file_id.nunique()) == (3002, 2)
    assert (lines.line_no == lines.line_text.astype(int)).all()


@pytest.mark.parametrize("infer_types", [False, True])
@pytest.mark.parametrize(
    "header", [SHORT_HEADER, "\ufeffid," + SHORT_HEADER], ids=["one name short", "full"]
)
def test_room_columns_stay_aligned(spark, tmp_path, header, infer_types):
    (tmp_path / "train.txt").write_text(
        header + ROOM_LINE * 3 + ROOM_LINE.replace("21.5", "21,5")
    )
    df = read_room_csv(
        spark, {"train": str(tmp_path / "train.txt")}, infer_types=infer_types
    )
    assert df.collect()[0][:8] == (
        7,
        datetime(2025, 3, 9, 2, 30),
        21.5,
        26,
        410,
        900,
        0.0045,
        1,
    )
    assert [row.humidity for row in df.select("humidity").collect()] == [
        26,
        26,
        26,
        None,
    ]


@pytest.mark.parametrize("junk_first", [False, True])
@pytest.mark.parametrize(
    "lines", [(5000, 40), (40, 5000)], ids=["mostly short header", "mostly full header"]
)
def test_mixed_headers_and_malformed_lines_load_consistently_in_any_order(
    spark, tmp_path, junk_first, lines
):
    for name, header, count in zip("ab", [SHORT_HEADER, "id," + SHORT_HEADER], lines):
        data = [ROOM_LINE * count, "# a comment\n" * 30]
        (tmp_path / name).write_text(
            header + "".join(reversed(data) if junk_first else data)
        )
    df = read_room_csv(spark, {"train": str(tmp_path)}, infer_types=True)
    counts = df.groupBy("reading_id", "temperature", "occupancy").count().collect()
    assert set(counts) == {(7, 21.5, 1, 5040), (None, None, None, 60)}


@pytest.mark.parametrize("infer_types", [False, True])
def test_values_requiring_lenient_cast_are_null(spark, tmp_path, infer_types):
    # The second data row is intentionally malformed.
    (tmp_path / "train.txt").write_text(
        SHORT_HEADER + ROOM_LINE + "8,2025,21.5,26,410f,0x1p3,0.0045,1\n"
    )
    df = read_room_csv(spark, {"train": str(tmp_path)}, infer_types=infer_types)
    assert df.collect()[1][:6] == (8, None, 21.5, 26, None, None)


def test_inferred_types_fit_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'a,b,c,d,e\n1,1,1,2025-01-01 00:00:00,"x, ""y"""\n 2 ,3000000000,0.5,,\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes[:5]] == [
        "int",
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
    ]
    assert df.first().e == 'x, "y"'


def test_road_files_with_different_headers_are_matched_by_name_or_rejected(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "avgSpeed,avgMeasuredTime,vehicleCount,extra\n1,2,3,x\n"
    )
    assert read_road_csv(spark, str(tmp_path), infer_types=True).select(
        "avg_speed", "extra"
    ).collect() == [(1, "x")]
    (tmp_path / "b.csv").write_text(
        "avgMeasuredTime,avgSpeed,vehicleCount,extra\n2,1,3,x\n"
    )
    assert read_road_csv(spark, str(tmp_path)).select("avg_speed").collect() == [
        (1,),
        (1,),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_road_csv(spark, str(tmp_path), infer_types=True).collect()


def test_missing_feature_error_includes_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("avgSpeed,avgMeasuredTime\n1,2\n")
    with pytest.raises(ValueError, match="vehicleCount"):
        read_road_csv(spark, str(tmp_path), infer_types=True)


def test_publish_appends_at_new_offsets_and_reports_counts(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    for count in (50, 20):
        payloads = spark.range(count).selectExpr("string(id) AS payload")
        results = publish(payloads, topic, Output(f"{tmp_path}/run{count}"))
        assert results["delivery"].collect() == [(count, count, 0, None)]
        assert (
            results["receipts"]
            .selectExpr("sum(last_offset - first_offset + 1)")
            .first()[0]
            == count
        )
    assert (
        topic.read(spark).select("partition_id", "msg_offset").distinct().count() == 70
    )


def test_publish_failure_is_reported_and_raised(spark, tmp_path):
    payloads = spark.range(5).selectExpr(
        "IF(id < 4, 'line', raise_error('broker gone')) AS payload"
    )
    with pytest.raises(Exception, match="broker gone"):
        publish(payloads, FolderTopic(f"{tmp_path}/topic"), Output(str(tmp_path)))
    delivery = spark.read.parquet(f"{tmp_path}/delivery").first()
    assert delivery[:3] == (5, 0, 5)
    assert "broker gone" in delivery.error


def test_open_topic_selects_backend_from_location():
    assert open_topic("/logs") == FolderTopic("/logs", "test")
    kafka = open_topic("kafka://a:9092,b:9092", "rooms")
    assert kafka == KafkaTopic("a:9092,b:9092", "rooms")
    assert kafka.read_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "rooms",
    }
    assert kafka.write_options()["kafka.delivery.timeout.ms"] == "20000"


def test_converted_kafka_records_match_folder_topic_schema(spark, tmp_path):
    records = create_small_dataframe(
        spark,
        [(None, b"line", "test", 3, 17)],
        "key binary, value binary, topic string, partition int, offset long",
    ).withColumn("timestamp", F.timestamp_millis(F.lit(1_741_487_400_250)))
    messages = from_kafka_records(records)
    assert messages.dtypes == FolderTopic(f"{tmp_path}/none").read(spark).dtypes
    assert messages.collect() == [
        ("test", 3, 17, datetime(2025, 3, 9, 2, 30, 0, 250_000), None, b"line")
    ]
