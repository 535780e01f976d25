from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sensorflock.errors import ResultTooLargeError
from sensorflock.frames import collect_at_most, create_small_dataframe
from sensorflock.plans import ingest
from sensorflock.plans.roads import export_by_cluster, scored_reports, upsert_scored
from sensorflock.queries.house_models import LIVE_ROOM_STATES, ROAD_STATES
from sensorflock.queries.scoring_sql import SCORED_TRAFFIC_UPSERT
from sensorflock.sources.tables import read_table
from sensorflock.storage.outputs import Output
from sensorflock.storage.scratch import scratch_path, shared_folder
from sensorflock.storage.upsert import UpsertTable
from sensorflock.storage.versioned import VersionedTable
from sensorflock.streaming.feeds import message_feed
from sensorflock.streaming.scoring import FeedScorer
from tests.tables import assert_same_rows

LOADERS = [
    (ingest.load_feature_lines, "history_lines", "true"),
    (ingest.load_keyed_lines, "replay_lines", "true"),
    (ingest.load_room_csv, "occupancy_csv", "line_no > 1"),
    (ingest.load_road_csv, "traffic_csv", "line_no > 1"),
]


@pytest.mark.parametrize(
    ("load", "name", "is_data"), LOADERS, ids=[name for _, name, _ in LOADERS]
)
def test_every_line_is_either_loaded_or_quarantined_unchanged(
    spark, tables, tmp_path, load, name, is_data
):
    lines_df = read_table(spark, str(tables.folder), name)
    join_keys = ["file_id", "line_no"]
    valid_df, quarantined_df = load(lines_df, Output(str(tmp_path)))
    not_loaded_df = lines_df.where(is_data).join(valid_df, join_keys, "left_anti")
    assert_same_rows(
        quarantined_df.select(lines_df.columns), not_loaded_df.select(lines_df.columns)
    )
    assert quarantined_df.where("reason IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("load", "name", "clean"),
    [
        (ingest.load_feature_lines, "history_lines", "file_id < 0 AND line_no < 4"),
        (ingest.load_keyed_lines, "replay_lines", "file_id < 0 AND line_no < 4"),
        (ingest.load_room_vectors, "occupancy_readings", "dataset = 'constant'"),
    ],
    ids=["features", "keyed", "vectors"],
)
def test_strict_mode_fails_only_on_invalid_rows(
    spark, tables, tmp_path, load, name, clean
):
    df = read_table(spark, str(tables.folder), name)
    valid_df = df.where(clean)
    assert (
        load(valid_df, Output(f"{tmp_path}/a"), strict=True).accepted.count()
        == valid_df.count()
        > 0
    )
    with pytest.raises(Exception, match="invalid row"):
        load(df, Output(f"{tmp_path}/b"), strict=True)


def test_write_fails_if_output_exists(spark, tmp_path):
    Output(str(tmp_path)).write("table", spark.range(3))
    with pytest.raises(AnalysisException):
        Output(str(tmp_path)).write("table", spark.range(1))


def test_repeated_export_overwrites_all_cluster_partitions(spark, tables, tmp_path):
    readings_df = read_table(spark, str(tables.folder), "traffic_readings")
    for _ in range(2):
        export_by_cluster(readings_df, ROAD_STATES, str(tmp_path))
    failing_df = readings_df.withColumn(
        "remark", F.expr("string(raise_error('stopped'))")
    )
    with pytest.raises(Exception, match="stopped"):
        export_by_cluster(failing_df, ROAD_STATES, str(tmp_path))
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == pq.read_table(tmp_path).num_rows
        == len(tables.roads)
    )
    assert (
        export_by_cluster(
            readings_df.where("report_id = -1"), ROAD_STATES, str(tmp_path)
        ).count()
        == 1
    )
    assert [partition_dir.name for partition_dir in tmp_path.glob("prediction=*")] == [
        "prediction=0"
    ]


def test_versioned_table_ignores_incomplete_versions_and_duplicate_commits(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.commit(0, spark.range(2))
    table.commit(0, spark.range(5))
    no_marker_writer = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{tmp_path}/version=1/attempt=died")
    assert (table.latest(), table.read_range().count()) == (0, 2)
    with pytest.raises(LookupError):
        table.read(1)
    table.commit(1, spark.range(1))
    assert table.read_range().count() == 3


def test_upsert_is_order_independent_and_idempotent(spark, tables, tmp_path):
    readings_df = read_table(spark, str(tables.folder), "traffic_readings")
    table = scored_reports(spark, str(tmp_path))
    for bucket in (2, 0, 1, 0):
        upsert_scored(
            readings_df.where(F.pmod(F.hash("*"), F.lit(3)) == bucket),
            ROAD_STATES,
            table,
        )
    assert_same_rows(table.read(), tables.sql(SCORED_TRAFFIC_UPSERT))


def test_merge_is_atomic_and_small_batches_do_not_rewrite_large_files(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, value bigint", key="id", precedence=["value"]
    )
    table.merge(spark.range(20_000).selectExpr("id", "IF(id = 12, NULL, 5L) AS value"))
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            spark.range(20).selectExpr(
                "id", "IF(id < 19, 9L, raise_error('stopped')) AS value"
            )
        )
    for batch in [
        [(11, 4), (12, 1)],
        [],
        [(1, 6)],
        [(1, 7), (-1, 0)],
        [(2, 8)],
        [(3, 9)],
    ]:
        table.merge(
            create_small_dataframe(spark, batch, "id bigint, value bigint").repartition(
                4
            )
        )

    expected_changes = {-1: 0, 1: 7, 2: 8, 3: 9, 12: 1}
    assert (
        dict(table.read().collect())
        == dict.fromkeys(range(20_000), 5) | expected_changes
    )
    assert dict(table.read(as_of=3).where("value <> 5").collect()) == {1: 6, 12: 1}
    files = sorted(tmp_path.glob("version=[1-9]/*/since=*/*.parquet"))
    assert [pq.read_metadata(file).num_rows for file in files] == [2, 1, 2, 1, 6]
    assert table.superseded() == [f"file:{file.parent}" for file in files[:-1]]


def test_micro_batch_writes_one_file_per_output_partition(spark, tables, tmp_path):
    messages_df = (
        read_table(spark, str(tables.folder), "topic_messages")
        .where("topic = 'test'")
        .repartition(8)
    )
    scorer = FeedScorer(message_feed(messages_df), LIVE_ROOM_STATES, str(tmp_path))
    scorer.score(messages_df, 0)
    assert (
        len(list(tmp_path.glob("records/**/*.parquet")))
        == tables.messages.groupby(["valid", "batch_start"]).ngroups
    )
    assert scorer.predictions(since=1).isEmpty()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "a").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ResultTooLargeError):
        collect_at_most(spark.range(4), 3, "rows")
