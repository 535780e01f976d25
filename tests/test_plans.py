"""Test physical plan properties that affect query scalability."""

import re

import pytest

from sensorflock.operators.room_lines import parse_keyed_lines
from sensorflock.queries import evaluation, loading, plots, scaling, scoring
from sensorflock.sources.tables import read_table
from sensorflock.storage.quarantine import accepted

# HotSpot does not JIT-compile methods with more than this many bytes of bytecode.
JIT_LIMIT = 8000


@pytest.fixture
def plan(capsys, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.maxMetadataStringLength", "10000")

    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        scoring.kmeans_assign,
        scoring.bisecting_assign,
        scoring.gmm_probabilities,
        scoring.gmm_fill_missing,
        scaling.standardize_by_training,
        plots.pca_project,
        evaluation.mismatch_rows,
    ],
)
def test_scoring_uses_single_pruned_scan_without_shuffle_or_python_udfs(
    spark, tables, plan, query
):
    plan_text = plan(query(spark, str(tables.folder)))
    assert plan_text.count("FileScan") == 1
    assert not re.search("Exchange|Join|Python|remark", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.mismatch_rows,
        evaluation.distance_outliers,
        evaluation.cluster_names,
        loading.csv_type_inference,
    ],
)
def test_codegen_methods_stay_below_jit_limit(spark, tables, plan, query):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(query(spark, str(tables.folder)), "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_LIMIT


def test_dataset_filter_is_pushed_down(spark, tables, plan):
    assert "In(dataset, [test1,test2])" in plan(
        evaluation.pooled_mismatch_rate(spark, str(tables.folder))
    )


def test_filtering_parsed_lines_does_not_repeat_parsing(spark, tables, plan):
    valid_df = accepted(
        parse_keyed_lines(read_table(spark, str(tables.folder), "replay_lines"))
    )
    assert plan(valid_df).count("split(") == 1


def test_quantile_sketches_preserve_scan_parallelism(spark, tables, plan):
    assert "Coalesce" not in plan(
        evaluation.cluster_feature_quantiles(spark, str(tables.folder))
    )


def test_ranking_avoids_single_partition_and_cross_joins(spark, tables, plan):
    for query in (
        evaluation.segment_congestion_ranking,
        evaluation.distance_outliers,
        plots.traffic_plot_sample,
    ):
        assert not re.search(
            "SinglePartition|NestedLoop|Cartesian",
            plan(query(spark, str(tables.folder))),
        )
