from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorflock.llm.imatch import add_fingerprints, fit_lexicon
from sensorflock.llm.line_dedup import dedup_lines
from sensorflock.llm.repeats import FrequentDuplicates
from sensorflock.llm.secret_scan import find_secrets
from sensorflock.llm.sharding import assign_shards
from sensorflock.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from sensorflock.llm.warc import write_warc

ROWS, REPEATS, TASKS = 6000, 4000, 12
# Synthetic secrets for testing.
REPEATED_TEXT = "token = made-up-value\ntoken = made-up-values"


@pytest.fixture
def crowded(spark, setting):
    """Return a skewed DataFrame in which two thirds of the rows are the same document with a null ID.

    Partition coalescing and automatic broadcast joins are disabled so Spark cannot merge tasks or skip a shuffle.
    """
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    is_unique = F.col("id") % 3 == 0
    text = F.when(is_unique, F.upper(F.md5(F.col("id").cast("string")))).otherwise(
        REPEATED_TEXT
    )
    return spark.range(ROWS, numPartitions=TASKS).select(
        F.when(is_unique, F.col("id")).alias("doc_id"), text.alias("text")
    )


def collect_balanced_rows(df) -> list:
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == ROWS
    assert (
        max(Counter(row.task for row in rows if row.doc_id is None).values())
        < REPEATS / 2
    )
    return rows


def test_line_dedup_avoids_skew_from_duplicates(crowded):
    counts = Counter(
        (row.text, row.n_removed)
        for row in collect_balanced_rows(dedup_lines(crowded))
        if row.n_removed
    )
    assert counts == {("token = made-up-value", 1): REPEATS}


def test_secret_scan_avoids_skew_from_duplicates(crowded):
    assert Counter(
        len(row.spans) for row in collect_balanced_rows(find_secrets(crowded))
    ) == {2: REPEATS, 0: ROWS - REPEATS}


def test_lexicon_join_avoids_skew_from_duplicates(crowded):
    lexicon = fit_lexicon(crowded, idf_band=(0, 1), broadcast_terms=0)
    fingerprint_counts = Counter(
        tuple(row.fingerprint)
        for row in collect_balanced_rows(add_fingerprints(crowded, lexicon))
    )
    assert Counter(fingerprint_counts.values()) == {REPEATS: 1, 1: ROWS - REPEATS}


def test_simhash_avoids_skew_and_removes_duplicates(crowded):
    assert all(
        row.component_id == row.doc_id
        for row in collect_balanced_rows(find_near_duplicate_groups(crowded))
    )
    assert Counter(drop_near_duplicates(crowded).collect()) == Counter(
        set(crowded.collect())
    )


def test_write_warc_distributes_duplicate_pages_across_archives(crowded, tmp_path):
    pages_df = crowded.toDF("page_id", "html").withColumn("url", F.lit("about:blank"))
    record_counts = [
        file.records for file in write_warc(pages_df, f"{tmp_path}/archives").collect()
    ]
    assert sum(record_counts) == ROWS and max(record_counts) < ROWS / 2


def test_duplicate_row_slots_are_contiguous_and_independent_of_partitioning(crowded):
    def shard_by_text(df):
        return assign_shards(
            df,
            3,
            group=F.xxhash64("text"),
            size=F.when(F.col("doc_id").isNotNull(), 100),
        )

    rows = collect_balanced_rows(shard_by_text(crowded))
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )
    assert {row[:-1] for row in rows} == set(
        map(tuple, shard_by_text(crowded.repartition(5)).collect())
    )


def test_frequent_duplicates_are_partially_deduplicated_before_shuffle(crowded, capsys):
    deduped_df = FrequentDuplicates(crowded, "doc_id", "text").thinned()
    assert (
        deduped_df.columns == crowded.columns
        and deduped_df.count() == ROWS - REPEATS + 1
    )
    deduped_df.explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_text_column_is_not_read_when_no_id_is_frequent(spark):
    unreadable_df = spark.range(ROWS).select(
        "id", F.raise_error("a text was read").cast("string").alias("text")
    )
    assert FrequentDuplicates(unreadable_df, "id", "text").thinned().columns == [
        "id",
        "text",
    ]
