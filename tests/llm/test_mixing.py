import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorflock.llm.mixing import (
    mix_sources,
    plan_mix,
    cyclic_weights,
    allocate_budget,
)
from sensorflock.llm.queries import source_mix
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    table,
    with_conflicting_columns,
)

WORD_COUNT_SCHEMA = "doc_id long, source string, words long"


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 30, "c": 900, "d": 60, "unweighted": 5}
    targets = allocate_budget(1000, {"a": 5, "b": 1, "c": 6, "d": 1}, sizes, 3)
    assert targets == {
        "a": 30,
        "b": 90,
        "c": pytest.approx(880 * 6 / 7),
        "d": pytest.approx(880 / 7),
        "unweighted": 0,
    }
    assert cyclic_weights([5, 2, 1])([None, "b", "é", "B", ""]) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_source_mix_is_within_tolerance_of_each_target(run_on_corpus, documents):
    rows = run_on_corpus(source_mix)
    sizes = {
        doc_id: len((row["text"] or "").encode().split())
        for doc_id, row in documents.items()
    }
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(sizes.items())
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[documents[row.doc_id]["source"]].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(sizes.values()))
    for source_rows in rows_by_source.values():
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken in range(0, 3 * row.size + 1, row.size or 1)
            for row in source_rows
        )


def test_samples_meet_targets_without_sorting_and_are_nested_across_budgets(spark):
    docs_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, "small").otherwise("hot").alias("source"),
        (F.col("id") % 17 + 1).alias("words"),
    )
    mix_df = plan_mix(
        docs_df, {"small": 3, "hot": 1}, size=F.col("words"), budgets=[0.1, 0.5, 1.0]
    )
    assert "Sort" not in get_physical_plan(
        mix_df
    ) and "hashpartitioning" not in get_physical_plan(mix_df)
    mix_pdf = (
        mix_df.toArrow().to_pandas().assign(taken=lambda pdf: pdf.words * pdf.copies)
    )
    totals = mix_pdf.groupby(["source", "budget"]).agg(
        taken=("taken", "sum"), target=("target", "max")
    )
    assert len(totals) == 6 and (totals.taken - totals.target).abs().max() <= 17 / 2
    copies = mix_pdf.pivot(index="doc_id", columns="budget", values="copies")
    assert (copies[0.1] <= copies[0.5]).all() and (copies[0.5] <= copies[1.0]).all()


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["a", None]), rng.choice([None, 0, 5, 9]))
        for doc_id in range(200)
    ]
    rows += [
        (None, "tiny", 2),
        (None, "tiny", 2),
        (300, "empty", 0),
        (301, "unweighted", 40),
        *rows[:20],
    ]
    weights = {"a": 1, None: 4, "tiny": 5, "empty": 9}
    input_dfs = [
        with_conflicting_columns(table(spark, rows, WORD_COUNT_SCHEMA, partitions))
        for partitions in (1, 7)
    ]
    single_partition_rows, multi_partition_rows = (
        mix_sources(df, weights, size=F.col("words")).collect() for df in input_dfs
    )
    assert Counter(single_partition_rows) == Counter(multi_partition_rows)
    assert Counter(row.source for row in single_partition_rows)["tiny"] == 6
    assert {row.source for row in single_partition_rows} == {"a", None, "tiny"}
    assert_conflicting_columns_preserved(single_partition_rows)
