"""Tests for toxicity classification. The insults and their misspellings are synthetic test data."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorflock.llm import recipe, subword_model
from sensorflock.llm.queries import toxicity_scores
from sensorflock.llm.subword_model import subword_buckets, train
from sensorflock.llm.toxicity import drop_toxic_documents, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_examples(seed: int, insults: list[str], count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join([generate_text(rng, 60), *rng.choices(insults or [""], k=3)])
        for _ in range(count)
    ]


CLEAN = generate_examples(1, [], 150)
RUDE = generate_examples(2, ["blockhead", "nincompoop", "scoundrel"], 50)


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark):
    data_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"
    scores = toxicity_scores(spark, str(data_dir)).toArrow().to_pandas()
    held_out = scores[scores.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.02


def test_every_document_is_scored(run_on_corpus, documents):
    rows = run_on_corpus(toxicity_scores)
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in sorted(documents)
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs_df = table(spark, enumerate(CLEAN + RUDE))
    labels_df = table(
        spark,
        [(doc_id, int(doc_id >= len(CLEAN))) for doc_id in range(200)],
        LABEL_SCHEMA,
    )
    labels_df.where(recipe.held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    assert len(recipe.train_toxicity_model(docs_df, str(tmp_path)).embeddings) == 0


def test_model_generalizes_to_unseen_misspellings():
    model = train(CLEAN + RUDE, [0] * len(CLEAN) + [1] * len(RUDE))
    assert (
        min(
            map(
                model.probability,
                generate_examples(3, ["BLOCKHEADD", "nincompo0p", "sc0undrel"], 40),
            )
        )
        > 0.5
    )
    assert max(map(model.probability, generate_examples(4, [], 40))) < 0.5


def test_chunking_preserves_all_subwords(monkeypatch):
    text = "Ab, wordy" * 30
    expected = np.sort(np.concatenate(list(subword_buckets(text))))
    monkeypatch.setattr(subword_model, "_CHARS_AT_ONCE", 7)
    assert np.array_equal(
        np.sort(np.concatenate(list(subword_buckets(text)))), expected
    )
    assert len(next(subword_buckets("ab"))) == len(["<ab", "ab>", "<ab>"])


def test_training_and_scoring_handle_edge_case_rows(spark):
    text_with_toxic_suffix = " ".join(
        [generate_text(random.Random(5), 100_000), *["scoundrel"] * 6000]
    )
    rows = [
        *enumerate(CLEAN + RUDE),
        (0, CLEAN[0]),
        (None, text_with_toxic_suffix),
        *[(500, text) for text in EDGE_CASE_TEXTS],
    ]
    labels = [(doc_id, int(doc_id >= len(CLEAN))) for doc_id in range(200)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (999, 1), (500, 0)]
    docs_df = with_conflicting_columns(table(spark, rows))
    non_toxic_rows = drop_toxic_documents(
        docs_df,
        fit_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA), rows_per_class=100),
    ).collect()
    assert sorted((row.text for row in non_toxic_rows), key=str) == sorted(
        [*CLEAN, CLEAN[0], *EDGE_CASE_TEXTS], key=str
    )
    assert_conflicting_columns_preserved(non_toxic_rows)


@pytest.mark.parametrize(
    ("marks", "toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, marks, toxic):
    docs_df = table(spark, enumerate(["a text", None]))
    model = fit_toxicity(docs_df, table(spark, marks, LABEL_SCHEMA))
    scores = {row.score for row in score_toxicity(docs_df, model).collect()}
    assert [score >= 0.5 for score in scores] == [toxic]
