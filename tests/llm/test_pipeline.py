import random
from collections import Counter

import corpus_pipeline
from sensorflock.llm.tables import read_corpus_table, save
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_simhash import plain_simhash


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, documents
):
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, str(corpus_dir), "documents")
    )
    expected_dtypes = docs_df.dtypes
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = save(stage(spark, docs_df, str(corpus_dir)), name)
        stage_outputs.append(docs_df.collect())
    non_toxic, line_deduped, near_deduped = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs[:3]
    )
    mixed, pieces = stage_outputs[3:]

    labels = read_corpus_table(spark, str(corpus_dir), "labels").collect()
    assert sum(
        (row.doc_id not in non_toxic) == bool(row.toxic) for row in labels
    ) > 0.9 * len(labels)
    assert len(non_toxic) < len(documents) and all(
        text == documents[doc_id]["text"] for doc_id, text in non_toxic.items()
    )

    assert line_deduped == {
        doc_id: text
        for doc_id, text, _, removed in reference_dedup(non_toxic, 1, 10)
        if not removed or text.strip()
    }
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in stage_outputs[1]
    )

    assert near_deduped.items() < line_deduped.items()
    assert len(set(map(plain_simhash, near_deduped.values()))) == len(near_deduped)

    copies = Counter(row.doc_id for row in mixed)
    assert set(copies) < set(near_deduped) and set(copies.values()) == {1, 2, 3}
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == copies


def test_pipeline_handles_null_ids_duplicate_ids_and_long_text(spark, tmp_path):
    rng = random.Random(1)
    long_text = generate_text(rng, 60_000)
    short_text = generate_text(rng, 30)
    rows = [
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (None, short_text),
        (None, None),
        (3, ""),
        (4, None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    table(spark, rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(None, 1), (1, None)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert (
        len(pieces) == 3
        and token_counts[1] > 60_000 > token_counts[None] > token_counts[3] == 1
    )


def test_empty_corpus_produces_no_pieces(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, str(empty_corpus_dir)).collect() == []
