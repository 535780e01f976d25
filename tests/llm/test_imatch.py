import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorflock.llm.imatch import IDF_BAND, add_fingerprints, fit_lexicon, likeness
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

RNG = random.Random(1)
TEXTS = [f"the {generate_text(RNG, 300)}" for _ in range(150)]


def terms(text: str | None) -> set[str]:
    return set(re.findall(r"\w+", (text or "").lower()))


def test_first_signature_hashes_idf_band_terms_with_broadcast_or_joined_lexicon(spark):
    rows = [
        *enumerate(
            TEXTS + EDGE_CASE_TEXTS + [generate_text(random.Random(2), 200_000)]
        ),
        (None, TEXTS[0]),
        (1, TEXTS[1]),
    ]
    doc_freqs = Counter(term for _, text in rows for term in terms(text))
    lexicon = {
        term
        for term, n in doc_freqs.items()
        if n >= 2 and IDF_BAND[0] <= math.log(len(rows) / n) <= IDF_BAND[1]
    }
    documents = with_conflicting_columns(table(spark, rows))
    broadcast_rows, joined_rows = (
        add_fingerprints(
            documents, fit_lexicon(documents, broadcast_terms=limit)
        ).collect()
        for limit in (10**6, 0)
    )
    assert len(broadcast_rows) == len(rows) and sorted(
        broadcast_rows, key=str
    ) == sorted(joined_rows, key=str)
    for row in broadcast_rows:
        signature_terms = (
            terms(row.text) & lexicon
            if len(terms(row.text) & lexicon) >= 5
            else terms(row.text)
        )
        hashes = np.array(
            [xxh64_intdigest(term.encode(), 42) for term in signature_terms], np.uint64
        ).view(np.int64)
        assert row.fingerprint[0] % 2**64 == xxh64_intdigest(np.sort(hashes).tobytes())
    assert_conflicting_columns_preserved(joined_rows)


def test_similarity_decreases_as_more_text_changes(spark):
    tokenized = [text.split() for text in TEXTS]
    variants = {
        "outside the band": [
            " ".join(["typo123", *reversed(words[1:])]).upper() for words in tokenized
        ],
        "a few words": [
            " ".join(words[:-6] + next_words[-6:])
            for words, next_words in zip(tokenized, tokenized[1:])
        ],
        "half": [
            " ".join(words[:150] + next_words[150:])
            for words, next_words in zip(tokenized, tokenized[1:])
        ],
        "all": TEXTS[1:],
    }
    rows = [
        (change, *pair)
        for change, texts in variants.items()
        for pair in zip(TEXTS, texts)
    ]
    lexicon = fit_lexicon(table(spark, enumerate(TEXTS)))
    fingerprinted_df = add_fingerprints(
        table(spark, rows, "change string, text string, changed string"), lexicon
    )
    pairs_df = add_fingerprints(
        fingerprinted_df, lexicon, text_col="changed", output_col="other"
    )
    mean_similarity = dict(
        pairs_df.groupBy("change")
        .agg(F.avg(likeness("fingerprint", "other")))
        .collect()
    )
    assert mean_similarity["outside the band"] == pytest.approx(1)
    assert (
        mean_similarity["a few words"]
        > 0.5
        > mean_similarity["half"]
        > 0.04
        > 0.01
        > mean_similarity["all"]
    )


def test_lexicon_fitted_on_empty_table_still_produces_fingerprints(spark):
    empty_df = table(spark, [])
    lexicon = fit_lexicon(empty_df)
    assert add_fingerprints(empty_df, lexicon).collect() == []
    fingerprinted_df = add_fingerprints(
        table(spark, enumerate([None, "", "...", "word"])), lexicon
    )
    rows = sorted(
        fingerprinted_df.withColumn(
            "likeness", likeness("fingerprint", "fingerprint")
        ).collect()
    )
    assert (
        rows[0].fingerprint
        == rows[1].fingerprint
        == rows[2].fingerprint
        != rows[3].fingerprint
    )
    assert {row.likeness for row in rows} == {1.0}
