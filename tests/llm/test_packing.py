import random
import zlib
from collections import defaultdict
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorflock.llm import tokenizing
from sensorflock.llm.packing import assemble_sequences, pack
from sensorflock.llm.queries import packed_pieces
from sensorflock.llm.recipe import VOCABULARY_FILE
from sensorflock.llm.tokenizing import Encoder, WordEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)


def reference_tokenize(
    texts: list[str | None], vocabulary: str = VOCABULARY_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_packing_covers_each_token_once_and_fills_sequences(run_on_corpus, documents):
    tokens = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            documents, reference_tokenize([row["text"] for row in documents.values()])
        )
    }
    position, packed_counts = 0, defaultdict(int)
    for piece in sorted(
        run_on_corpus(packed_pieces),
        key=lambda piece: (piece.sequence_id, piece.offset),
    ):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and 0 < piece.length <= 2048 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens.items()}


def test_word_encoder_matches_full_text_encoding_under_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(1)
    whitespace = " \t\n\x1c\x85\xa0 "
    normalization_chars = "́̈̈́가שּׁ"
    fragments = [
        *"aeEİΣß1.'-日🙂",
        *whitespace,
        *normalization_chars,
        "'s",
        "'LL",
        " Ab",
        "z, ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ] + [generate_text(rng, 5000), "x" * 20_000]
    encoder = WordEncoder(get_tokenizer_path(VOCABULARY_FILE))
    encoded = [
        ids
        for batch in batched(texts, 50)
        for ids in encoder.encode(pa.array(batch).cast(pa.binary()))
    ]
    assert [
        np.frombuffer(ids.as_py(), "<u4").tolist() for ids in encoded
    ] == reference_tokenize(texts)
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(get_tokenizer_path("byte_bpe_50k.json"))


def test_sequences_round_trip_edge_case_and_duplicate_rows(spark):
    long_text = generate_text(random.Random(2), 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "other text"),
    ]
    encoder = Encoder(get_tokenizer_path("byte_bpe_50k.json"))
    pieces_df = pack(
        with_conflicting_columns(table(spark, rows)),
        encoder,
        end_id=70_000,
        sequence_length=50,
    )
    restored = []
    for sequence in sorted(assemble_sequences(pieces_df, sequence_length=50).collect()):
        for piece in sequence.boundaries:
            if piece.start == 0:
                restored.append((piece.doc_id, []))
            restored[-1][1].extend(
                np.frombuffer(sequence.ids, "<u4")[piece.offset :][
                    : piece.length
                ].tolist()
            )
    expected_ids = reference_tokenize([text for _, text in rows], "byte_bpe_50k.json")
    assert sorted(restored, key=str) == sorted(
        ((row[0], [*ids, 70_000]) for row, ids in zip(rows, expected_ids)), key=str
    )


@pytest.mark.parametrize(
    ("count", "expected"), [(3, [1, 1, 1, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, count, expected):
    encoder = Encoder(get_tokenizer_path(VOCABULARY_FILE))
    pieces_df = pack(
        table(spark, enumerate([""] * count)), encoder, end_id=1, sequence_length=6
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=9, sequence_length=6).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
