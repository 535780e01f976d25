import os
import random

import pytest

from sensorflock.llm.line_dedup import dedup_lines, drop_repeated_lines
from sensorflock.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    if left == right or max_edits == 0:
        return left == right
    prefix_len = len(os.path.commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in [(1, 1), (1, 0), (0, 1)]
    )


def reference_dedup(
    texts: dict[int, str | None], max_edits: int, min_chars: int
) -> list[tuple]:
    seen_lines, results = set(), []
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        output_lines = []
        for line in lines:
            fuzzy_matches = (
                is_within_edit_distance(line, seen, max_edits)
                for seen in seen_lines
                if min(len(seen), len(line)) >= min_chars
            )
            if not line.strip(" \t\x0b\x0c\r"):
                output_lines.append(line)
                continue
            if line not in seen_lines and not any(fuzzy_matches):
                output_lines.append(line)
            seen_lines.add(line)
        results.append(
            (
                doc_id,
                None if text is None else "\n".join(output_lines),
                len(lines),
                len(lines) - len(output_lines),
            )
        )
    return results


def apply_random_edit(rng: random.Random, line: str) -> str:
    pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
    return (
        line[:pos] + rng.choice(["", "a", "é", "🙂"]) + line[pos + rng.randint(0, 1) :]
    )


def test_matches_brute_force_on_corpus(run_on_corpus, documents):
    expected = reference_dedup(
        {doc_id: row["text"] for doc_id, row in documents.items()}, 1, 10
    )
    assert sorted(map(tuple, run_on_corpus(deduplicated_lines))) == expected


@pytest.mark.parametrize(("edits", "longest"), [(0, 30), (1, 900), (2, 14)])
def test_detects_near_duplicates_with_edits_at_any_position(spark, edits, longest):
    rng = random.Random(edits)
    lines = [
        "".join(rng.choices("ab é", k=int(longest ** rng.random()))) for _ in range(150)
    ]
    for _ in range(900):
        lines.append(apply_random_edit(rng, rng.choice(lines)))
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::100]) for doc_id in range(100)}
    result = dedup_lines(table(spark, texts.items()), max_edits=edits, min_near_chars=1)
    assert sorted(map(tuple, result.collect())) == reference_dedup(texts, edits, 1)


def test_handles_null_ids_duplicate_ids_and_very_long_lines(spark):
    long_line = generate_text(random.Random(3), 150_000)
    rows = [
        (1, f"{long_line}\nYes.\n\nshared footer line"),
        (1, f"{long_line}\nYes.\n\nshared footer line"),
        (2, f"{long_line[:400_000]}#{long_line[400_000:]}\nYet.\n\nYes."),
        (3, "shared footer line!\n"),
        (4, f"##{long_line}"),
        (5, None),
        (6, " \n"),
        (None, "shared footer line\nnameless"),
    ]
    result = drop_repeated_lines(with_conflicting_columns(table(spark, rows))).collect()
    expected = [
        rows[0],
        rows[1],
        (2, "Yet.\n"),
        rows[4],
        rows[5],
        rows[6],
        (None, "nameless"),
    ]
    assert sorted((row[:2] for row in result), key=str) == expected
    assert_conflicting_columns_preserved(result)
