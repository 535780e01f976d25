import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from sensorflock.llm.queries import simhash_groups
from sensorflock.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    components,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_groups_match_brute_force_pairwise_comparison(run_on_corpus, documents):
    fingerprints = {
        doc_id: plain_simhash(row["text"]) for doc_id, row in documents.items()
    }
    component_ids = components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(map(tuple, run_on_corpus(simhash_groups))) == expected


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_connects_fingerprints_within_hamming_distance_at_any_bit_positions(
    spark, distance
):
    rng = random.Random(distance)
    unsigned_fingerprints = set()
    for group_id, size in enumerate([900, *[3] * 200]):
        base = rng.getrandbits(64)
        bits = range(32, 64) if group_id == 0 else range(64)
        unsigned_fingerprints |= {
            base,
            *(
                base ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
                for _ in range(size)
            ),
        }
    nodes = [value - 2**64 * (value >> 63) for value in unsigned_fingerprints]
    reference_edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges = build_fingerprint_edges(
        table(spark, zip(nodes), "node long"), distance
    ).collect()
    assert components(nodes, edges) == components(nodes, reference_edges)


def test_handles_null_ids_duplicate_ids_and_long_text(spark, setting):
    rng = random.Random(2)
    long_text = generate_text(rng, 70_000)
    short_text = generate_text(rng, 50)
    rows = [
        (5, long_text),
        (5, long_text),
        (None, long_text),
        (9, long_text + " more"),
        (5, short_text),
        (None, "alone"),
        (7, None),
        (8, " "),
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    groups = find_near_duplicate_groups(docs_df).collect()
    expected = [(5, 5), (5, 5), (None, 5), (9, 5), (5, 5), (None, None), (7, 7), (8, 7)]
    assert sorted(
        ((row.doc_id, row.component_id) for row in groups), key=str
    ) == sorted(expected, key=str)
    assert plain_simhash(long_text) in {row.fingerprint % 2**64 for row in groups}

    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = drop_near_duplicates(docs_df)
    assert get_physical_plan(deduped_df).count("hashpartitioning") == 2
    deduped_rows = deduped_df.collect()
    assert len(deduped_rows) == 4 and {row[:2] for row in deduped_rows} == {
        (5, long_text),
        (5, short_text),
        (None, "alone"),
        (7, None),
    }
    assert_conflicting_columns_preserved(deduped_rows)
