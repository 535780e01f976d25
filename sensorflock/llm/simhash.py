"""Detect near-duplicate documents with SimHash, using single-bit wildcard variants of fingerprint segments.

When split into ``d // 2 + 1`` segments, two fingerprints within Hamming distance ``d`` have a segment that differs in
at most one bit. Masking that bit makes the segments equal, so an equi-join on all 64 masked variants finds every pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorflock.llm.columns import identity, unique_column_name
from sensorflock.llm.components import UnionFind, add_component_leaders
from sensorflock.llm.joins import (
    join_salted,
    iter_member_pairs,
    self_join_in_blocks,
    partition_aware_salt,
)
from sensorflock.llm.repeats import FrequentDuplicates, deduplicate_by_key
from sensorflock.llm.tables import save

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
_FINGERPRINT_BITS = 64
_HASHES_PER_CHUNK = 2**15


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    Words are split on ASCII whitespace and A to Z are lowercased. A bit is set if it is set in the XXH64 of more than
    half the shingles, including duplicates. A text with too few words is one shingle; a null or blank text returns 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. A component id is null only if all its ids
    are null. Duplicate rows each get a result, other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = _fingerprint_documents(documents, id_col, text_col, shingle_words)
    groups_df = save(
        _cluster_fingerprints(fingerprints_df, max_distance).select(
            "node", "rows", "leader.id"
        ),
        "simhash-groups",
    )
    return join_salted(
        fingerprints_df, groups_df, "node", partition_aware_salt("document")
    ).select(
        F.col("document.id").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by the text hash, then by a hash of the whole row.
    """
    groups_df = _cluster_fingerprints(
        _fingerprint_documents(documents, id_col, text_col, shingle_words), max_distance
    )
    key_col = unique_column_name(documents, "document")
    leaders_df = save(
        groups_df.where(F.col("first") == F.col("leader")).select(
            F.col("leader").alias(key_col)
        ),
        "survivors",
    )
    deskewed_df = FrequentDuplicates(documents, id_col, text_col).thinned()
    # Match the join key types exactly so that deduplication can reuse the join's shuffle.
    keyed_df = deskewed_df.withColumn(
        key_col, identity(id_col, text_col).cast(leaders_df.schema[key_col].dataType)
    )
    return deduplicate_by_key(
        keyed_df.join(leaders_df, key_col, "left_semi"), key_col, text_col
    ).drop(key_col)


def build_fingerprint_edges(
    nodes_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Build edges (``node``, ``other``) between distinct fingerprints.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    variants_df = save(_find_shared_variants(nodes_df, max_distance), "shared-variants")
    candidates_df = self_join_in_blocks(variants_df, F.col("node"))
    return candidates_df.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "node long, other long"
    )


def _fingerprint_documents(
    documents: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    fingerprint = simhash(F.col(text_col), shingle_words)
    return save(
        documents.select(
            identity(id_col, text_col).alias("document"), fingerprint.alias("node")
        ),
        "simhashes",
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Cluster fingerprints into connected components, deduplicating first so only distinct values are searched."""
    distinct_df = fingerprints_df.groupBy("node").agg(
        F.count("*").alias("rows"), F.min("document").alias("first")
    )
    nodes_df = save(distinct_df, "distinct-simhashes")
    return add_component_leaders(
        nodes_df, build_fingerprint_edges(nodes_df, max_distance)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _find_shared_variants(nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``node`` with the wildcard variants (``bucket``) it shares and their node counts (``rows``).

    All variants are shuffled once to count them, and those with at least two nodes are kept. Each matches only two
    segment values, so its nodes are recovered by joining on the few segments instead of the many variants.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BITS - 1}")
    segment_bits = np.array_split(
        np.int64(1) << np.arange(_FINGERPRINT_BITS), max_distance // 2 + 1
    )
    segment_masks = F.lit([int(np.bitwise_or.reduce(bits)) for bits in segment_bits])
    masks_df = nodes_df.select(
        "node", F.posexplode(segment_masks).alias("part", "mask")
    )
    segments_df = masks_df.select(
        "node", "part", F.col("node").bitwiseAND(F.col("mask")).alias("value")
    )

    wildcard = F.col("wildcard")
    masked_value = F.col("filled")
    variants_df = segments_df.withColumn(
        "wildcard",
        F.explode(F.lit([bits.tolist() for bits in segment_bits])[F.col("part")]),
    )
    counts_df = variants_df.groupBy(
        "part", wildcard, F.col("value").bitwiseOR(wildcard).alias("filled")
    ).count()
    values_df = counts_df.where("count > 1").withColumn(
        "value", F.explode(F.array(masked_value, masked_value.bitwiseXOR(wildcard)))
    )
    segment = F.struct("part", "value").alias("segment")
    bucket = F.struct(
        F.struct(wildcard, masked_value).alias("bucket"), F.col("count").alias("rows")
    )
    index_df = values_df.groupBy(segment).agg(
        F.collect_list(bucket).alias("buckets"), F.max("count").alias("rows")
    )
    matched_df = join_salted(
        segments_df.select("node", segment),
        save(index_df, "variant-index"),
        "segment",
        "node",
    )
    return matched_df.select("node", F.inline("buckets"))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check each candidate pair's Hamming distance and yield a spanning forest of the matching pairs."""
    for batch in batches:
        nodes = batch["members"].flatten().to_numpy()
        unsigned_nodes = nodes.view(np.uint64)
        forest = UnionFind(len(nodes))
        for left, right in iter_member_pairs(batch):
            is_match = (
                np.bitwise_count(unsigned_nodes[left] ^ unsigned_nodes[right])
                <= max_distance
            )
            forest.join(left[is_match], right[is_match])
        is_non_root = forest.roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[forest.roots[is_non_root]]}
        )
