"""Near-duplicate vectors: retrieve candidates from hash tables of learned binary codes, then rerank by cosine."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.llm.binary_codes import Codebook, learn_codebook
from sensorflock.llm.columns import digest
from sensorflock.llm.components import UnionFind, add_component_leaders
from sensorflock.llm.crowds import NO_DENSE_CLUSTER, DenseClusters
from sensorflock.llm.joins import (
    join_salted,
    iter_member_pairs,
    self_join_in_blocks,
    filter_to_duplicate_keys,
    partition_aware_salt,
)
from sensorflock.llm.tables import create_literal_dataframe, save

MIN_COSINE = 0.93

_EDGE_SCHEMA = "node long, other long, links long"
# Hash tables have 8 to 16 times as many buckets as a label has vectors, so unrelated vectors rarely collide.
_EXTRA_BITS = 3
_CHUNK_ELEMENTS = 2**20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    min_cosine: float = MIN_COSINE,
    recall: float = 0.99,
    sample_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors, returning the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if they have the same label and their cosine similarity, in double precision, is at least
    ``min_cosine``. ``n_links`` counts direct links, ``component_id`` is the minimum id in the connected component, and
    ``kept`` is true for the row with that id. There are no false positives. Pairs exactly at the threshold are found
    with probability ``recall``, more similar pairs more often, and exact duplicates always. Codes are learned from at
    most ``sample_rows`` distinct vectors, but every vector is indexed.

    A vector has no links if it is null, empty or all zeros, contains a null or non-finite value, or has a null label.
    Vectors of different lengths are never linked. If ``label_col`` is None, all rows are compared. Duplicate rows are
    linked to each other and get the same result. ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and an empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be between -1 and 1")
    vector, label = F.col("vector"), F.col("label")
    df = embeddings.select(
        F.col(id_col).alias("id"),
        F.col(vector_col).alias("vector"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"),
    )
    is_valid = F.coalesce(label.isNotNull() & _is_finite_nonzero(vector), F.lit(False))
    valid_df = df.where(is_valid).withColumn("copy", digest(label, vector))
    distinct_vectors = valid_df.groupBy("copy").agg(
        F.count("*").alias("rows"),
        F.min("id").alias("first"),
        F.first(digest(label, F.size(vector))).alias("scope"),
        F.first(vector).alias("vector"),
    )
    nodes = save(
        distinct_vectors.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )

    index = _fit_index(nodes, min_cosine, recall, sample_rows, seed)
    edges = (
        _build_edges(nodes, *index, min_cosine)
        if index
        else create_literal_dataframe(df.sparkSession, [], _EDGE_SCHEMA)
    )
    links = save(edges, "vector-links")
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = add_component_leaders(
        nodes.select("node", "first", "copy", "rows"), links
    ).join(degrees, "node", "left")

    n_links = F.col("rows") - 1 + F.coalesce("links", F.lit(0))
    joined = join_salted(
        valid_df.select("id", "copy"),
        save(groups, "vector-groups"),
        "copy",
        partition_aware_salt("id"),
    )
    combined = joined.select("id", n_links, "leader").union(
        df.where(~is_valid).select("id", F.lit(0), "id")
    )
    result = combined.toDF(id_col, "n_links", "component_id")
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )


def _fit_index(
    nodes: DataFrame, min_cosine: float, recall: float, sample_rows: int, seed: int
) -> tuple[Codebook, DenseClusters] | None:
    scope_stats = nodes.groupBy("scope").agg(
        F.count("*").alias("nodes"), F.max(F.size("vector")).alias("length")
    )
    n_nodes, max_scope_size, max_length = scope_stats.agg(
        F.sum("nodes"), F.max("nodes"), F.max("length")
    ).first()
    if not n_nodes:
        return None
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "copy"), 1)
    sampled = (
        nodes.where(row_hash < 2.0**63 * (2 * sample_rows + 100) / n_nodes)
        .orderBy(row_hash)
        .limit(sample_rows)
    )
    unit_vectors = _to_unit_vectors(
        sampled.select("vector").toArrow()["vector"].combine_chunks(), max_length
    )
    width = max_scope_size.bit_length() + _EXTRA_BITS
    codebook = learn_codebook(
        unit_vectors, width=width, min_cosine=min_cosine, recall=recall, seed=seed
    )
    return codebook, DenseClusters.find(unit_vectors, min_cosine)


def _build_edges(
    nodes: DataFrame, codebook: Codebook, clusters: DenseClusters, min_cosine: float
) -> DataFrame:
    @F.arrow_udf("code array<long>, crowd long")
    def encode(vectors: pa.Array) -> pa.Array:
        unit_vectors = _to_unit_vectors(vectors, len(codebook.mean))
        offsets = np.arange(len(unit_vectors) + 1) * codebook.tables
        codes = pa.ListArray.from_arrays(
            offsets, codebook.substrings(unit_vectors).ravel()
        )
        return pa.StructArray.from_arrays(
            [codes, clusters.of(unit_vectors)], ["code", "crowd"]
        )

    with_codes = nodes.withColumn("encoded", encode("vector")).select(
        "node", "rows", "scope", "vector", "encoded.*"
    )
    encoded = save(with_codes, "vector-codes")
    rerank = partial(
        _rerank_candidates,
        radius=codebook.radius,
        length=len(codebook.mean),
        min_cosine=min_cosine,
    )
    return (
        _find_candidates(encoded)
        .mapInArrow(rerank, _EDGE_SCHEMA)
        .unionByName(_build_dense_cluster_edges(encoded))
    )


def _find_candidates(encoded: DataFrame) -> DataFrame:
    """Build blocks of candidates. Buckets hold node ids only; vectors are joined just for non-singleton buckets."""
    entries = encoded.select(
        "node", "crowd", "scope", F.posexplode("code").alias("table", "substring")
    ).select(
        "node",
        "crowd",
        F.struct("table", F.xxhash64("scope", "substring").alias("key")).alias(
            "bucket"
        ),
    )
    collisions = save(
        filter_to_duplicate_keys(entries, "bucket", "node"), "shared-buckets"
    )
    cluster_counts = (
        collisions.where(F.col("crowd") != NO_DENSE_CLUSTER)
        .groupBy("bucket", "rows", "crowd")
        .count()
    )
    cores = save(
        cluster_counts.groupBy("bucket", "rows").agg(
            F.max(F.struct("count", "crowd")).alias("core")
        ),
        "cores",
    )
    joined = join_salted(
        collisions.withColumnRenamed("rows", "size"), cores, "bucket", "node", "left"
    )
    with_cores = joined.withColumn("rows", F.col("size"))
    members = encoded.select("node", F.struct("*").alias("member"))
    core = F.col("crowd").eqNullSafe(F.col("core.crowd")), F.coalesce(
        "core.count", F.lit(0)
    )
    return self_join_in_blocks(
        with_cores.join(members, "node"), F.col("member"), core=core
    )


def _build_dense_cluster_edges(encoded: DataFrame) -> DataFrame:
    clustered = encoded.where(F.col("crowd") != NO_DENSE_CLUSTER)
    members = clustered.select(
        "node", F.col("rows").alias("copies"), F.struct("scope", "crowd").alias("crowd")
    )
    cluster_stats = members.groupBy("crowd").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("other")
    )
    joined = join_salted(members, save(cluster_stats, "crowds"), "crowd", "node")
    return joined.select(
        "node", "other", (F.col("rows") - F.col("copies")).alias("links")
    )


def _rerank_candidates(
    batches: Iterator[pa.RecordBatch], radius: int, length: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs and yield each linked member's ``links`` count and root (``other``) within its batch."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes, row_counts, cluster_ids = (
            members.field(name).to_numpy() for name in ("node", "rows", "crowd")
        )
        codes = members.field("code").flatten().to_numpy().reshape(len(nodes), -1)
        scopes = np.column_stack(
            [field.to_numpy() for field in members.field("scope").flatten()]
        )
        table_ids = np.repeat(
            batch["bucket"].field("table").to_numpy(),
            batch["members"].value_lengths().to_numpy(),
        )
        vectors = _to_scaled_matrix(members.field("vector"), length)
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        union_find = UnionFind(len(nodes))
        degrees = np.zeros(len(nodes), np.int64)
        for left, right in iter_member_pairs(
            batch, _CHUNK_ELEMENTS // max(length, codes.shape[1]) + 1
        ):
            needs_comparison = (cluster_ids[left] != cluster_ids[right]) | (
                cluster_ids[left] == NO_DENSE_CLUSTER
            )
            left = left[needs_comparison]
            right = right[needs_comparison]
            diff_bits = codes[left] ^ codes[right]
            # A pair can collide in multiple hash tables. Count it only in the first one.
            is_first_collision = (diff_bits == 0).argmax(axis=1) == table_ids[left]
            left = left[is_first_collision]
            right = right[is_first_collision]
            diff_bits = diff_bits[is_first_collision]
            is_near = (np.bitwise_count(diff_bits).sum(axis=1) <= radius) & (
                scopes[left] == scopes[right]
            ).all(axis=1)
            left, right = left[is_near], right[is_near]
            cosines = np.einsum("ij,ij->i", vectors[left], vectors[right]) / np.sqrt(
                sq_norms[left] * sq_norms[right]
            )
            left = left[cosines >= min_cosine]
            right = right[cosines >= min_cosine]
            np.add.at(degrees, left, row_counts[right])
            np.add.at(degrees, right, row_counts[left])
            union_find.join(left, right)
        linked = degrees > 0
        yield pa.record_batch(
            {
                "node": nodes[linked],
                "other": nodes[union_find.roots[linked]],
                "links": degrees[linked],
            }
        )


def _to_scaled_matrix(vectors: pa.Array, length: int) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling rows exactly by powers of two so that squaring cannot overflow."""
    matrix = np.zeros((len(vectors), length))
    matrix[np.arange(length) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _to_unit_vectors(vectors: pa.Array, length: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, length)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
