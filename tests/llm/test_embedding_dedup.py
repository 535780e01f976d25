import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorflock.llm.binary_codes import learn_rotation
from sensorflock.llm.embedding_dedup import find_near_duplicate_vectors
from sensorflock.llm.queries import embedding_near_duplicates
from tests.llm.corpus import components, table, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def test_matches_brute_force_on_sample_table(run_on_corpus, corpus_dir):
    data = (
        pq.read_table(corpus_dir / "embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    ids = np.array(data["vec_id"])
    adjacency = build_adjacency_matrix(
        np.array(data["embedding"]), np.array(data["label"])
    )
    roots = components(ids, ids[np.argwhere(adjacency)])
    expected = [
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]
    assert sorted(map(tuple, run_on_corpus(embedding_near_duplicates))) == expected


@pytest.mark.parametrize("offset", [0, 1.5])
def test_recall_near_similarity_threshold(spark, offset):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((1500, 64)) + offset)
    orthogonal = rng.standard_normal(base.shape)
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.92, 0.94, (len(base), 1))
    vectors = np.vstack(
        [base, 5 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    labels = np.arange(len(vectors)) % 2
    df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )
    actual = np.array(
        [row.n_links for row in sorted(find_near_duplicate_vectors(df).collect())]
    )
    expected = build_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum() > 1000


def test_handles_large_duplicate_clusters_and_edge_case_vectors(spark):
    rng = np.random.default_rng(2)
    center = rng.standard_normal(16)
    duplicates = [
        (i, (center + 0.01 * rng.standard_normal(16)).tolist(), 1)
        for i in range(100, 1300)
    ]
    duplicates += [(i, center.tolist(), 1) for i in range(1300, 1800)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, center.tolist(), None),
        (21, center.tolist(), None),
        (22, center.tolist(), 2),
    ]
    singletons += [(23, [1.0, 2.0, 0.0], 1)]
    scaled = [
        (30, [1e200, 2e200], 1),
        (30, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(
            table(spark, duplicates + singletons + scaled, EMBEDDING_SCHEMA)
        )
    ).collect()
    expected = [(i, 1699, 100, i == 100) for i, _, _ in duplicates] + [
        (i, 0, i, True) for i, _, _ in singletons
    ]
    expected += [(30, 2, 30, True), (30, 2, 30, True), (None, 2, 30, False)]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_counts_dense_cluster_without_pairwise_comparison_and_links_border_points(
    spark,
):
    rng = np.random.default_rng(5)
    noise = np.concatenate([np.full(30_000, 0.02), np.linspace(0.15, 0.5, 40)])
    vectors = rng.standard_normal(32) + noise[:, None] * rng.standard_normal(
        (len(noise), 32)
    )
    df = table(
        spark,
        [(i, vector, 0) for i, vector in enumerate(vectors.tolist())],
        EMBEDDING_SCHEMA,
    )
    actual = (
        find_near_duplicate_vectors(df)
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    border_matches = l2_normalize(vectors) @ l2_normalize(vectors[30_000:]).T >= 0.93
    expected = np.concatenate(
        [29_999 + border_matches[:30_000].sum(axis=1), border_matches.sum(axis=0) - 1]
    )
    assert (actual <= expected).all() and actual[:30_000].min() >= 29_999
    assert actual[30_000:].sum() >= 0.97 * expected[30_000:].sum()


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    data = np.random.default_rng(3).standard_normal((2000, 8)) * np.geomspace(4, 0.5, 8)
    initial, learned = (
        learn_rotation(data, np.random.default_rng(4), iterations)
        for iterations in (0, 20)
    )
    assert np.allclose(learned @ learned.T, np.eye(8))
    assert np.abs(data @ learned).sum() > np.abs(data @ initial).sum()
    assert np.abs((data @ learned > 0).mean(axis=0) - 0.5).max() < 0.05
