import numpy as np

from sensorflock.queries import vectors
from tests import brute_force as brute


def in_order(result, expected_ids):
    result = result.sort_values("vec_id")
    assert result.vec_id.tolist() == expected_ids.tolist()
    return result


def test_kmeans_explained_variance_is_close_to_reference(run, tables):
    ids, points = tables.vectors
    clusters = in_order(run(vectors.wide_vector_kmeans), ids).prediction
    means = brute.compute_cluster_means(points, clusters)
    assert len(means) == 10
    assert (brute.assign_clusters(points, means) == clusters).mean() > 0.98
    total_sum_of_squares = brute.cost(points, [points.mean(axis=0)])
    assert total_sum_of_squares - brute.cost(points, means) > 0.9 * (
        total_sum_of_squares - brute.cost(points, brute.find_best_centers(points, 10))
    )


def test_bisecting_splits_largest_nodes_at_final_level(run, tables):
    ids, points = tables.vectors
    paths = in_order(run(vectors.wide_vector_bisecting), ids).leaf_path
    assert sorted(map(len, paths.unique())) == [2, 2, 3, 3, 3, 3]
    node_sizes = paths.str[:2].value_counts()
    split_nodes = paths[paths.str.len() == 3].str[:2].unique()
    assert node_sizes[split_nodes].min() >= node_sizes.drop(split_nodes).max()
    for node in ["", "0", "1", *split_nodes]:
        in_node = paths.str.startswith(node).to_numpy()
        child_labels = paths[in_node].str[len(node)].astype(int)
        assert (
            brute.assign_clusters(
                points[in_node],
                brute.compute_cluster_means(points[in_node], child_labels),
            )
            == child_labels
        ).mean() > 0.98


def test_vectors_are_projected_without_centering(run, tables):
    ids, points = tables.vectors
    axes, _ = brute.compute_principal_axes(points)
    np.testing.assert_allclose(
        in_order(run(vectors.wide_vector_pca), ids)[["x", "y"]],
        points @ axes.T,
        atol=1e-9,
    )
