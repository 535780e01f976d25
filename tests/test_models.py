import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.mllib.clustering import StreamingKMeansModel

from sensorflock.frames import create_small_dataframe
from sensorflock.models import (
    Centers,
    ClusterTree,
    ForgetfulCenters,
    Mixture,
    PrincipalPlane,
    Scaler,
)
from sensorflock.models.mixture import MLLIB_DENSITY_FLOOR
from sensorflock.models.store import ModelBundle
from sensorflock.operators.blocks import PointBlock
from tests import brute_force as brute
from tests.tables import assert_same_rows

FEATURES = ["a", "odd `name`.b"]
TREE = ClusterTree(
    {1: (5, 0), 2: (0, 0), 3: (10, 0), 4: (-4, 0), 5: (1, 0), 6: (6, 0), 7: (14, 0)}
)
MIXTURE = Mixture(
    [0.7, 0.3], [(0, 0), (4, 1)], [[(2, 0.5), (0.5, 1)], [(1, -0.3), (-0.3, 3)]]
)


def scored(spark, model, points, **options):
    df = create_small_dataframe(spark, points, "a double, b double").toDF(*FEATURES)
    return model.transform(df, FEATURES, **options).toArrow().to_pydict()


def test_centers_break_ties_by_lowest_index_and_propagate_nulls(spark):
    model = Centers([(2, 0), (0, 0), (0, 0)])
    result = scored(spark, model, [(1, 3), (-1, 0), (None, 0)])
    assert result["prediction"] == [0, 1, None]
    assert result["squared_distance"] == [10, 1, None]
    assert model.assign(np.array([(1, 3), (-1, 0)])).tolist() == [0, 1]


def test_tree_predicts_by_traversal_instead_of_nearest_leaf(spark):
    points = [(4.9, 0), (5, 0), (5.1, 0), (10, 0)]
    result = scored(spark, TREE, [*points, (1, None)])
    assert (
        result["prediction"]
        == [*TREE.assign(np.array(points)), None]
        == [1, 1, 2, 2, None]
    )
    assert Centers(TREE.centers).assign(np.array(points)).tolist() == [2, 2, 2, 2]


def test_tree_ordering_swaps_entire_subtrees():
    ordered_tree = ClusterTree(
        {1: (5, 0), 2: (10, 0), 3: (0, 0), 4: (14, 0), 5: (6, 0)}
    ).ordered()
    assert {node: center[0] for node, center in ordered_tree.nodes.items()} == {
        1: 5,
        2: 0,
        3: 10,
        6: 6,
        7: 14,
    }


def test_posteriors_are_exact_for_outliers_unless_density_is_floored(spark):
    points = [(0.5, 0.2), (2.2, 0.8), (900.0, -700.0)]
    parameters = MIXTURE.weights, MIXTURE.centers, MIXTURE.covariances
    exact = scored(spark, MIXTURE, points)
    assert_allclose(
        exact["probability_1"], brute.compute_posteriors(points, *parameters)[:, 1]
    )
    assert_allclose(exact["log_density"], brute.log_density(points, *parameters))
    floored = scored(spark, MIXTURE, points, floor=MLLIB_DENSITY_FLOOR)
    assert (floored["probability_1"][2], floored["prediction"][2]) == (0.5, 0)


def test_empty_mixture_component_keeps_its_distribution():
    initial_model = Mixture.around([(0, 0), (1e4, 1e4)])
    block = PointBlock.of(np.array([(1.0, 0.0), (-1.0, 2.0)]))
    updated = initial_model.updated(
        block.mixture_totals([initial_model])[0].moments, ridge=0.01
    )
    assert updated.weights.tolist() == [1, 0]
    assert updated.centers.tolist() == [[0, 1], [1e4, 1e4]]
    assert np.isfinite(block.mixture_totals([updated])[0].log_likelihood)


def test_constant_feature_scales_to_positive_zero(spark):
    result = scored(spark, Scaler([2, 5], [1, 0]), [(1, 4), (3, None)])
    assert result["z_a"] == [-1, 1]
    assert list(map(str, result[f"z_{FEATURES[1]}"])) == ["0.0", "None"]


def test_pca_sign_follows_first_feature_when_loadings_tie():
    plane = PrincipalPlane.of(np.array([[1, -0.6], [-0.6, 1]]))
    assert_allclose(plane.axes * np.sqrt(2), [(1, -1), (1, 1)])
    assert_allclose(plane.variances, [1.6, 0.4])


@pytest.mark.parametrize(
    ("weights", "batch", "decay"),
    [
        ([1.0, 1.0], [(1, 1), (3, 1), (9, 11)], 0.3),
        ([1.0, 1.0], [(1, 1), (3, 1), (9, 11)], 0.0),
        ([1.0, 1.0], [], 0.3),
        ([1.0, 1e-9], [(1, 1), (3, 1)], 0.3),
    ],
    ids=["usual", "forgets everything", "empty batch", "dying cluster"],
)
def test_streaming_kmeans_update_matches_mllib(spark, weights, batch, decay):
    centers = [[0.0, 0.0], [10.0, 10.0]]
    points = np.array(batch, dtype=float).reshape(-1, 2)
    model = ForgetfulCenters(centers, decay, weights)
    actual = model.learned(PointBlock.of(points).cluster_totals([model])[0]).revived()
    expected = StreamingKMeansModel(centers, weights)
    expected.update(spark.sparkContext.parallelize(points, 1), decay, "batches")
    assert_allclose(actual.centers, expected.centers, rtol=2e-15)
    assert_allclose(actual.weights, expected.clusterWeights)


@pytest.mark.parametrize(
    "build",
    [
        lambda: ForgetfulCenters([(0, 0), (1, 1)], 0.1, [1.0] * 5),
        lambda: ForgetfulCenters([(0, 0), (1, 1)], 1.5),
        lambda: ClusterTree({1: (0,), 2: (1,)}),
        lambda: Mixture([1.0], [(0, 0), (1, 1)], [np.eye(2)] * 2),
        lambda: Centers([]),
    ],
    ids=[
        "five weights for two centres",
        "decay",
        "only child",
        "one weight for two means",
        "no centres",
    ],
)
def test_invalid_model_parameters_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


def test_model_bundle_round_trip_preserves_scores(spark, tmp_path):
    models = {
        "flat": Centers([(1 / 3, 0), (np.pi, 1e-7)]),
        "tree": TREE,
        "soft": MIXTURE,
    }
    bundle = ModelBundle(("a", "b"), Scaler([1 / 7, 2], [3, 0]), models)
    bundle.to_table(spark).write.parquet(str(tmp_path / "models"))
    loaded = ModelBundle.load(spark, str(tmp_path / "models"))
    df = create_small_dataframe(
        spark, np.random.default_rng(0).normal(4, 5, (50, 2)), "a double, b double"
    )
    assert loaded.features == bundle.features
    for before, after in [
        (bundle.scaler, loaded.scaler),
        *((models[name], loaded.models[name]) for name in models),
    ]:
        assert_same_rows(
            after.transform(df, loaded.features),
            before.transform(df, bundle.features),
            tolerance=0,
        )
