import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sensorflock.errors import NoTrainingData
from sensorflock.frames import create_small_dataframe
from sensorflock.models import Centers
from sensorflock.operators.bisecting import fit_bisecting
from sensorflock.operators.clustering import ALGORITHMS, Clustering
from sensorflock.operators.kmeans import StoppingCriteria, fit_kmeans, refine_centers
from sensorflock.operators.points import training_points
from sensorflock.operators.selection import (
    adjusted_rand_index,
    sweep_cluster_counts,
    sweep_seeds,
)
from sensorflock.operators.wide import training_vectors
from tests import brute_force as brute

XY_FEATURES = ["x", "y"]


def table(spark, points):
    return create_small_dataframe(
        spark, np.asarray(points, dtype=float), "x double, y double"
    )


@pytest.fixture(scope="module")
def blobs():
    """Generate two Gaussian blobs, shuffled and centered so their combined mean is zero."""
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal((0, 0), 1, (7000, 2)), rng.normal((7, -4), 1, (3000, 2))]
    )
    return rng.permutation(points - points.mean(axis=0))


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_aggregate_solver_matches_mllib(spark, blobs, algorithm):
    df = table(spark, blobs)
    with training_points(df, XY_FEATURES) as points:
        aggregate_model, mllib_model = (
            Clustering(algorithm, solver=solver).fit(points)
            for solver in ("aggregate", "mllib")
        )
    assert_allclose(aggregate_model.centers, mllib_model.centers, atol=0.01)
    mllib_scored = mllib_model.transform(df, XY_FEATURES).toArrow().to_pandas()
    aggregate_scored = aggregate_model.transform(df, XY_FEATURES).toArrow().to_pandas()
    assert (
        aggregate_scored[mllib_scored.columns] - mllib_scored
    ).abs().mean().max() < 0.001


def test_fit_is_invariant_to_duplicate_merging_and_partitioning(spark, blobs):
    values = blobs.round(1)
    fitted_centers = []
    for merge_duplicates, n_partitions in [(False, 3), (True, 1), (True, 5)]:
        with training_points(
            table(spark, values).repartition(n_partitions),
            XY_FEATURES,
            merge_copies=merge_duplicates,
        ) as points:
            assert points.n_rows == len(values)
            assert_allclose(points.mean_and_covariance()[1], np.cov(values.T))
            fitted_centers.append(fit_kmeans(points, 2, seed=1).centers)
    assert_allclose(fitted_centers[1:], [fitted_centers[0]] * 2, atol=1e-9)


def test_models_trained_together_converge_independently(spark, blobs):
    initializations = [[(-2, 1), (5, -3)], [(0, 0), (6, -3), (99, 99)], [(1, 1)]]
    with training_points(table(spark, blobs), XY_FEATURES) as points:
        fits = refine_centers(points, list(map(Centers, initializations)))
    for initial_centers, (model, iterations) in zip(initializations, fits):
        expected_centers, expected_iterations = brute.run_lloyd(blobs, initial_centers)
        assert_allclose(model.centers, expected_centers, atol=1e-12)
        assert iterations == expected_iterations


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_single_outlier_among_duplicates_gets_own_cluster(spark, algorithm):
    df = spark.range(300_000).selectExpr("IF(id = 123456, 9D, 1D) AS x", "0.1D AS y")
    with training_points(df, XY_FEATURES) as points:
        assert_allclose(Clustering(algorithm).fit(points).centers, [(1, 0.1), (9, 0.1)])


@pytest.mark.parametrize(("spike", "smaller_cluster"), [(1e5, 1), (300.0, 100_000)])
def test_outlier_is_isolated_only_when_it_minimizes_cost(spark, spike, smaller_cluster):
    bimodal_expr = "IF(id % 3 = 0, 20, 0) + randn(1)"
    df = spark.range(300_000).selectExpr(
        f"IF(id = 3, {spike}, {bimodal_expr}) AS x", "randn(2) AS y"
    )
    with training_points(df, XY_FEATURES) as points:
        assert (
            points.cluster_totals([fit_kmeans(points, 2, seed=1)])[0].sizes.min()
            == smaller_cluster
        )


def test_cluster_count_is_capped_at_distinct_point_count(spark):
    with training_points(
        table(spark, [(0, 0)] * 9 + [(10, 0), (10, 1)] * 2), XY_FEATURES
    ) as points:
        assert fit_kmeans(points, 5, seed=1).k == 3
        assert fit_bisecting(points, 8, seed=1).leaves == [2, 6, 7]
        assert [
            fit.model.k for fit in sweep_cluster_counts(points, range(2, 9), seed=1)
        ] == [2, 3]
        assert [
            fit.totals.sizes.tolist() for fit in sweep_seeds(points, 4, [1, 2])
        ] == [[9, 2, 2, 0]] * 2


def test_single_point_produces_valid_models(spark):
    with training_points(table(spark, [(3, 4)]), XY_FEATURES) as points:
        assert points.scaler().std.tolist() == [0, 0]
        assert Clustering("gmm").fit(points).weights.tolist() == [0.5, 0.5]
        assert Clustering(solver="mllib").fit(points).centers.tolist() == [
            [3, 4],
            [3, 4],
        ]


def test_outlier_vectors_get_own_centers(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(
        rng.normal(0, 0.1, (10, 64))[rng.integers(10, size=100_000)], 0.005
    )
    outlier_indices = np.arange(5) * 19_999
    vectors[outlier_indices, np.arange(5)] += 300
    column = pa.ListArray.from_arrays(np.arange(len(vectors) + 1) * 64, vectors.ravel())
    pq.write_table(
        pa.table({"v": column}), tmp_path / "vectors.parquet", row_group_size=25_000
    )
    with training_vectors(spark.read.parquet(str(tmp_path)), "v", 64) as points:
        centers = fit_kmeans(points, 10, seed=1).centers
    assert brute.cost(vectors[outlier_indices], centers) < 1e-9
    assert brute.cost(vectors, centers) < 0.1 * brute.cost(
        vectors, [vectors.mean(axis=0)]
    )


def test_bisecting_splits_small_cluster_of_wide_vectors(spark):
    df = spark.range(60_000, numPartitions=2).selectExpr(
        "array_repeat(IF(id < 3, 100D + id * id, 0D), 8) AS v"
    )
    with training_vectors(df, "v", 8) as points:
        assert fit_bisecting(points, 3, seed=1).centers[:, 0].tolist() == [
            0,
            100.5,
            104,
        ]


def test_fit_recovers_from_cache_eviction(spark, blobs):
    initial_model = Centers([(-2, 1), (5, -3)])
    with training_points(table(spark, blobs).repartition(4), XY_FEATURES) as points:
        (first_fit,) = refine_centers(
            points, [initial_model], StoppingCriteria(max_iterations=1)
        )
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        (final_fit,) = refine_centers(points, [first_fit.model])
    assert_allclose(
        final_fit.model.centers,
        brute.run_lloyd(blobs, initial_model.centers)[0],
        atol=1e-12,
    )


def test_mllib_input_is_split_into_bounded_sorted_partitions(spark, monkeypatch):
    original_fit, captured_inputs = KMeans.fit, []

    def spy_fit(estimator, vectors):
        x = vector_to_array(F.col(estimator.getFeaturesCol()))[0]
        captured_inputs.append(
            vectors.select(F.spark_partition_id().alias("task"), x.alias("x"))
            .toArrow()
            .to_pandas()
        )
        return original_fit(estimator, vectors)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    df = spark.range(600_000, numPartitions=1).selectExpr(
        "double(IF(id % 2 = 0, 0, 100 + id % 3)) AS x", "1D AS y"
    )
    with training_points(df, XY_FEATURES) as points:
        model = Clustering(solver="mllib").fit(points)
    partitions = captured_inputs[0].groupby("task").x
    assert partitions.size().max() <= 250_000
    assert partitions.is_monotonic_increasing.all()
    assert captured_inputs[0].x.value_counts().to_dict() == {
        0: 300_000,
        100: 100_000,
        101: 100_000,
        102: 100_000,
    }
    assert_allclose(model.centers, [(0, 1), (101, 1)])


def test_variance_is_numerically_stable_with_large_mean(spark):
    values = np.random.default_rng(0).normal(1e9, 1, (500, 2))
    with training_points(table(spark, values), XY_FEATURES) as points:
        assert_allclose(points.scaler().std, values.std(axis=0, ddof=1), rtol=1e-9)


def test_empty_input_raises_without_leaking_cached_rdds(spark):
    n_cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    with pytest.raises(NoTrainingData), training_points(table(spark, []), XY_FEATURES):
        pass
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= n_cached_before


def test_rand_index_is_exact_for_trillions_of_rows():
    assert adjusted_rand_index({(0, 1): 10**12, (1, 0): 3 * 10**12}) == 1
    assert adjusted_rand_index({(0, 0): 5}) == 1
    assert adjusted_rand_index(
        {(a, b): 10**12 for a in (0, 1) for b in (0, 1)}
    ) == pytest.approx(0, abs=1e-12)
