"""Model selection: sweeps over cluster counts and seeds, and agreement between clusterings.

All candidates are fitted together, so a sweep needs only as many passes as its slowest-converging fit.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F

from sensorflock.frames import run_concurrently
from sensorflock.models import Centers, ClusterTotals
from sensorflock.operators.kmeans import select_initial_centers, refine_centers
from sensorflock.operators.mixtures import FittedMixture
from sensorflock.operators.points import ColumnPoints
from sensorflock.operators.scoring import score_with_models, with_prediction
from sensorflock.operators.seeding import summarize


class Candidate(NamedTuple):
    """A candidate model and its exact cluster totals over all rows."""

    model: Centers
    totals: ClusterTotals

    @property
    def cost(self) -> float:
        return float(self.totals.costs.sum())


def sweep_cluster_counts(
    points: ColumnPoints, k_values: Sequence[int], seed: int
) -> list[Candidate]:
    """Fit k-means for each of ``k_values``, skipping values that exceed the number of distinct points."""
    summary = summarize(points, max(k_values), seed)
    return _fit_candidates(
        points,
        select_initial_centers(
            points, [(summary, k, seed) for k in k_values if k <= len(summary.values)]
        ),
    )


def sweep_seeds(points: ColumnPoints, k: int, seeds: Sequence[int]) -> list[Candidate]:
    """Fit ``k`` centres independently for each seed. With too few distinct points, the last centre is repeated."""
    summaries = run_concurrently(
        points.spark, *[partial(summarize, points, k, seed) for seed in seeds]
    )
    initial_models = select_initial_centers(
        points, [(summary, k, seed) for summary, seed in zip(summaries, seeds)]
    )
    return _fit_candidates(points, initial_models, at_least=k)


def compare_to_baseline(
    points: ColumnPoints, baseline: Centers, models: Sequence[Centers]
) -> list[float]:
    """Return each model's adjusted Rand index against the baseline, building all contingency tables in one pass."""
    baseline_df = with_prediction(points.rows, "baseline", baseline, points.features)
    models_by_name = {f"model_{i}": model for i, model in enumerate(models)}
    counts_df = (
        score_with_models(baseline_df, models_by_name, points.features, "model")
        .groupBy("model", "baseline", "prediction")
        .agg(F.expr(f"bigint(sum({points.weight}))"))
    )
    contingency_tables = {name: {} for name in models_by_name}
    for name, baseline_cluster, model_cluster, count in counts_df.collect():
        contingency_tables[name][baseline_cluster, model_cluster] = count
    return [adjusted_rand_index(table) for table in contingency_tables.values()]


def adjusted_rand_index(contingency: Mapping[tuple[int, int], int]) -> float:
    """Compute the adjusted Rand index from a contingency table: 1 for matching clusterings, about 0 if unrelated."""
    sizes_a, sizes_b = Counter(), Counter()
    for (a, b), count in contingency.items():
        sizes_a[a] += count
        sizes_b[b] += count
    pairs_both, pairs_a, pairs_b = (
        sum(math.comb(n, 2) for n in c.values())
        for c in (contingency, sizes_a, sizes_b)
    )
    n_pairs = math.comb(sizes_a.total(), 2)
    # Use integer arithmetic: products of pair counts far exceed the precision of a double.
    expected = 2 * pairs_a * pairs_b
    maximum = n_pairs * (pairs_a + pairs_b)
    return (
        1.0
        if maximum == expected
        else (2 * n_pairs * pairs_both - expected) / (maximum - expected)
    )


def count_free_parameters(fit: FittedMixture) -> int:
    k, n_dims = fit.model.centers.shape
    return k * (1 + n_dims + math.comb(n_dims + 1, 2)) - 1


def compute_bic(fit: FittedMixture, n_rows: int) -> float:
    """Compute the Bayesian information criterion. Lower is better."""
    return (
        count_free_parameters(fit) * math.log(n_rows) - 2 * n_rows * fit.log_likelihood
    )


def _fit_candidates(
    points: ColumnPoints, initial_models: Sequence[Centers], at_least: int = 1
) -> list[Candidate]:
    if not initial_models:
        return []
    models = [
        fit.model.ordered().padded(max(fit.model.k, at_least))
        for fit in refine_centers(points, initial_models)
    ]
    return list(map(Candidate, models, points.cluster_totals(models)))
