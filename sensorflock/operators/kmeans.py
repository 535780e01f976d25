"""Fit k-means from initial centres or a random seed. Several models can share each pass over the data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sensorflock.models import Centers
from sensorflock.operators.blocks import PointBlock
from sensorflock.operators.points import Points
from sensorflock.operators.seeding import (
    init_random_partition,
    init_kmeans_plus_plus,
    summarize,
)

MAX_ITERATIONS = 20

# Initial centres come from the best of several clusterings of the table's summary. K-means++ initialisation finds
# well-separated clusters, while random partition initialisation does better when the data has no clear separation.
_NUM_SPREAD_INITS = 6
_NUM_PARTITION_INITS = 3


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop after ``max_iterations``, or after an iteration in which no centre moves by more than ``tolerance``."""

    max_iterations: int = MAX_ITERATIONS
    tolerance: float = 1e-4

    def ends(
        self, iteration: int | np.ndarray, previous: Centers, updated: Centers
    ) -> np.ndarray:
        """Return whether fitting should stop, for a single model or for each model in a batch."""
        shifts = np.linalg.norm(updated.centers - previous.centers, axis=-1)
        return (iteration >= self.max_iterations) | (shifts <= self.tolerance).all(
            axis=-1
        )


PRECISE_STOPPING = StoppingCriteria()


class RefinementResult[Model: Centers](NamedTuple):
    model: Model
    iterations: int


def refine_centers[Model: Centers](
    points: Points | PointBlock,
    starts: Sequence[Model],
    stopping: StoppingCriteria = PRECISE_STOPPING,
) -> list[RefinementResult[Model]]:
    """Run Lloyd's algorithm from each initial model in ``starts``, preserving its cluster ids.

    Each iteration is one pass over the points, shared by all models that have not yet converged.
    """
    results = [RefinementResult(initial_model, 0) for initial_model in starts]
    active, iteration = dict(enumerate(starts)), 0
    while active:
        iteration += 1
        for (i, model), totals in zip(
            active.items(), points.cluster_totals(list(active.values()))
        ):
            results[i] = RefinementResult(model.moved(totals), iteration)
        updated = {i: results[i].model for i in active}
        active = {
            i: model
            for i, model in updated.items()
            if not stopping.ends(iteration, active[i], model)
        }
    return results


def fit_kmeans(
    points: Points, k: int, seed: int, stopping: StoppingCriteria = PRECISE_STOPPING
) -> Centers:
    """Fit ``k`` centres, or one per distinct point if there are fewer, and return them in lexicographic order."""
    initial_models = select_initial_centers(
        points, [(summarize(points, k, seed), k, seed)], stopping
    )
    (refined,) = refine_centers(points, initial_models, stopping)
    return refined.model.ordered()


def select_initial_centers(
    points: Points | PointBlock,
    specs: Sequence[tuple[PointBlock, int, int]],
    stopping: StoppingCriteria = PRECISE_STOPPING,
) -> list[Centers]:
    """For each ``(summary, k, seed)``, return the clustering of the summary with the lowest cost on all points.

    All candidates are evaluated in one pass, which is skipped if every spec yields a single distinct candidate.
    """
    candidates = [_generate_candidates(*spec, stopping) for spec in specs]
    to_evaluate = [
        model for models in candidates if len(models) > 1 for model in models
    ]
    candidate_totals = points.cluster_totals(to_evaluate) if to_evaluate else []
    costs = {
        model: totals.costs.sum()
        for model, totals in zip(to_evaluate, candidate_totals)
    }
    return [min(models, key=lambda model: costs.get(model, 0)) for models in candidates]


def _generate_candidates(
    summary: PointBlock, k: int, seed: int, stopping: StoppingCriteria
) -> list[Centers]:
    rng = np.random.default_rng(seed)
    initial_models = [
        init_kmeans_plus_plus(summary, k, rng) for _ in range(_NUM_SPREAD_INITS)
    ]
    initial_models += [
        init_random_partition(summary, k, rng) for _ in range(_NUM_PARTITION_INITS)
    ]
    models = [
        result.model.ordered()
        for result in refine_centers(summary, initial_models, stopping)
    ]
    distinct_models = {tuple(model.assign(summary.values)): model for model in models}
    max_nonempty_clusters = max(
        len(set(assignments)) for assignments in distinct_models
    )
    return [
        model
        for assignments, model in distinct_models.items()
        if len(set(assignments)) == max_nonempty_clusters
    ]
