"""Bisecting k-means, built level by level with all splits of a level refined in the same iterations."""

from functools import partial

import numpy as np

from sensorflock.frames import run_concurrently
from sensorflock.models import Centers, ClusterTree
from sensorflock.models.tree import ROOT
from sensorflock.operators.kmeans import (
    PRECISE_STOPPING,
    StoppingCriteria,
    select_initial_centers,
    refine_centers,
)
from sensorflock.operators.points import Points
from sensorflock.operators.seeding import summarize

_SEEDING_BATCH_SIZE = 8


def fit_bisecting(
    points: Points,
    k: int,
    seed: int,
    stopping: StoppingCriteria = PRECISE_STOPPING,
    max_levels: int | None = None,
) -> ClusterTree:
    """Fit a tree with at most ``k`` non-empty leaves and at most ``max_levels`` levels below the root.

    Each node in a level is bisected by k-means, initialized from all rows in that node. If this would exceed
    ``k`` leaves, the largest nodes take priority. A node whose rows are all identical is not split.
    """
    summary = summarize(points, 2, seed)
    tree = ClusterTree(
        {
            ROOT: np.average(
                summary.values, axis=0, weights=summary.weights / summary.weights.sum()
            )
        }
    )
    while tree.k < k and tree.levels != max_levels:
        if tree.k == 1:
            splits = {
                ROOT: centers
                for centers in select_initial_centers(
                    points, [(summary, 2, seed)], stopping
                )
                if centers.k == 2
            }
        else:
            splits = _init_next_splits(points, tree, k - tree.k, seed, stopping)
        if not splits:
            break
        (refined,) = refine_centers(points, [tree.split(splits)], stopping)
        tree = refined.model.ordered()
    return tree


def _init_next_splits(
    points: Points,
    tree: ClusterTree,
    max_splits: int,
    seed: int,
    stopping: StoppingCriteria,
) -> dict[int, Centers]:
    """Select two initial centers for each of up to ``max_splits`` leaves at the deepest level."""
    (totals,) = points.cluster_totals([tree])

    def init_split(leaf: int) -> Centers:
        leaf_points = points.members(tree, tree.leaves.index(leaf), totals)
        return select_initial_centers(
            leaf_points, [(summarize(leaf_points, 2, seed), 2, seed)], stopping
        )[0]

    pending_leaves = sorted(
        tree.deepest_leaves, key=lambda leaf: -totals.sizes[tree.leaves.index(leaf)]
    )
    splits = {}
    while leaves := pending_leaves[
        : min(max_splits - len(splits), _SEEDING_BATCH_SIZE)
    ]:
        initial_centers = run_concurrently(
            points.spark, *[partial(init_split, leaf) for leaf in leaves]
        )
        splits |= {
            leaf: centers
            for leaf, centers in zip(leaves, initial_centers)
            if centers.k == 2
        }
        del pending_leaves[: len(leaves)]
    return splits
