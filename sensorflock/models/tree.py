"""Bisecting k-means model that assigns rows by traversing a binary tree of cluster centers."""

from collections.abc import Mapping
from typing import Self

import numpy as np
from numpy.typing import ArrayLike

from sensorflock.functions import algebra
from sensorflock.functions.algebra import ProjectionStep, Terms
from sensorflock.models.centers import Centers, ClusterTotals

ROOT = 1


def children(node: int) -> tuple[int, int]:
    return 2 * node, 2 * node + 1


def path_to(node: int) -> str:
    """Return the path from the root to a node as a bit string: ``0`` for left and ``1`` for right."""
    return f"{node:b}".removeprefix("1")


class ClusterTree(Centers):
    """Cluster centers keyed by node id. The root is 1 and the children of ``n`` are ``2n`` and ``2n + 1``.

    Each row is routed to the nearer child (left on a tie) until it reaches a leaf, which is not necessarily the
    nearest leaf. The clusters are the leaves, numbered from left to right.
    """

    def __init__(self, nodes: Mapping[int, ArrayLike]):
        self.nodes = {
            node: np.asarray(nodes[node], dtype=float) for node in sorted(nodes)
        }
        if ROOT not in nodes or any(
            {node // 2, node ^ 1} - nodes.keys() for node in nodes if node != ROOT
        ):
            raise ValueError(
                "a tree needs its root, and the parent and sibling of every other node"
            )
        self.leaves = sorted(
            (node for node in nodes if 2 * node not in nodes), key=path_to
        )
        super().__init__([self.nodes[leaf] for leaf in self.leaves])

    @property
    def parameters(self) -> np.ndarray:
        return np.array(list(self.nodes.values()))

    @property
    def levels(self) -> int:
        return len(path_to(max(self.leaves)))

    @property
    def deepest_leaves(self) -> list[int]:
        return [leaf for leaf in self.leaves if len(path_to(leaf)) == self.levels]

    def clusters_under(self, node: int) -> list[int]:
        """Return the cluster ids of the leaves in a node's subtree."""
        return [
            j
            for j, leaf in enumerate(self.leaves)
            if path_to(leaf).startswith(path_to(node))
        ]

    def steps(self, point: Terms, parameters: np.ndarray) -> list[ProjectionStep]:
        distances = {
            node: algebra.squared_distance(point, center)
            for node, center in zip(self.nodes, parameters)
        }

        def build_node_sql(node: int) -> str:
            if node in self.leaves:
                return str(self.leaves.index(node))
            left, right = children(node)
            return f"IF({distances[left]} <= {distances[right]}, {build_node_sql(left)}, {build_node_sql(right)})"

        return [
            {
                "prediction": f"IF({algebra.total(point)} IS NULL, NULL, {build_node_sql(ROOT)})"
            },
            {
                "squared_distance": algebra.term_at(
                    "prediction", [distances[leaf] for leaf in self.leaves]
                )
            },
        ]

    def assign(self, points: np.ndarray) -> np.ndarray:
        cluster_ids = np.empty(len(points), dtype=np.intp)
        indices_by_node = {ROOT: np.arange(len(points))}
        for node in self.nodes:
            indices = indices_by_node.pop(node)
            if node in self.leaves:
                cluster_ids[indices] = self.leaves.index(node)
                continue
            branches = Centers([self.nodes[child] for child in children(node)]).assign(
                points[indices]
            )
            indices_by_node.update(
                {
                    child: indices[branches == branch]
                    for branch, child in enumerate(children(node))
                }
            )
        return cluster_ids

    def split(self, splits: Mapping[int, Centers]) -> Self:
        """Return a new tree with the given pair of child centers added under each leaf in ``splits``."""
        new_nodes = {
            c: center
            for leaf, pair in splits.items()
            for c, center in zip(children(leaf), pair.centers)
        }
        return ClusterTree(self.nodes | new_nodes)

    def moved(self, totals: ClusterTotals) -> Self:
        """Return a new tree with the root and deepest leaves set to their cluster means. Earlier splits are fixed."""
        means = dict(zip(self.leaves, totals.means(if_empty=self.centers)))
        means[ROOT] = totals.sums.sum(axis=0) / totals.sizes.sum()
        return ClusterTree(
            self.nodes | {node: means[node] for node in [ROOT, *self.deepest_leaves]}
        )

    def ordered(self) -> Self:
        """Return the tree renumbered so that the lexicographically smaller center is always the left child."""
        new_ids = {ROOT: ROOT}
        for node in self.nodes:
            if node not in self.leaves:
                sorted_children = sorted(
                    children(node), key=lambda child: tuple(self.nodes[child])
                )
                new_ids.update(zip(sorted_children, children(new_ids[node])))
        return ClusterTree(
            {new_ids[node]: center for node, center in self.nodes.items()}
        )
