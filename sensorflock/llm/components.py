"""Connected components of a near-duplicate graph, using alternating large-star/small-star (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import batched, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflock.llm.joins import join_salted
from sensorflock.llm.tables import save

_BATCHES_PER_CHUNK = 64


class UnionFind:
    """Union-find over the indices of one batch. ``roots`` maps each index to the smallest index in its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def add_component_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``leader`` column holding the minimum ``first`` in each node's connected component.

    ``nodes`` is a materialized table of (``node``, ``first``) rows. ``edges`` has the long columns ``node`` and
    ``other``. Only nodes with an edge take part in the iterations.
    """
    components = find_connected_components(edges)
    node_roots = components.unionByName(
        components.select("root", F.col("root").alias("node")).distinct()
    )
    members = save(
        node_roots.join(nodes.select("node", "first"), "node"), "component-members"
    )
    leaders = save(
        members.groupBy("root").agg(
            F.count("*").alias("rows"), F.min("first").alias("leader")
        ),
        "leaders",
    )
    node_leaders = join_salted(members, leaders, "root", "node").select(
        "node", "leader"
    )
    return nodes.join(node_leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return one (``node``, ``root``) row per non-root node, where the root is the smallest node in its component.

    Each step is materialized. A node's neighbours are only aggregated or salted, never collected in one place.
    """
    oriented = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("root"),
    )
    links = save(
        oriented.distinct().mapInArrow(_contract_local_edges, "node long, root long"),
        "links",
    )
    steps = cycle([_large_star_step, _small_star_step])
    while True:
        neighbourhoods = save(_aggregate_neighbourhoods(links), "neighbourhoods")
        if neighbourhoods.where(
            (F.col("least") < F.col("node")) & (F.col("rows") > 1)
        ).isEmpty():
            return links
        links = save(next(steps)(links, neighbourhoods).distinct(), "links")


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of a partition's edges into star graphs, which avoids most of the iterations."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        table = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.concatenate([col.to_numpy() for col in table.columns]),
            return_inverse=True,
        )
        union_find = UnionFind(len(nodes))
        union_find.join(*np.split(endpoints, 2))
        non_root = union_find.roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[non_root], "root": nodes[union_find.roots[non_root]]}
        )


def _aggregate_neighbourhoods(links: DataFrame) -> DataFrame:
    """Compute each node's degree (``rows``) and the minimum of the node and its neighbours (``least``)."""
    endpoints = links.select(F.explode(F.array("node", "root")).alias("node"), "root")
    return endpoints.groupBy("node").agg(
        F.count("*").alias("rows"), F.min("root").alias("least")
    )


def _large_star_step(links: DataFrame, around: DataFrame) -> DataFrame:
    joined = join_salted(
        links, around.withColumnRenamed("node", "root"), "root", "node"
    )
    return joined.select("node", F.col("least").alias("root"))


def _small_star_step(links: DataFrame, around: DataFrame) -> DataFrame:
    relinked = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_salted(links, around, "node", "root").select(
        relinked.alias("node"), F.col("least").alias("root")
    )
