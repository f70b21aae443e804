"""Distributed connected components, for graphs that may not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.operators.joins import balanced_join
from creditroll.scratch import write_scratch

LINK_SCHEMA = "node long, parent long"
LINKS_PER_STEP = 1_000_000


class UnionFind:
    """Vectorized union-find over a fixed set of nodes. Each set's root is its smallest node."""

    def __init__(self, *node_arrays: np.ndarray):
        self.nodes = np.unique(np.concatenate(node_arrays))
        self.roots = np.arange(len(self.nodes))

    def places(self, nodes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.nodes, nodes)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union nodes pairwise, given two arrays of indices as returned by `places`."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the fewest that keep connectivity."""
        is_child = self.roots != np.arange(len(self.nodes))
        parents = self.nodes[self.roots[is_child]]
        return pa.record_batch({"node": self.nodes[is_child], "parent": parents})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each node, where `root` is the smallest node in its component.

    Edges are `(node, parent)` rows and must have `parent < node`, as `UnionFind.links` produces.
    Iterations alternate the large-star and small-star operations of Kiveris et al. (2014), and
    their number is logarithmic in the longest chain. Rows are never grouped by parent, so a huge
    component stays distributed across tasks.
    """
    while True:
        parents = edges.groupBy("node").agg(F.collect_set("parent").alias("parents"))
        edges = write_scratch(parents.mapInArrow(_contract, LINK_SCHEMA))
        nodes = write_scratch(_summarize_nodes(edges))
        if nodes.filter(
            "least < greatest OR (is_parent AND least IS NOT NULL)"
        ).isEmpty():
            return nodes.select("node", F.coalesce("least", "node").alias("root"))
        grandparents = nodes.filter("is_parent").select(
            F.col("node").alias("parent"), "least"
        )
        joined = balanced_join(edges, grandparents, ["parent"])
        edges = joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's minimum and maximum parent, and whether it is itself a parent."""
    nodes = edges.unionByName(
        edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    return nodes.groupBy("node").agg(
        F.min("parent").alias("least"),
        F.max("parent").alias("greatest"),
        F.bool_or(F.isnull("parent")).alias("is_parent"),
    )


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect each node and all its parents to the smallest node reachable within this task."""

    def contract_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        nodes, parents = np.hstack(edge_arrays)
        union_find = UnionFind(nodes, parents)
        union_find.unite(union_find.places(nodes), union_find.places(parents))
        return union_find.links()

    buffer = []
    for batch in batches:
        nodes = batch["node"].take(pc.list_parent_indices(batch["parents"]))
        buffer.append(
            np.stack([nodes.to_numpy(), batch["parents"].flatten().to_numpy()])
        )
        if sum(edges.shape[1] for edges in buffer) >= LINKS_PER_STEP:
            yield contract_edges(buffer)
            buffer = []
    if buffer:
        yield contract_edges(buffer)
