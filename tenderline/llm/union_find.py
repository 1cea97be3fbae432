"""Connected components using union-find within each partition, and joins only across partitions."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from tenderline.llm.tasks import Columns, map_partitions
from tenderline.operators.graph import connected_components

NODES_IN_MEMORY = 1_000_000


class DisjointSets:
    """A union-find forest with path halving, in which the lowest id of a set is its root."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of the set containing `node`."""
        while (parent := self.parents.get(node, node)) != node:
            self.parents[node] = node = self.parents.get(parent, parent)
        return node

    def union(self, node_a: int, node_b: int) -> None:
        """Merge the sets containing the two nodes."""
        low, high = sorted((self.find(node_a), self.find(node_b)))
        if low != high:
            self.parents[high] = low

    def drain(self) -> tuple[list[int], list[int]]:
        """Return the non-root nodes and their roots, and clear the forest."""
        nodes = list(self.parents)
        roots = [self.find(node) for node in nodes]
        self.parents.clear()
        return nodes, roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`a`, `b`) edge list with the lowest id in its component as `root`.

    Root nodes are omitted from the result.
    """
    # Use as few partitions as memory allows: more edges per task means fewer join iterations afterwards.
    num_partitions = 1 + edges.count() // NODES_IN_MEMORY
    partitioned_edges = (
        edges.select("a", "b").hint("rebalance", "a").coalesce(num_partitions)
    )
    return connected_components(
        map_partitions(partitioned_edges, _contract_edges, "a bigint, b bigint")
    )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterable[Columns]:
    forest = DisjointSets()
    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            forest.union(*edge)
        if len(forest.parents) >= NODES_IN_MEMORY:
            yield forest.drain()
    yield forest.drain()
