"""Connected components of the document graph, computed by per-partition graph contraction."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.skew import lookup_join, rows_per_task
from vacantia.scratch import checkpoint, checkpoint_and_count

_ROOTS_SCHEMA = "node long, root long"


class DisjointSets:
    """Union-find over node ids. The root of each set is its smallest id."""

    def __init__(self):
        self._parent: dict[int, int] = {}

    def __iter__(self) -> Iterator[int]:
        return iter(self._parent)

    def find(self, node: int) -> int:
        """Return the root of the set containing ``node``, adding the node if it is new."""
        parents = self._parent
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def merge(self, node_a: int, node_b: int) -> None:
        """Merge the sets containing the two nodes."""
        smaller, larger = sorted((self.find(node_a), self.find(node_b)))
        self._parent[larger] = smaller


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each id in ``edges``; the root is its component's smallest id.

    Each task runs union-find on a bounded partition of the edges. A node assigned different roots
    by different tasks creates edges between those roots. That smaller graph is solved recursively
    until it fits in one partition. Edges are range partitioned, which also splits up hot nodes.
    """
    checkpointed_edges, num_edges = checkpoint_and_count(edges.toDF("a", "b"))
    num_partitions = num_edges // rows_per_task(edges.sparkSession) + 1
    if num_partitions == 1:
        return checkpoint(
            checkpointed_edges.coalesce(1).mapInArrow(
                _find_local_components, _ROOTS_SCHEMA
            )
        )

    a_has_lower_hash = F.xxhash64("a", F.lit(num_edges)) < F.xxhash64(
        "b", F.lit(num_edges)
    )
    partition_key = F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b"))
    partitioned_edges = checkpointed_edges.repartitionByRange(
        num_partitions, partition_key, "a", "b"
    )
    local_roots = checkpoint(
        partitioned_edges.mapInArrow(_find_local_components, _ROOTS_SCHEMA)
    )
    min_roots = checkpoint(
        local_roots.groupBy("node").agg(F.min("root").alias("least"))
    )
    conflicts = local_roots.join(min_roots, "node").filter(
        F.col("root") != F.col("least")
    )
    merged_roots = find_connected_components(
        conflicts.select("least", "root").distinct()
    ).toDF("least", "root")
    return lookup_join(
        min_roots, merged_roots, ["least"], 2 * num_edges, "left"
    ).select("node", F.coalesce("root", "least").alias("root"))


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    components = DisjointSets()
    for batch in batches:
        for node_a, node_b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            components.merge(node_a, node_b)
    if nodes := list(components):
        yield pa.record_batch(
            {"node": nodes, "root": [components.find(node) for node in nodes]}
        )
