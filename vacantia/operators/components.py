"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.shaping import make_struct
from vacantia.operators.skew import lookup_join
from vacantia.scratch import checkpoint, checkpoint_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``node, component`` row for every node in ``edges``, a two-column edge list.

    In each pass, every node is labelled with the lowest-hashing id among itself and its neighbours.
    Nodes with the same label are merged and self-loops are dropped. The graph shrinks by a constant
    factor per pass, so even a long chain needs only O(log n) passes. A node's neighbours are
    reduced by partial aggregation and never collected into a list.
    """
    remaining, edge_count = checkpoint_and_count(edges.toDF("a", "b"))
    passes = []
    while edge_count:
        endpoints = remaining.withColumn("node", F.explode(F.array("a", "b")))
        labels = checkpoint(_assign_component_labels(endpoints, seed=len(passes)))
        max_rows = 2 * edge_count
        passes.append((labels, max_rows))
        remaining, edge_count = checkpoint_and_count(
            _contract_edges(lookup_join(endpoints, labels, ["node"], max_rows))
        )
    if not passes:
        return remaining.toDF("node", "component")

    # Compose the label mappings in reverse, smallest first, so the largest is joined only once.
    components, _ = passes.pop()
    for labels, max_rows in reversed(passes):
        later_labels = components.toDF("component", "later")
        components = lookup_join(
            labels, later_labels, ["component"], max_rows, "left"
        ).select("node", F.coalesce("later", "component").alias("component"))
    return components


def _assign_component_labels(endpoints: DataFrame, seed: int) -> DataFrame:
    candidates = [
        make_struct(draw=F.xxhash64(F.lit(seed), col), name=F.col(col))
        for col in ("a", "b")
    ]
    return endpoints.groupBy("node").agg(
        F.min(F.least(*candidates))["name"].alias("component")
    )


def _contract_edges(labelled_endpoints: DataFrame) -> DataFrame:
    return (
        labelled_endpoints.groupBy("a", "b")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter(F.col("low") != F.col("high"))
        .select(F.col("low").alias("a"), F.col("high").alias("b"))
        .distinct()
    )
