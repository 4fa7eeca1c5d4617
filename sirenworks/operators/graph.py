"""Connected components of large graphs with DataFrame joins.

Components are found by alternating star contractions: a large-star step links
the greater neighbours of each node to its least neighbour, a small-star step
links the lesser ones. Paths halve in length each time, so the number of rounds
grows with the logarithm of the graph, not with its longest chain. Every step is
a map-side combined minimum and a join on the node, which the adaptive planner
splits when one node has many links. The edges are checkpointed each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenworks.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges hold the greater node in u; so do the result's."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an undirected edge list.

    ``component`` is the smallest node reachable over the edges. Repeated edges, loops
    and edges with a NULL end are allowed; the latter two add nothing. Nodes without an
    edge to another node are not returned: they are their own component. Rounds go on
    until the edges no longer change.
    """
    checkpoint_dir(edges.sparkSession)
    stars = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    state = _state(stars)
    while state[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def bipartite_components(nodes: DataFrame, links: DataFrame, node: str, via: str) -> DataFrame:
    """Component label (the smallest node id) and size for every node.

    ``nodes`` holds the distinct node ids in column ``node``; ``links`` holds
    (node, via) pairs. A node without links is its own component.
    """
    hubs = links.groupBy(via).agg(F.min(node).alias("_hub"))
    edges = links.where(F.col(via).isNotNull()).join(hubs, via).select(node, "_hub")
    found = connected_components(edges, node, "_hub").withColumnRenamed("node", node)
    labels = nodes.select(node).join(found, node, "left").select(node, F.coalesce("component", node).alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(node, "label", "size")
