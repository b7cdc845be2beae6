"""Connected components of a large graph, by alternating star contractions.

Each round points every node's larger neighbours to its smallest one, then the
smaller ones.  Rounds grow with the logarithm of a component's width.  The smallest
neighbour is a partial aggregate, so a node that links to a third of all others is
no single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.session import checkpointed


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Replace each edge (node, other) by (other, the node's smallest neighbour or itself)."""
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    moved = edges.join(least, "node")
    return moved.select(F.col("other").alias("node"), F.col("root").alias("other")).union(
        moved.select("node", F.col("root").alias("other")).distinct()
    )


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node`` and ``component`` (the smallest node in it) for every node with an edge to another."""
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node <> other")
    pairs, before = checkpointed(pairs.distinct()), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return pairs.select("node", F.col("other").alias("component"))
        before = state
        both = pairs.union(pairs.select("other", "node"))
        large = _to_smallest(both).where("node > other").distinct()
        small = _to_smallest(large).where("node > other").distinct()
        pairs = checkpointed(small)
