"""Connected components of an edge list, labelled by the smallest node id.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) converge in a logarithmic
number of rounds. Each round is an aggregate and a join, so no node's
neighbour list is ever collected. The edge set is checkpointed to the
session's reliable checkpoint folder every round, which cuts the lineage and
lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest node around ``u``."""
    e = _both_ways(edges)
    low = e.groupBy("src").agg(F.min("dst").alias("_m"))
    return (e.join(low, "src")
            .select(F.col("dst").alias("src"), F.least("_m", "src").alias("dst"))
            .where(F.col("src") > F.col("dst"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link ``u`` and its smaller neighbours to the smallest of them."""
    e = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    low = e.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = (e.join(low, "src")
             .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
             .where(F.col("src") != F.col("dst")))
    keep = low.select("src", F.col("_m").alias("dst"))
    return moved.unionByName(keep).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of an undirected ``src, dst`` edge list.

    Self-loops and repeated edges are allowed. Rounds go on until one changes no
    edge, which takes about as many as the logarithm of the longest chain.
    """
    cur = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
           .where(F.col("src") != F.col("dst")).distinct()).checkpoint()
    settled = False
    while not settled:
        nxt = _small_star(_large_star(cur)).checkpoint()
        # Settled when every edge points straight at its component's smallest node,
        # that is when a round changes no edge (both sets are distinct).
        settled = (nxt.withColumn("_new", F.lit(True))
                   .join(cur.withColumn("_old", F.lit(True)), ["src", "dst"], "full_outer")
                   .where(F.col("_new").isNull() | F.col("_old").isNull())
                   .isEmpty())
        cur = nxt
    labels = cur.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = cur.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    found = labels.unionByName(roots).distinct()
    # A node seen only in self-loops has no edge left and is its own component.
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).where(F.col("node").isNotNull()).distinct()
    return nodes.join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
