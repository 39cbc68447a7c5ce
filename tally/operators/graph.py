"""Connected components of an undirected graph given as an edge list.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
grouped minimum and a join, the number of rounds grows with the logarithm of
the component size rather than its diameter, and no round emits all pairs
of a group. Every round's edge set is checkpointed to the session's
checkpoint folder, which cuts the lineage and survives lost executors; a
round changed nothing when its edge set's fingerprint (count and two hash
sums) equals the previous one, which costs one scan instead of a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import checkpoint_root


def _canonical(edges: DataFrame) -> DataFrame:
    return (edges.where(F.col("hi") != F.col("lo"))
                 .select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo"))
                 .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return _canonical(both.where(F.col("v") > F.col("u")).join(low, "u")
                          .select(F.col("v").alias("hi"), F.col("m").alias("lo")))


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = edges.join(low, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    hubs = low.select("hi", F.col("m").alias("lo"))
    return _canonical(spokes.unionByName(hubs))


def _signature(edges: DataFrame) -> tuple:
    """Order-free fingerprint of a set of distinct edges: their count and two
    independent 64-bit hash sums (one scan, one tiny aggregate). Two rounds
    with equal fingerprints have the same edges unless 128 bits collide."""
    h1 = F.xxhash64(F.lit("e1"), "hi", "lo").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("e2"), "lo", "hi").cast("decimal(38,0)")
    row = edges.agg(F.count(F.lit(1)).alias("c"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")).first()
    return (row["c"], row["s1"], row["s2"])


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by
    its smallest node id. Node ids must be non-null longs."""
    checkpoint_root(edges.sparkSession)
    current = _canonical(edges.select(F.col(src).cast("long").alias("hi"),
                                      F.col(dst).cast("long").alias("lo"))).checkpoint()
    before, after = None, _signature(current)
    while after != before:
        current = _small_star(_large_star(current)).checkpoint()
        before, after = after, _signature(current)
    # After convergence every edge joins a node to its component's root.
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    members = current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return members.unionByName(roots)
