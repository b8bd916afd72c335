"""Connected components of a graph given as an edge table.

Alternates two star steps until the edges no longer change.  The large-star
step links every larger neighbour of a node to the smallest node seen there;
the small-star step does the same for smaller neighbours.  Chains halve with
each pair of steps, so the number of steps grows with the logarithm of the
longest chain.  Each step is a partially aggregated minimum and an equi-join,
so a node with very many links is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.sources.work import store


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (smallest node reachable) for every node in ``edges``.

    ``edges`` has the columns ``a`` and ``b``, of one orderable type.  Rows
    with a null end are ignored; loops, repeated and reversed edges are fine.
    """
    edges = store(edges.filter("a IS NOT NULL AND b IS NOT NULL")
                  .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct(), "edges")
    nodes = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    links, before = edges.filter("u > v"), None
    while True:
        links = store(_small_star(_large_star(links)), "links")
        # Order-free digest of the edge set: equal digests mean a settled graph.
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    return (nodes.join(links.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return (both.join(low, "u").filter("v > u")
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v"))).distinct()
