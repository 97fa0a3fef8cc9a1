"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordspace.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` holds two columns of ids, in any direction. Returns one row
    (node, component) for every node that has a link to another. Every pass
    hangs each node's larger neighbours, then its smaller ones, below the
    smallest neighbour, so the number of passes grows with the logarithm of
    the node count. A hub's links are combined before they are shuffled, and
    each pass is checkpointed, so lost executors cost one pass at most.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    edges = cut_lineage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                        .where("node > component").distinct())
    while True:
        both = edges.union(edges.select("component", "node"))
        nearest = both.groupBy("node").agg(F.min("component").alias("low"))
        nearest = nearest.select("node", F.least("node", "low").alias("low"))
        large = (both.where("component > node").join(nearest, "node")
                 .select(F.col("component").alias("node"), F.col("low").alias("component"))
                 .where("node > component").distinct())
        lowest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("component")),
                                           F.struct(F.col("component").alias("node"), F.col("low").alias("component"))))
                         .alias("e")).select("e.*").where("node > component").distinct())
        before, edges = edges, cut_lineage(small)
        if _digest(before) == _digest(edges):
            return edges


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
