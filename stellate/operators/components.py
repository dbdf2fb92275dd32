"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.sources.tables import stored


def _hooked(edges: DataFrame, upward: bool) -> DataFrame:
    """Point the neighbours of every node at its smallest neighbour (the node
    itself included): those above the node, or else those below it and itself."""
    links = edges.union(edges.select("v", "u")).toDF("u", "v") if upward else edges
    smallest = links.groupBy("u").agg(F.min("v").alias("least")).select(
        F.col("u").alias("_u"), F.least("least", "_u").alias("least")
    )
    pointed = links.join(smallest, F.col("u") == F.col("_u"))
    if upward:
        return pointed.filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
    below = pointed.select(F.col("v").alias("u"), F.col("least").alias("v"))
    own = smallest.select(F.col("_u").alias("u"), F.col("least").alias("v"))
    return below.union(own).filter("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b), component being
    the smallest node that can be reached.

    Alternates hooking the larger and the smaller neighbours of each node to
    its smallest one until every component is a star, which takes about as many
    turns as the logarithm of the longest path. Each turn is written to the
    shared folder.
    """
    a, b = edges.columns
    edges = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    state = None
    while True:
        edges = stored(_hooked(_hooked(edges, upward=True), upward=False), "components")
        previous, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == previous:
            break
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.toDF("node", "component").union(roots)
