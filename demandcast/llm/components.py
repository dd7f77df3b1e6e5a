"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (a, b: long, not null).

    Nodes have equal components if and only if links connect them; the component is one of
    its nodes. In each step every node joins its first neighbour and the graph shrinks to the nodes
    joined. The first step orders nodes by number, later ones by a new hash each time, so
    long chains shrink by a constant factor as well. All steps are joins of stored tables.
    """
    edges = materialize(links.select("a", "b").filter("a <> b").distinct(), "links")
    found = None
    step = 0
    while not edges.isEmpty():
        rank = lambda node: F.struct((F.xxhash64(node, F.lit(step)) if step else node).alias("rank"), node.alias("node"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(rank(F.col("b"))).alias("_first"))
        joined = first.select(F.col("a").alias("node"), F.least("_first", rank(F.col("a")))["node"].alias("component"))
        joined = materialize(joined, "joined")
        at = lambda side: joined.select(F.col("node").alias(side), F.col("component").alias(f"{side}_new"))
        edges = edges.join(at("a"), "a").join(at("b"), "b").select(F.col("a_new").alias("a"), F.col("b_new").alias("b"))
        edges = materialize(edges.filter("a <> b").distinct(), "links")
        if found is None:
            found = joined
        else:
            later = joined.select(F.col("node").alias("component"), F.col("component").alias("_later"))
            found = found.join(later, "component", "left").select("node", F.coalesce("_later", "component").alias("component"))
        step += 1
    return found if found is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
