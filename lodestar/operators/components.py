"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's component, for nodes that have an edge.

    ``edges`` has columns ``a`` and ``b``, numbers or texts; returns ``node`` and ``root``.  Every step links
    each node's neighbours to the smallest among them, first the larger neighbours and then the
    smaller ones, until each component is a star around its smallest node; that takes a number of
    steps logarithmic in a component's size.  A node is only ever reduced to a minimum, so a node
    with very many edges is no list in any task.  Each step is checkpointed in the shared folder.
    """
    checkpoint_root(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        before, state = state, edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
