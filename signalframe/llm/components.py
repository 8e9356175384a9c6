"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.storage import stored


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node is either the smaller end of its edges, or the larger end of one."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    counts = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.sum("e.down").alias("down"))
    return counts.where("up > 1 OR up = 1 AND down > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Name each node of an undirected graph by its smallest reachable node.

    ``links`` has the columns a and b. Each step ties a node's neighbours to the
    smallest among them, first the larger neighbours, then the smaller, until
    every component is a star. Steps are few: their number grows with the
    logarithm of the graph's size. Returns node and component, without nodes that
    have no links.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct(), "links")
    names = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names.union(names.select("component", "component").distinct())
