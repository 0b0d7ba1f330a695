"""Connected components of a graph given as edges, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (``a``, ``b``).

    Each round links all neighbours of a node to the smallest of them; paths shorten by half or
    more, so the rounds grow with the logarithm of the longest path.  Every round is written to
    the shared work folder.  Edges of a node to itself do no harm; without edges there are no rows.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "edges")
    before = None
    while True:
        # Large star: a node links its larger neighbours to the smallest of its neighbourhood.
        both = edges.union(edges.select("b", "a"))
        roots = both.groupBy("a").agg(F.min("b").alias("root")).withColumn("root", F.least("a", "root"))
        large = both.join(roots, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        # Small star: a node links itself and its smaller neighbours to the smallest of them.
        large = large.distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(roots, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").union(
            roots.select("a", F.col("root").alias("b"))).distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
