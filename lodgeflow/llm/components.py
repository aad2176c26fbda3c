"""Connected components of a graph that is given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.storage import stored


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected with) for every node but the roots.

    ``pairs`` has the long columns ``a`` and ``b``. Each round ties the larger
    neighbours of a node to its smallest one, then the smaller ones, until
    every component is a star; the rounds grow with the logarithm of a
    component's longest path.
    """
    up = lambda df: df.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node > root").distinct()
    edges, before = stored(up(pairs), "components"), None
    while True:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("m")).withColumn("m", F.least("m", "node"))
        larger = both.filter("root > node").join(least, "node").select(F.col("root").alias("a"), F.col("m").alias("b"))
        tied = up(larger)
        lowest = tied.groupBy("node").agg(F.min("root").alias("m"))
        smaller = tied.join(lowest, "node").select(F.col("root").alias("a"), F.col("m").alias("b"))
        edges = stored(up(smaller.union(lowest)), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges
        before = now
