"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddpairs.session import checkpoint_root


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed and stored in the session's checkpoint folder, which outlives executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (long columns ``a, b``) the smallest node it is connected to: ``node, component``.

    Each round hangs every node's larger neighbours, then its smaller ones, below
    the smallest neighbour, until only stars are left.  The number of rounds grows
    with the logarithm of the graph's size.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = kept(links.select(high, low).filter("u > v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = kept(smaller.union(least).distinct())
