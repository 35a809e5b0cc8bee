"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (a, b: long) the smallest node it can reach.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, of the smallest neighbour it knows.  The
    number of rounds grows with the logarithm of the longest path, and a node with
    very many neighbours is only ever aggregated or joined, never gathered.
    Returns (node, component); loops and repeated edges do no harm.
    """
    links = staged(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = staged(smaller.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
