"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the component's smallest node) for every node of links a, b.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Each step is
    a grouped minimum, combined before the shuffle, and a join, so a node with
    very many neighbours is never gathered in one place.
    """
    spark = links.sparkSession
    edges = written(spark, links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")) \
            .select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        smaller = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smaller, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smaller.select("a", F.col("m").alias("b"))).filter("a <> b").distinct())
        edges = written(spark, small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
