"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest reachable node) for every node of ``edges`` (columns a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Edges
    never outnumber those given, no node's neighbours are gathered in one
    row, and the rounds needed grow with the logarithm of the nodes.
    """
    def pairs(df: DataFrame, a: str, b: str) -> DataFrame:
        return df.select(F.col(a).alias("a"), F.col(b).alias("b"))

    def to_smallest(directed: DataFrame) -> DataFrame:
        least = directed.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return directed.join(least, "a")

    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        out = written(df.where("a <> b").distinct(), "links")
        return out, tuple(out.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current, mark = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = current.union(pairs(current, "b", "a"))
        large = to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = written(large.where("a <> b").distinct(), "links")
        small = to_smallest(large)
        small = pairs(small, "b", "m").union(pairs(small, "a", "m"))
        current, after = settled(small)
        if after == mark:
            break
        mark = after
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(current.select(F.col("b"), F.col("b")).distinct())
