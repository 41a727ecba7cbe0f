"""Connected groups of a graph whose edges and nodes are spread over the cluster.

Every round hangs the neighbours of each node on the smallest of them, first the
larger ones and then the smaller ones, until each group is a star around its
smallest node. Hubs are joined, never collected into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.storage import stored


def connected_groups(edges: DataFrame) -> DataFrame:
    """node and group (its smallest node) of every node in ``edges`` (columns a, b)."""
    edges = stored(_ordered(edges), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(_ordered(large), "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(_ordered(small.union(least)), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).union(edges.select("b", "b").distinct())


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
