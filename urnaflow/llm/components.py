"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.llm.staging import cut


def connected_components(links: DataFrame) -> DataFrame:
    """One row per node of `links` (`a`, `b`): `node`, and `component`, the smallest node it can reach.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to the smallest node around it, then its smaller ones. Both only
    take minima per node, so a node with very many links needs no task of its
    own, and the number of links never grows.
    """
    edges = cut(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut(edges.union(least.select("a", F.col("m").alias("b"))).distinct())
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
