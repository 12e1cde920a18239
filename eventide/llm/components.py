"""Connected components of a link graph, for graphs of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import settle


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node of ``links``; root is the smallest node it reaches.

    Large-star / small-star contraction: each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest node next to it.  The
    number of links never grows, minima are combined before each shuffle, and
    the rounds needed grow with the logarithm of the longest path.  Links with
    a null end are ignored.  Each round is written to shared storage.
    """
    edges = links.select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    ).where("node <> root").distinct()
    edges, mark = _settled(edges)
    while mark[0]:
        edges, now = _settled(_small_star(_large_star(edges)))
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The written links, with their number and a sum of their hashes."""
    edges = settle(edges, "links")
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
    return edges, tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    return (
        both.join(least, "node")
        .where("root > node")
        .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    hung = edges.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return hung.unionByName(least.withColumnRenamed("least", "root")).distinct()
