"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; root is the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``, in any order and number.
    Each round points neighbours at the smallest node in sight, first the
    larger ones and then the smaller ones, so chains shrink by halves: the
    number of rounds grows with the logarithm of the longest chain.  A node
    with very many links is a plain join key whose partition Spark can split;
    no neighbour list is gathered.
    """
    edges = checkpointed(_ordered(links.select("a", "b")))
    seen = None
    while True:
        edges = checkpointed(_small_star(_large_star(edges)))
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node in ``a``."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.union(least.select("a", F.col("m").alias("b"))))
