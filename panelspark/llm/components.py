"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.staging import stored


def connected(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex reaches: ``vertex`` and ``root``, for all vertices but the roots.

    ``edges`` has two columns of integers, ``a`` and ``b``. In turn, vertices
    hang their larger and then their smaller neighbours on the smallest vertex
    they know, until nothing moves. That takes a number of rounds that grows
    with the logarithm of the largest component. Each round is stored, so a
    lost executor repeats one round at most.
    """
    edges = stored(_tidy(edges), "edges")
    before = None
    while (now := _digest(edges)) != before:
        before = now
        # Larger neighbours go to the smallest one of all, itself included.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        edges = stored(_tidy(both.where("b > a").join(stored(least, "least"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))), "edges")
        # Smaller neighbours go to the smallest of these.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        least = stored(least, "least")
        hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(_tidy(hung.unionByName(least.select("a", F.col("least").alias("b")))), "edges")
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller vertex, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
