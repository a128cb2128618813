"""Connected components of a graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with its ``component``, the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` of any orderable type, in either
    direction and with repeats. Large-star hangs the larger neighbours of a node on
    the smallest one, small-star does so with the node and its smaller neighbours.
    Both keep the components, and repeated in turn they leave a star for each. The
    number of links never grows, and it takes about log(n) rounds. Each round is
    written to shared storage. Links to oneself and null nodes are ignored.
    """
    edges = stored(_downward(links, "a", "b"))
    state = None
    while (now := _state(edges)) != state:
        edges, state = stored(_small_star(_large_star(edges))), now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def _downward(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return _downward(both.where("other > node").join(least, "node"), "other", "least")


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").select("low", "least")
    return _downward(moved.union(least), "low", "least")


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the links, to see whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())
