"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is
    its smallest node.

    Each round hangs every node's larger neighbours on its smallest neighbour,
    then its smaller ones, until only stars are left.  The number of rounds grows
    with the logarithm of the longest chain.  A round's edges go to the shared
    checkpoint folder, so a lost executor costs no earlier round.
    """
    checkpoint_root(edges.sparkSession)
    edges = _stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = _hang(both, larger=True)
        edges = _stored(_hang(edges, larger=False))
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    # edges(a, b): b is a neighbour of a; larger: all neighbours, else the smaller ones
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    joined = edges.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return moved.where("a <> b").distinct()


def _stored(edges: DataFrame) -> DataFrame:
    return edges.distinct().checkpoint()


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mark)).first())
