"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.session import shared_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge, ``component`` being the smallest node reachable.

    Rounds alternate between two rewritings of the edges.  First every node
    hands its larger neighbours to its smallest one, then every node and its
    smaller neighbours hang on the smallest of them.  Both keep nodes
    connected, and distances shrink so fast that a chain of n nodes needs
    about log(n) rounds.  It ends when each component is a star.  Every round
    is checkpointed in the shared checkpoint folder.  Edges with a null end
    and loops link nothing.
    """
    shared_dir(edges.sparkSession)
    both = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    stars, before = _pointing_down(both).checkpoint(), None
    while (now := _digest(stars)) != before:
        before = now
        either = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = either.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = either.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _pointing_down(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = _pointing_down(small.unionByName(least.select("a", F.col("least").alias("b")))).checkpoint()
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _pointing_down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
