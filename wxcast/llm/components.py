"""Connected components of an edge list."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxcast.llm.storage import stored


def _least(edges: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` with ``least``, the smallest of ``a`` and its neighbours in ``edges``."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return edges.join(least.withColumnRenamed("a", "_a"), F.col("a") == F.col("_a")).drop("_a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with an edge to another.

    ``edges`` has ``a`` and ``b``.  Alternates two steps until nothing changes: every node links its
    larger neighbours to the least node it knows, then its smaller ones.  Minima are combined before
    the shuffle, and each round keeps at most one edge per old edge, so a node with very many
    neighbours stays spread out.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = _least(down)
        edges = stored(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", F.col("least").alias("b")))
            .where("a <> b")
            .distinct(),
            "links",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
