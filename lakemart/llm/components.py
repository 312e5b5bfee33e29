"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PARTITIONS = 8
ROWS_A_PARTITION = 50_000


def partitions_for(rows: int) -> int:
    """How many partitions a table of short rows needs in steps that shuffle it many times."""
    return LEAST_PARTITIONS + rows // ROWS_A_PARTITION


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for links ``(a, b)``; a component is named by its smallest node.

    Alternates two steps: every node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones.  Only minima are aggregated,
    so a node with very many links is combined before the shuffle.  Each round
    is checkpointed; the number of rounds grows with the logarithm of the
    longest chain.  A small graph stays in few partitions, as each shuffle
    writes files for every one.
    """
    links = links.checkpoint()
    parts = partitions_for(links.count())
    edges = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").coalesce(parts).distinct().coalesce(parts).checkpoint())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a <> b").coalesce(parts).distinct().coalesce(parts)
        low = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(low.select("a", F.col("m").alias("b"))).where("a <> b").coalesce(parts).distinct().coalesce(parts).checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b")).distinct())
        seen = now
