"""Connected components of a link table, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.tables import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Nodes ``a`` of the undirected links ``(a, b)`` with ``root``, the smallest node they reach.

    Two steps alternate until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    links never grows, and the rounds grow with the logarithm of the longest
    chain. Each round is a join on the node; a node with very many neighbours
    is a skewed join key, which adaptive execution splits. Roots themselves
    are not listed. Links with a null end or equal ends are ignored.
    """
    pair = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(links.where(F.col("a") != F.col("b")).select(*pair).distinct(), "links")
    seen = _signature(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("c")).join(_lowest(both), "a")
        tied = larger.select(F.col("c").alias("a"), F.col("low").alias("b")).distinct()
        smaller = tied.join(_lowest(tied), "a")
        tied = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", F.col("low").alias("b")))
        edges = stored(tied.where(F.col("a") != F.col("b")).distinct(), "links")
        now = _signature(edges)
        if now == seen:
            break
        seen = now
    return edges.select("a", F.col("b").alias("root"))
