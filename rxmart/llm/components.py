"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.llm.tables import join_summary, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected links ``a``, ``b`` (long): one row per linked ``node`` with its smallest ``component``.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node it is linked to, until all links point at the smallest
    node of their component. Rounds grow with the logarithm of the longest
    chain. Every round is written to the shared folder and only its number of
    links and a checksum reach the driver. Links with a null end and loops are
    ignored; repeated links count once.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a is not null and b is not null and a > b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = join_summary(both.where("b > a"), lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", "low"))
                       .where("a > b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
