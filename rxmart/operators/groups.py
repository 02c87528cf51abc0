"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (the smallest id that links lead to) of every id in the links ``a``, ``b``.

    Each round an id takes the smallest group of its neighbours, and then the
    group which that one has by now, so rounds grow with the logarithm of a
    chain rather than its length. Every round is checkpointed to the shared folder.
    """
    checkpoint_root(links.sparkSession)
    edges = links.union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    groups = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("group")).withColumnRenamed("a", "id").checkpoint()
    while True:
        heard = edges.join(groups.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.min("group").alias("heard"))
        nearer = groups.join(heard.withColumnRenamed("a", "id"), "id").select("id", "group", F.least("group", "heard").alias("near"))
        further = groups.select(F.col("id").alias("near"), F.col("group").alias("far"))
        step = nearer.join(further, "near").select("id", "group", F.least("near", "far").alias("new")).checkpoint()
        groups = step.select("id", F.col("new").alias("group"))
        if step.where("new <> group").isEmpty():
            return groups
