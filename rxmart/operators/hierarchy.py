"""Parent-pointer hierarchies: flattening a fixed set of levels, and walking
parent pointers to the top whatever the depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.session import checkpoint_root


def ancestor_paths(nodes: DataFrame) -> DataFrame:
    """Follow parent codes from every node to the last node reached.

    ``nodes`` has one row per ``code`` with its ``parent`` (or NULL). A walk
    stops at a NULL parent, at a parent code that is not a node, or at a code
    already on the path (a cycle). Returns ``code``, ``path`` (codes from the
    node to the last node reached), ``depth``, ``root_code`` and ``broken``
    (true unless the walk ended at a NULL parent).

    Each step is one join of the still-walking rows with the node table; the
    number of steps is the longest chain, not the data size. Every step is
    checkpointed to the shared checkpoint folder, which cuts the lineage and
    lets a lost executor recompute only the current step.
    """
    checkpoint_root(nodes.sparkSession)
    lookup = nodes.select(F.col("code").alias("next"), F.col("parent").alias("next_parent"),
                          F.lit(True).alias("is_node"))
    walking = nodes.select(F.col("code").alias("start"), F.array("code").alias("path"),
                           F.col("parent").alias("next"))
    finished = []
    while True:
        step = walking.join(lookup, "next", "left").select(
            "start", "path", "next", "next_parent",
            F.when(F.col("next").isNull(), F.lit("root"))
             .when(F.col("is_node").isNull(), F.lit("missing"))
             .when(F.array_contains("path", F.col("next")), F.lit("cycle")).alias("status")
        ).checkpoint()
        finished.append(step.where(F.col("status").isNotNull()).select("start", "path", "status"))
        walking = step.where(F.col("status").isNull()).select(
            "start", F.concat("path", F.array("next")).alias("path"), F.col("next_parent").alias("next"))
        if walking.isEmpty():
            break
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    return done.select(F.col("start").alias("code"), "path", (F.size("path") - 1).alias("depth"),
                       F.element_at("path", -1).alias("root_code"), (F.col("status") != "root").alias("broken"))


def flatten_levels(nodes: DataFrame, levels: Sequence[tuple[str, str]], code: str = "geo_code",
                   level: str = "geo_level", name: str = "geo_name", parent: str = "parent_geo_code") -> DataFrame:
    """One row per node of the first level with the code and name of each ancestor.

    ``levels`` lists (level value, column prefix) from the leaf up. Each level
    contributes ``<prefix>_code`` and ``<prefix>_name``; an ancestor's code is
    the parent pointer of the level below, so a pointer with no matching node
    keeps its code with a NULL name (and NULLs above). A code present k times at
    a level yields k rows. One filter per level and chained left joins; the
    levels are reference data, so these joins stay small.
    """
    def level_rows(i: int) -> DataFrame:
        value, prefix = levels[i]
        cols = [F.col(code).alias(f"{prefix}_code"), F.col(name).alias(f"{prefix}_name")]
        if i + 1 < len(levels):
            cols.append(F.col(parent).alias(f"{levels[i + 1][1]}_code"))
        return nodes.where(F.col(level) == value).select(*cols)

    flat = level_rows(0)
    for i in range(1, len(levels)):
        flat = flat.join(level_rows(i), f"{levels[i][1]}_code", "left")
    return flat
