"""Per-group ranking, per-group limits and global top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmart.session import checkpoint_root


def rank_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Number rows 1, 2, ... per group in ``order``; ties get different numbers."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def rank_in_large_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Number rows 1, 2, ... per group in ``order``, for groups too large to be sorted in one task.

    Rows are sorted in ranges of the keys and the order, so that a large group
    spans many tasks. A row's number is its place in its range plus the group's
    rows in earlier ranges; only these counts, one per group and range, are
    summed up in a window. The sorted rows are written to the checkpoint folder.
    Rows equal in ``order`` can share a range of any size: let it end in a unique column.
    """
    checkpoint_root(df.sparkSession)
    by = [*(F.col(k) for k in keys), *order]
    place, part = F.col("_place"), F.shiftright("_place", 33).alias("_range")
    placed = (df.repartitionByRange(*by).sortWithinPartitions(*by)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    ranges = placed.groupBy(*keys, part).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select(
        *(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)), F.col("_range").alias("_in"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = part == F.col("_in")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return placed.join(shifts, same).select(*df.columns, (place + F.col("_shift")).alias(name))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    name: str) -> DataFrame:
    """Rows ranked 1..n per group.

    The ``row_number() <= n`` filter lets Spark insert a partial per-group limit
    before the shuffle, so each task sends at most ``n`` rows per group and a
    group holding a large share of the rows is never gathered whole.
    """
    return rank_in_group(df, keys, order, name).where(F.col(name) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a total order; planned as a distributed top-k
    (each task keeps its k best, the final merge sees k per task)."""
    return df.orderBy(*order).limit(k)
