"""Dimension lookups.

Joins carry no broadcast hints: Spark broadcasts a side only when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (at planning time, or at
runtime from shuffle statistics with adaptive execution) and otherwise plans a
shuffle join, so a dimension that grows with the data never overflows memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def lookup_using(df: DataFrame, dim: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Left join on shared column names (one or several); NULL keys never match.
    The key columns appear once, first."""
    return df.join(dim, on=_keys(keys), how="left")


def lookup_on(df: DataFrame, dim: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join on differently named keys; the right key is dropped."""
    return df.join(dim, df[left_key] == dim[right_key], "left").drop(dim[right_key])


def lookup_required(df: DataFrame, dim: DataFrame, keys: str | Sequence[str],
                    required: str | Sequence[str]) -> DataFrame:
    """Keep only rows whose looked-up attributes are all non-NULL.

    Equivalent to a left join followed by a NULL filter on the attributes,
    written as an inner join against the filtered dimension so the filter
    reaches the dimension scan.
    """
    cond = F.lit(True)
    for c in _keys(required):
        cond = cond & F.col(c).isNotNull()
    return df.join(dim.where(cond), on=_keys(keys), how="inner")
