"""Keep one row per key, repeatably."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the whole row that sorts first on ``order`` (default: the
    other columns in schema order), ascending by code point, NULLs last.

    Written as a ``min`` over a struct rather than a window, so Spark combines
    candidates map-side before the shuffle: a key that holds a large share of
    the rows is reduced within each task and never gathered into one.
    Each compared column is preceded by its NULL flag, which sorts NULLs last.
    """
    keys = list(keys)
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    best = F.min(F.struct(*fields)).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col(f"_best._v{i}").alias(c) for i, c in enumerate(order)]
                         ).select(*df.columns)
