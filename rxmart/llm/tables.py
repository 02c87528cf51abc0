"""Reading document tables and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name in the shared folder that ``spark.checkpoint.dir`` or the context names."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return f"{(root or checkpoint_root(spark)).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: it is computed once and outlives lost executors."""
    path = shared_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_summary(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with a table grouped by the integer column ``key``, for keys that hold a large share of the rows.

    A join on the key itself would keep the partitions of the grouping, and with
    them all rows of a key in one task. Joined on the key's complement, both sides
    are shuffled for the join, which lets adaptive execution split frequent keys.
    """
    other = F.bitwise_not(key).alias("complement")
    return rows.select("*", other).join(summary.select("*", other).drop(key), "complement").drop("complement")


def plain_texts(column: pa.Array) -> pa.Array:
    """A text column without nulls (null counts as empty), as 32-bit-offset strings."""
    return pc.fill_null(column.cast(pa.string()), "")
