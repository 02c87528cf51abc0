"""Checks of a new set of extracts, so that only a sound one replaces the tables and reports in use."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxmart.functions.text import clean_id
from rxmart.plans.refresh import refresh_tables
from rxmart.sources.extracts import BRONZE_TABLES, EXTRACT_SCHEMAS, normalize_header, normalize_headers
from rxmart.sources.tables import TableStore

CHECKS = "table_name string, check_name string, expected bigint, actual bigint, passed boolean"
# Percent of the expected rows that a delivery must reach.
LEAST_SHARE = 90


def _declared(extract: str) -> StructType:
    schema = StructType.fromDDL(EXTRACT_SCHEMAS[extract])
    return StructType.fromDDL(", ".join(f"`{normalize_header(f.name)}` {f.dataType.simpleString()}" for f in schema))


def _complete(spark: SparkSession, delivery: dict[str, DataFrame], extract: str) -> DataFrame:
    """A delivered extract with its declared columns, NULL where it lacks them; no rows if it was not delivered."""
    declared = spark.createDataFrame([], _declared(extract))
    if extract not in delivery:
        return declared
    return declared.unionByName(normalize_headers(delivery[extract]), allowMissingColumns=True)


def known_packs(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row: sales rows that name a pack (``expected``), and those whose pack is among ``products`` (``actual``)."""
    packs = products.select(clean_id("prd_pack_id").alias("pack"), F.lit(True).alias("known")).dropna().distinct()
    sold = sales.where("prod_id is not null").groupBy(clean_id("prod_id").alias("pack")).agg(F.count("*").alias("n"))
    return sold.join(packs, "pack", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("expected"), F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("actual"))


def check_delivery(store: TableStore, delivery: dict[str, DataFrame]) -> DataFrame:
    """Compare a set of raw extracts, by extract name, with what is declared and stored.

    * ``columns``: how many columns an extract should have, and how many of them it has. All must be there.
    * ``rows``: rows of the bronze table in use (0 before the first refresh), and rows delivered.
    * ``known_packs``: sales rows that name a pack, and those whose pack the delivered product master knows.

    The last two pass at ``LEAST_SHARE`` percent. An extract that is missing counts as one without columns and rows.
    """
    spark, found = store.spark, []
    for extract, table in BRONZE_TABLES.items():
        expected = _declared(extract).names
        delivered = normalize_headers(delivery[extract]).columns if extract in delivery else []
        stored = store.read(table).count() if store.exists(table) else 0
        rows = _complete(spark, delivery, extract).agg(F.count("*").alias("actual"))
        found += [
            spark.range(1).select(F.lit(extract).alias("table_name"), F.lit("columns").alias("check_name"),
                                  F.lit(len(expected)).alias("expected"), F.lit(len(set(expected) & set(delivered))).alias("actual")),
            rows.select(F.lit(extract).alias("table_name"), F.lit("rows").alias("check_name"), F.lit(stored).alias("expected"), "actual")]
    packs = known_packs(_complete(spark, delivery, "rx_sales"), _complete(spark, delivery, "product_master"))
    found.append(packs.select(F.lit("rx_sales").alias("table_name"), F.lit("known_packs").alias("check_name"), "expected", "actual"))
    needed = F.when(F.col("check_name") == "columns", 100).otherwise(LEAST_SHARE)
    return reduce(DataFrame.unionByName, found).withColumn(
        "passed", F.col("actual") * 100 >= F.col("expected") * needed).to(StructType.fromDDL(CHECKS))


def guarded_refresh(store: TableStore, delivery: dict[str, DataFrame]) -> DataFrame:
    """Refresh all stored tables from a set of raw extracts if it passes every check; otherwise change none.

    Returns the checks (see :func:`check_delivery`) as they were before the refresh, and whether the set was ``published``.
    """
    checks = check_delivery(store, delivery).collect()
    published = all(check.passed for check in checks)
    if published:
        refresh_tables(store, delivery)
    return store.spark.createDataFrame([(*check, published) for check in checks], CHECKS + ", published boolean")
