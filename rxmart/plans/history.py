"""History of prescriber profiles over repeated full loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.functions.measures import dollars_to_double
from rxmart.operators.joins import lookup_required
from rxmart.plans.reports import pack_attributes, trx_sums
from rxmart.sources.tables import TableStore

HISTORY = "prescriber_history"


def changed_versions(history: DataFrame, profiles: DataFrame, load: int) -> DataFrame:
    """``history`` brought up to date with the full load number ``load``.

    ``profiles`` has one row per prescriber. A version is a profile with the loads
    it held in: ``first_load`` and ``last_load`` (NULL while it holds). Profiles are
    compared on all columns, NULL equal to NULL. What this load or later ones had
    changed is undone first, so a repeated or corrected load gives the same
    history as a single right one.
    """
    earlier = history.where(F.col("first_load") < load).withColumn(
        "last_load", F.when(F.col("last_load") < load - 1, F.col("last_load")))
    held = earlier.where("last_load is null").select(*profiles.columns, "first_load", F.lit(False).alias("loaded"))
    loaded = profiles.select("*", F.lit(load).alias("first_load"), F.lit(True).alias("loaded"))
    current = held.union(loaded).groupBy(*profiles.columns).agg(
        F.min("first_load").alias("first_load"), F.when(~F.max("loaded"), F.lit(load - 1)).alias("last_load"))
    return earlier.where("last_load is not null").unionByName(current)


def load_profiles(store: TableStore, profiles: DataFrame, load: int) -> DataFrame:
    """Bring the stored table ``prescriber_history`` up to date with a full load and return it; loads count from 1."""
    history = store.read(HISTORY) if store.exists(HISTORY) else profiles.limit(0).selectExpr(
        "*", "0 as first_load", "cast(null as int) as last_load")
    return store.write(changed_versions(history, profiles, load), HISTORY, "Versions of prescriber profiles")


def sales_by_specialty_then_valid(sales: DataFrame, versions: DataFrame, products: DataFrame, months: list[int]) -> DataFrame:
    """TRX sums per pack and the specialty that the prescriber had in each month.

    ``versions`` is a history of profiles over the loads 1, 2, ..., each valid from its
    month in ``months`` until the next. Sales of a month without a profile or specialty are
    left out. Sales are summed per load before they meet the versions, of which each sum finds at most one.
    """
    load = sum((F.col("month_num") >= month).cast("int") for month in months).alias("load")
    totals = ["total_trx_unit", "total_trx_vol", "total_trx_dollar"]
    held = versions.where("specialty is not null").select("prescriber_id", "specialty", "first_load", "last_load")
    rows = (sales.groupBy("prescriber_id", "product_id", load).agg(*trx_sums(*totals)).join(held, "prescriber_id")
            .where("load >= first_load and (last_load is null or load <= last_load)")
            .groupBy("product_id", "specialty").agg(*(F.sum(c).alias(c) for c in totals)))
    named = pack_attributes(products, "market_code", "market_name", "brand_name", "prod_mnf", "product_name")
    return lookup_required(rows, named, "product_id", "product_name").select(
        "market_code", "market_name", "brand_name", "prod_mnf", "product_id", "product_name", "specialty", *totals[:2],
        dollars_to_double("total_trx_dollar").alias("total_trx_dollar"))
